-- uses: catalog_scan, lineage_enrich, gate_current_state, gene_totals, climate_summary
SELECT c.tax_id, c.accession, c.species, family, genus, coalesce(s.status, 'new') AS gate_status,
    coalesce(g.n_genes, 0) AS n_genes, coalesce(g.n_coding_genes, 0) AS n_coding_genes,
    coalesce(r.n_rows, 0) AS n_records, coalesce(r.n_names, 0) AS n_ecoregions,
    temperature.median AS bio1_median, rain.median AS bio12_median
FROM catalog_scan c
JOIN lineage_enrich l ON l.tax_id = c.tax_id
LEFT JOIN gate_current_state s ON s.tax_id = c.tax_id::VARCHAR
LEFT JOIN gene_totals g ON g.accession = c.accession
LEFT JOIN (
    SELECT accession, count(*) AS n_rows, len(list_distinct(flatten(list(biogeo_ecoregion.ecoregion)))) AS n_names
    FROM annotated_occurrences GROUP BY 1
) r ON r.accession = c.accession
LEFT JOIN climate_summary temperature ON temperature.accession = c.accession AND temperature.variable = 'bio1'
LEFT JOIN climate_summary rain ON rain.accession = c.accession AND rain.variable = 'bio12'
WHERE n_annotations > 0
