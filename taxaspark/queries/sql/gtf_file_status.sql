-- uses: gene_features
WITH manifest AS (
    SELECT accession FROM gtf_lines
    UNION
    SELECT a.accession FROM (SELECT unnest(annotation) AS a FROM genome_catalog) WHERE a.accession <> ''
        AND a.annotation.gtf <> ''
)
SELECT accession, CASE WHEN seen IS NULL THEN 'FAILED' WHEN loaded IS NULL THEN 'EMPTY' ELSE 'SUCCESS' END AS status,
    coalesce(seen, 0) AS n_lines, coalesce(loaded, 0) AS n_loaded
FROM manifest
LEFT JOIN (SELECT accession, count(*) AS seen FROM gtf_lines GROUP BY 1) USING (accession)
LEFT JOIN (SELECT accession, count(*) AS loaded FROM gene_features GROUP BY 1) USING (accession)
