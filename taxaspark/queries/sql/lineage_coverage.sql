-- uses: lineage_enrich
SELECT depth, if(depth >= 1, l.kingdom, NULL) AS kingdom, if(depth >= 2, l.phylum, NULL) AS phylum,
    if(depth >= 3, l.class_name, NULL) AS class_name, if(depth >= 4, l.order_name, NULL) AS order_name,
    if(depth >= 5, l.family, NULL) AS family, count(*) AS n_taxa,
    count(*) FILTER (annotation_complete = 'Done') AS n_done, count(validated_id) AS n_validated,
    count(DISTINCT genus) AS n_genera
FROM lineage_enrich l
JOIN genome_catalog USING (tax_id)
LEFT JOIN (SELECT DISTINCT tax_id AS validated_id FROM gate_log
    WHERE status = 'validated') ON validated_id = tax_id::VARCHAR,
    range(6) depths(depth)
GROUP BY 1, 2, 3, 4, 5, 6
