-- uses: summary_documents
WITH docs AS MATERIALIZED (SELECT file_path, line_no, try_cast(doc AS JSON) AS doc FROM summary_documents)
SELECT file_path, line_no, doc ->> 'accession' AS accession, doc ->> 'species' AS species,
    try_cast(doc ->> 'tax_id' AS BIGINT) AS tax_id,
    len([i FOR i IN range(1, 20) IF json_type(doc, '$.clim_CHELSA.bio' || i) <> 'NULL']) AS n_variables,
    (doc ->> '$.clim_CHELSA.bio1.mean')::DOUBLE AS bio1_mean, (doc ->> '$.clim_CHELSA.bio1.sd')::DOUBLE AS bio1_sd,
    (doc ->> '$.clim_CHELSA.bio12.median')::DOUBLE AS bio12_median,
        (doc ->> '$.clim_CHELSA.bio12.max')::DOUBLE AS bio12_max,
    json_extract(doc, '$.biogeo_Ecoregion.realm.values')::VARCHAR[] AS realm_values,
    (doc ->> '$.biogeo_Ecoregion.biome.count')::BIGINT AS biome_count,
    json_extract(doc, '$.biogeo_Ecoregion.ecoregion.values')::VARCHAR[] AS ecoregion_values
FROM docs
WHERE json_type(doc, '$.accession') = 'VARCHAR' AND json_type(doc, '$.species') = 'VARCHAR'
    AND (json_type(doc, '$.tax_id') = 'BIGINT' OR regexp_full_match(doc ->> 'tax_id', '[0-9]+'))
