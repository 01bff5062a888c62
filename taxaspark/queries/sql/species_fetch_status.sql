-- uses: request_projection, latest_versions
SELECT tax_id, accession, r.species, gbif_usagekey, if(error_text IS NULL, 'SUCCESS', 'FAILURE') AS status, error_text,
    if(error_text IS NULL, count(gbifid), NULL) AS n_available,
    if(error_text IS NULL, least(count(gbifid), 150), NULL) AS n_occurrences
FROM request_projection r LEFT JOIN latest_versions ON gbif_usagekey IN (taxonkey, specieskey) AND is_eligible
GROUP BY tax_id, accession, r.species, gbif_usagekey, error_text
