-- uses: request_projection, latest_versions
SELECT r.tax_id, r.accession, r.species, r.gbif_usagekey AS request_key, gbifid, file_name, taxonkey AS gbif_usagekey,
    v.species AS gbif_species, decimallatitude, decimallongitude, coordinateuncertaintyinmeters, eventdate,
    basisofrecord, datasetkey, occurrenceid, license
FROM request_projection r JOIN latest_versions v ON r.gbif_usagekey IN (taxonkey, specieskey)
WHERE is_eligible AND error_text IS NULL
QUALIFY row_number() OVER (PARTITION BY r.tax_id, r.accession, r.species, r.gbif_usagekey ORDER BY gbifid) <= 150
