-- uses: cleaned_records
SELECT file_name, decimallatitude, decimallongitude, coordinateuncertaintyinmeters, gbifid, run_ts, accession, tax_id,
    species, occurrenceid, datasetkey, license
FROM cleaned_records
