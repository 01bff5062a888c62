-- uses: cleaned_records
SELECT file_name, decimallatitude, decimallongitude, coordinateuncertaintyinmeters, gbifid, run_ts, accession
FROM cleaned_records
