-- uses: screened_records
SELECT gbifid, file_name, run_ts, datasetkey, coalesce(fault, if(
    row_number() OVER (PARTITION BY fault, file_name, lat, lon ORDER BY uncertainty, gbifid, run_ts DESC) = 1,
    'kept', 'duplicate')) AS verdict
FROM screened_records
