-- uses: screened_records
SELECT * REPLACE (lat AS decimallatitude, lon AS decimallongitude, uncertainty AS coordinateuncertaintyinmeters)
FROM screened_records
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY file_name, lat, lon ORDER BY uncertainty, gbifid, run_ts DESC) = 1
