-- uses: raw_numbers
SELECT file_name, gbifid, run_ts, tax_id, lat AS decimallatitude, lon AS decimallongitude,
    uncertainty AS coordinateuncertaintyinmeters
FROM raw_numbers
