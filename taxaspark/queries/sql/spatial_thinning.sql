-- uses: cleaned_records
SELECT file_name, cell_row, cell_col, gbifid, decimallatitude, decimallongitude, coordinateuncertaintyinmeters,
    count(*) OVER (PARTITION BY file_name, cell_row, cell_col) AS n_records
FROM (SELECT *, floor((90 - lat) * 120)::BIGINT AS cell_row, floor((lon + 180) * 120)::BIGINT AS cell_col
    FROM cleaned_records)
QUALIFY row_number() OVER (PARTITION BY file_name, cell_row, cell_col ORDER BY uncertainty, gbifid, lat, lon) = 1
