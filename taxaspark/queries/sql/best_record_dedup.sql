-- uses: lenient_double
SELECT * FROM lenient_double
WHERE decimallatitude + decimallongitude IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_name, decimallatitude, decimallongitude
    ORDER BY coordinateuncertaintyinmeters NULLS LAST, gbifid, run_ts DESC) = 1
