-- uses: lenient_double, screened_records
SELECT * FROM lenient_double r
SEMI JOIN screened_records s ON s.lat = r.decimallatitude AND s.lon = r.decimallongitude AND s.on_land
