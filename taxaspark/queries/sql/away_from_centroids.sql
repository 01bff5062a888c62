-- uses: drop_invalid_coords, screened_records
SELECT * FROM drop_invalid_coords r
ANTI JOIN screened_records s ON s.lat = r.decimallatitude AND s.lon = r.decimallongitude AND s.at_centroid
