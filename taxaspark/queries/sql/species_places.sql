SELECT species, decimallatitude AS lat, decimallongitude AS lon, count(*) AS n_rows
FROM annotated_occurrences
WHERE decimallatitude BETWEEN -90 AND 90 AND decimallongitude BETWEEN -180 AND 180
GROUP BY ALL
