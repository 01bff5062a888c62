-- uses: cleaned_records, ellipsoid
SELECT file_name, decimallatitude, decimallongitude, a * k0 * radians(lon) AS x,
    a * (1 - e2) * (s / (1 - e2 * s * s) + atanh(sqrt(e2) * s) / sqrt(e2)) / (2 * k0) AS y
FROM (SELECT *, sin(radians(lat)) AS s FROM cleaned_records), ellipsoid
