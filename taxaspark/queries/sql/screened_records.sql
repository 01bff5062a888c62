-- uses: raw_numbers, map_edges
WITH places AS (
    SELECT DISTINCT lat, lon FROM raw_numbers WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM places JOIN map_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE layer = 'land'
), ashore AS (
    SELECT DISTINCT lat, lon, true AS on_land
    FROM sides
    GROUP BY lat, lon, feature_id
    HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
        AND NOT bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
), central AS (
    SELECT DISTINCT p.lat, p.lon, true AS at_centroid
    FROM places p JOIN country_points c ON p.lat BETWEEN c.lat - 0.1 AND c.lat + 0.1
    WHERE 2 * 6371000 * asin(least(1, sqrt(sin(radians(p.lat - c.lat) / 2) ^ 2
        + cos(radians(p.lat)) * cos(radians(c.lat)) * sin(radians(p.lon - c.lon) / 2) ^ 2))) <= 5000
)
SELECT *, CASE
    WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
    WHEN lat = 0 AND lon = 0 THEN 'zero'
    WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
    WHEN uncertainty IS NULL OR uncertainty NOT BETWEEN 1000 AND 5000 THEN 'uncertainty'
    WHEN on_land IS NULL THEN 'sea'
    WHEN at_centroid THEN 'centroid' END AS fault
FROM raw_numbers LEFT JOIN ashore USING (lat, lon) LEFT JOIN central USING (lat, lon)
