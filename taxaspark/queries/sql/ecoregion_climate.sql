-- uses: map_edges
WITH cells AS (
    SELECT 90 - (cell_row + 0.5e0) / 120 AS lat, -180 + (cell_col + 0.5e0) / 120 AS lon,
        if(isfinite(bio1), bio1 * 0.1e0 - 273.15e0, NULL) AS temperature,
            if(isfinite(bio12), bio12 * 0.1e0, NULL) AS rain
    FROM climate_cells
), sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM cells JOIN map_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE layer = 'ecoregion'
), inside AS (
    SELECT lat, lon, temperature, rain, feature_id
    FROM sides
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
        AND NOT bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT eco_name, count(*) AS n_cells, avg(temperature) AS temp_mean, min(temperature) AS temp_min,
    max(temperature) AS temp_max, avg(rain) AS rain_mean
FROM (SELECT DISTINCT eco_name, lat, lon, temperature, rain FROM inside JOIN map_polygons USING (feature_id))
WHERE eco_name IS NOT NULL
GROUP BY eco_name
