-- uses: equal_area_xy
SELECT file_name, count(*) AS n_records, count(DISTINCT (floor(x / 2000), floor(y / 2000))) AS n_cells,
    4 * n_cells AS occupied_km2
FROM equal_area_xy
GROUP BY file_name
