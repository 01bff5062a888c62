-- uses: species_places
WITH presence AS (
    SELECT floor(lat * 2)::BIGINT AS lat_index, floor(lon * 2)::BIGINT AS lon_index, species, sum(n_rows) AS n,
        count(*) OVER (PARTITION BY species) AS n_cells
    FROM species_places GROUP BY 1, 2, 3
)
SELECT lat_index, lon_index, sum(n)::BIGINT AS n_records, count(*) AS n_species,
    count(*) FILTER (n_cells = 1) AS n_endemic,
    sum(1 / n_cells) AS weighted_endemism
FROM presence
GROUP BY ALL
