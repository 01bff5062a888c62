-- uses: screened_records
WITH files AS (
    SELECT low, high, file_name, count(DISTINCT (lat, lon)) FILTER (on_land) AS n
    FROM unnest([0, 100, 500, 1000]) lows(low)
    JOIN unnest([1000, 2500, 5000, 10000]) highs(high) ON low <= high
    LEFT JOIN (SELECT * FROM screened_records WHERE on_land AND at_centroid IS NULL AND (lat <> 0 OR lon <> 0))
        ON uncertainty BETWEEN low AND high
    GROUP BY ALL
)
SELECT low::BIGINT AS min_uncertainty, high::BIGINT AS max_uncertainty, sum(n)::BIGINT AS n_records,
    count(file_name) AS n_species, count(*) FILTER (n >= 3) AS n_species_with_range
FROM files
GROUP BY low, high
