-- uses: screened_records
WITH candidates AS (
    SELECT run_ts, file_name, lat, lon, min({'u': uncertainty, 'id': gbifid}) AS quality
    FROM screened_records WHERE fault IS NULL GROUP BY ALL
), contests AS (
    SELECT c.run_ts, c.quality, min(earlier.quality) AS holder
    FROM candidates c LEFT JOIN candidates earlier
        ON c.file_name = earlier.file_name AND c.lat = earlier.lat AND c.lon = earlier.lon AND earlier.run_ts < c.run_ts
    GROUP BY c.run_ts, c.file_name, c.lat, c.lon, c.quality
), runs AS (
    SELECT run_ts, n_raw, count(quality) FILTER (holder IS NULL) AS n_inserted,
        count(holder) FILTER (quality <= holder) AS n_replaced, count(holder) FILTER (quality > holder) AS n_ignored
    FROM (SELECT run_ts, count(*) AS n_raw FROM raw_occurrences GROUP BY 1) LEFT JOIN contests USING (run_ts)
    GROUP BY ALL
)
SELECT *, (sum(n_inserted) OVER (ORDER BY run_ts))::BIGINT AS n_stored FROM runs
