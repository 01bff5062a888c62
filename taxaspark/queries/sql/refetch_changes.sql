-- uses: raw_numbers
WITH records AS (
    SELECT DISTINCT file_name, run_ts, gbifid, [lat, lon, uncertainty] AS site FROM raw_numbers
), fetches AS (
    SELECT file_name, run_ts, count(*) AS n, lag(run_ts) OVER earlier AS previous_run_ts,
        lag(count(*)) OVER earlier AS n_before
    FROM records GROUP BY file_name, run_ts WINDOW earlier AS (PARTITION BY file_name ORDER BY run_ts)
)
SELECT f.file_name, f.run_ts, previous_run_ts, n - count(was.gbifid) AS n_added,
    n_before - count(was.gbifid) AS n_dropped,
    count(was.gbifid) FILTER (was.site IS DISTINCT FROM r.site) AS n_changed,
    count(was.gbifid) FILTER (was.site IS NOT DISTINCT FROM r.site) AS n_same
FROM fetches f
JOIN records r ON r.file_name = f.file_name AND r.run_ts = f.run_ts
LEFT JOIN records was ON was.file_name = f.file_name AND was.run_ts = previous_run_ts AND was.gbifid = r.gbifid
WHERE previous_run_ts IS NOT NULL
GROUP BY f.file_name, f.run_ts, previous_run_ts, n, n_before
