WITH texts AS (
    SELECT file_name, regexp_extract(trim(eventdate, ' '), '^[^/T]*') AS t
    FROM raw_occurrences QUALIFY row_number() OVER (PARTITION BY file_name, gbifid ORDER BY run_ts DESC) = 1
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}(-[0-9]{2}){0,2}') AND t >= '1600'
        THEN year(try_cast(left(t || '-01-01', 10) AS DATE)) END AS y
    FROM texts
)
SELECT file_name, y // 10 * 10 AS decade, count(*) AS n_records, count(y) FILTER (length(t) = 10) AS n_full_dates,
    min(y) AS first_year, max(y) AS last_year
FROM dated
GROUP BY 1, 2
