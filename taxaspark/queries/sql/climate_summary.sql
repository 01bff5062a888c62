-- uses: climate_values
SELECT accession, variable, round_even(round(COLUMNS(* EXCLUDE (accession, variable)) * 1e6) / 1e4, 0) / 100
FROM (
    SELECT accession, variable, avg(x) AS mean, stddev_pop(x) AS sd, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.05) AS p5, quantile_cont(x, 0.95) AS p95, min(x) AS min_value, max(x) AS max_value
    FROM climate_values GROUP BY ALL
)
