-- uses: climate_summary
WITH cells AS (
    SELECT round_even(round((bio1 * 0.1e0 - 273.15e0) * 1e6) / 1e4, 0) / 100 AS temperature,
        round_even(round(bio12 * 0.1e0 * 1e6) / 1e6, 0) AS rain
    FROM climate_cells WHERE isfinite(bio1) AND isfinite(bio12)
), envelopes AS (
    SELECT accession, t.p5 AS temp_low, t.p95 AS temp_high, r.p5 AS rain_low, r.p95 AS rain_high
    FROM climate_summary t JOIN climate_summary r USING (accession)
    WHERE t.variable = 'bio1' AND r.variable = 'bio12'
), counted AS (
    SELECT e.*, count(rain) AS n_cells
    FROM envelopes e LEFT JOIN cells
        ON temperature BETWEEN temp_low - 1e-6 AND temp_high + 1e-6 AND rain BETWEEN rain_low - 1e-6
            AND rain_high + 1e-6
    GROUP BY ALL
)
SELECT *, n_cells / nullif((SELECT count(*) FROM cells), 0) AS cell_share FROM counted
