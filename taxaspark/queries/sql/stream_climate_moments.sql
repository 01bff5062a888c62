-- uses: climate_summary, climate_values
SELECT accession, variable, count(*) AS n_values, mean, sd, min_value, max_value
FROM climate_summary JOIN climate_values USING (accession, variable)
GROUP BY ALL
