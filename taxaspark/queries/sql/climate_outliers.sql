-- uses: climate_values
SELECT accession, occurrenceid, decimallatitude, decimallongitude, variable, x AS climate_value, q1, q3,
    if(x < q1, 'low', 'high') AS side
FROM climate_values JOIN (
    SELECT accession, variable, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM climate_values GROUP BY ALL HAVING count(*) >= 10
) USING (accession, variable)
WHERE x < q1 - 3 * (q3 - q1) - 1e-6 OR x > q3 + 3 * (q3 - q1) + 1e-6
