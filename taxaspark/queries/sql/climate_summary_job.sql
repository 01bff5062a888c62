-- uses: climate_summary
SELECT accession, variable, species, tax_id, mean, sd, median, p5, p95, min_value, max_value
FROM climate_summary JOIN (
    SELECT accession, species, tax_id FROM annotated_occurrences
    QUALIFY row_number() OVER (PARTITION BY accession ORDER BY species, tax_id) = 1
) USING (accession)
