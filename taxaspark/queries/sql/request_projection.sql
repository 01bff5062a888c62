-- uses: species_file_names
SELECT DISTINCT tax_id, accession, species, gbif_usagekey, file_name,
    CASE WHEN gbif_usagekey IS NULL THEN 'no usage key' WHEN coalesce(species_key, '') = ''
        THEN 'no usable species name' END
        AS error_text
FROM gate_log LEFT JOIN species_file_names USING (species)
WHERE status = 'validated'
