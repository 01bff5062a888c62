-- uses: run_names, missed_species
SELECT DISTINCT unnest([stage, 'all']) AS list_name, file_path, line_no, species_key, full_name AS scientificname,
    doc ->> 'accession' AS accession, doc ->> 'tax_id' AS tax_id
FROM run_names JOIN missed_species USING (window_start, run_ts, species_key)
WHERE evidence = 'expected'
