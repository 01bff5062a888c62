-- uses: species_file_lines
SELECT species_key, replace(species_key, '_', ' ') AS species, count(doc) FILTER (stage = 'raw') AS total_records,
    count(doc) FILTER (stage = 'cleaned') AS retained_records,
    coalesce(round_even(round(1e8 * retained_records / nullif(total_records, 0)) / 1e4, 0) / 100, 0) AS percent_retained
FROM species_file_lines
WHERE stage = 'cleaned' OR doc IS NOT NULL
GROUP BY species_key
