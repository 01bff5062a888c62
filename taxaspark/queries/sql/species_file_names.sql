WITH words AS (
    SELECT species, regexp_extract_all(species, '[^\s\pZ\x0b\x1c-\x1f\x85]+') AS words
    FROM (SELECT species FROM gate_log UNION SELECT species FROM raw_occurrences)
    WHERE species IS NOT NULL
), keyed AS (
    SELECT species, trim(regexp_replace(concat_ws('_', words[1], words[2]), '[^A-Za-z0-9]+', '_', 'g'),
        '_') AS species_key
    FROM words
)
SELECT species, species_key, 'occ_' || species_key || '.jsonl' AS file_name,
    if(species_key = '', 'Unknown species', replace(species_key, '_', ' ')) AS file_species,
    count(*) OVER (PARTITION BY species_key) AS n_names
FROM keyed
