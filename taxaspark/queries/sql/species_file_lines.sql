-- uses: run_lines
SELECT *, split_part(artifact, '/', 2) AS stage, regexp_extract(artifact, '/occ_(.*)\.jsonl$', 1) AS species_key
FROM run_lines
WHERE regexp_full_match(artifact, 'occurrences/(raw|cleaned)/occ_[^/]*\.jsonl')
