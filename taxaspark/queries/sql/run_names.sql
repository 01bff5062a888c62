-- uses: run_lines, summary_documents
WITH sources(artifact, evidence, path) AS (
    VALUES ('taxonomy/taxonomy_validated.jsonl', 'expected', '$.scientificName'),
        ('occurrences/raw/dead_records.jsonl', 'dead', '$.species'),
        ('spatial/spatial_annotations_summary.jsonl', 'summarized', '$.species')
), docs AS (
    SELECT file_path, line_no, window_start, run_ts, evidence, path, coalesce(l.doc, s.doc) AS doc
    FROM run_lines l JOIN sources USING (artifact) LEFT JOIN summary_documents s USING (file_path, line_no)
), named AS (
    SELECT *, doc ->> path AS full_name, regexp_extract_all(doc ->> path, '[^\s\pZ\x0b\x1c-\x1f\x85]+') AS words
    FROM docs WHERE json_type(doc, path) = 'VARCHAR'
)
SELECT *, trim(regexp_replace(concat_ws('_', words[1], words[2]), '[^A-Za-z0-9]+', '_', 'g'), '_') AS species_key
FROM named
WHERE full_name <> ''
