WITH split AS (
    SELECT accession, string_split(regexp_replace(line_text, '^[\s\pZ\x0b]+|[\s\pZ\x0b]+$', '', 'g'), chr(9)) AS fields
    FROM gtf_lines
)
SELECT accession, fields[3] AS record_type, fields[4] AS start_text, fields[5] AS end_text,
    [[words[1], replace(words[2], '"', '')]
        FOR words IN [regexp_extract_all(item, '[^\s\pZ\x0b]+') FOR item IN string_split(fields[9], ';')]
        IF len(words) = 2] AS items
FROM split
WHERE len(fields) >= 9 AND NOT starts_with(fields[1], '#')
