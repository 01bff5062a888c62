-- uses: lineage_documents
-- DuckDB counts edits in bytes, so the other letters of each pair are first mapped to ASCII control characters.
WITH pairs AS (
    SELECT n.name, b.usagekey, b.canonicalname,
        array_to_string(list_distinct(regexp_extract_all(n.name || b.canonicalname, '[^\x00-\x7f]')), '') AS wide
    FROM (SELECT DISTINCT scientificname AS name FROM lineage_documents WHERE scientificname <> '') n
    JOIN name_backbone b ON abs(length(n.name) - length(b.canonicalname)) <= 2
    WHERE b.taxonrank = 'SPECIES' AND levenshtein(n.name, b.canonicalname) <= 8
), narrow AS (
    SELECT string_agg(chr(code::INT), '') AS letters FROM range(1, 32) codes(code)
)
SELECT name, usagekey, canonicalname,
    levenshtein(translate(name, coalesce(wide, ''), letters),
        translate(canonicalname, coalesce(wide, ''), letters)) AS edits
FROM pairs, narrow
WHERE edits <= 2
