-- uses: lineage_documents, close_spellings
WITH wanted AS (
    SELECT DISTINCT scientificname AS name FROM lineage_documents WHERE scientificname <> ''
), candidates(name, kind, confidence, usagekey) AS (
    SELECT name, 'EXACT', 100, usagekey FROM wanted JOIN name_backbone ON canonicalname = name
    WHERE taxonrank IN ('SPECIES', 'SUBSPECIES')
    UNION ALL
    SELECT name, 'FUZZY', 100 - 4 * edits, usagekey FROM close_spellings
    WHERE edits > 0 AND split_part(name, ' ', 1) = split_part(canonicalname, ' ', 1)
    UNION ALL
    SELECT name, 'HIGHERRANK', 90, usagekey FROM wanted JOIN name_backbone ON canonicalname = split_part(name, ' ', 1)
    WHERE taxonrank = 'GENUS'
    UNION ALL
    SELECT name, 'NONE', 0, NULL FROM wanted
)
SELECT name AS scientificname, kind AS gbif_matchtype, confidence AS gbif_confidence, c.usagekey AS gbif_usagekey,
    b.scientificname AS gbif_scientificname, taxonrank AS gbif_rank, taxonomicstatus AS gbif_status,
    acceptedusagekey AS gbif_acceptedusagekey
FROM candidates c LEFT JOIN name_backbone b ON b.usagekey = c.usagekey
QUALIFY row_number() OVER (PARTITION BY name ORDER BY confidence DESC, c.usagekey) = 1
