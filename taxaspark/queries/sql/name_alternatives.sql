-- uses: backbone_match, close_spellings
SELECT name AS scientificname, row_number() OVER (PARTITION BY name ORDER BY edits, usagekey) AS choice_no,
    usagekey, b.canonicalname, taxonomicstatus, edits AS edit_distance
FROM close_spellings JOIN name_backbone b USING (usagekey)
WHERE name IN (SELECT scientificname FROM backbone_match WHERE gbif_matchtype <> 'EXACT')
QUALIFY choice_no <= 5
