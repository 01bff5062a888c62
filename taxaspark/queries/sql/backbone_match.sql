-- uses: name_matches, lineage_enrich
SELECT * FROM name_matches WHERE scientificname IN (SELECT scientificname FROM lineage_enrich)
