-- uses: lineage_documents, name_matches
SELECT * REPLACE (if(gbif_confidence >= 95, NULL, gbif_acceptedusagekey) AS gbif_acceptedusagekey)
FROM lineage_documents LEFT JOIN name_matches USING (scientificname)
