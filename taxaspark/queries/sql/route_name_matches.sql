-- uses: routed_documents
SELECT tax_id, scientificname, gbif_matchtype, gbif_confidence,
    if(gbif_confidence >= 95, 'validated', 'to_check') AS status
FROM genome_catalog LEFT JOIN routed_documents USING (tax_id)
