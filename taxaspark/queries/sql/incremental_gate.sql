-- uses: catalog_scan, gate_key_scan
SELECT tax_id, accession, species
FROM catalog_scan
WHERE n_annotations > 0 AND tax_id::VARCHAR NOT IN (SELECT gated_id FROM gate_key_scan)
