-- uses: catalog_scan, gate_key_scan
SELECT tax_id, accession, species, tax_id::VARCHAR IN (SELECT gated_id FROM gate_key_scan) AS taxon_gated
FROM catalog_scan c
WHERE accession <> '' AND NOT EXISTS (SELECT 1 FROM gate_log g WHERE g.accession = c.accession)
