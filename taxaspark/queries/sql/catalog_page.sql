-- uses: catalog_scan
SELECT tax_id, row_number() OVER (ORDER BY tax_id) AS entry_no, accession, species, n_annotations
FROM catalog_scan
QUALIFY entry_no <= 10
