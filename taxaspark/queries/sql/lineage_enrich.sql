-- uses: lineage_documents
SELECT c.tax_id, d.* EXCLUDE (tax_id) REPLACE (if(d.tax_id IS NULL, 'Retry failed', ena_error) AS ena_error)
FROM genome_catalog c LEFT JOIN lineage_documents d ON c.tax_id = d.tax_id
