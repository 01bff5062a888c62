-- uses: incremental_gate, routed_documents
SELECT t.*, d.* EXCLUDE (tax_id) REPLACE (if(d.tax_id IS NULL, 'Retry failed', ena_error) AS ena_error),
    if(gbif_confidence >= 95, 'validated', 'to_check') AS status
FROM incremental_gate t LEFT JOIN routed_documents d ON t.tax_id = d.tax_id
