-- uses: to_check_triage, routed_documents
SELECT file_path, line_no, t.tax_id, accession, species,
    d.* EXCLUDE (tax_id) REPLACE (
        CASE WHEN coalesce(t.tax_id, '') = '' THEN 'Missing tax_id' WHEN d.tax_id IS NULL THEN 'Retry failed'
            ELSE ena_error END
        AS ena_error),
    if(gbif_confidence >= 95, 'validated', 'to_check') AS status
FROM to_check_triage t LEFT JOIN routed_documents d ON t.tax_id = d.tax_id::VARCHAR
WHERE triage = 'rerun'
