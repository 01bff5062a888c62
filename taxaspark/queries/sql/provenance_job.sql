-- uses: latest_annotation
SELECT g.tax_id, coalesce(nullif(g.accession, ''), c.accession) AS accession,
    'https://portal.example/data_portal/' || g.tax_id AS portal_url, gtf_url, browser_url,
    'https://names.example/species/' || nullif(gbif_usagekey, 0) AS gbif_url
FROM gate_log g JOIN latest_annotation c ON g.tax_id = c.tax_id::VARCHAR
WHERE status = 'validated' AND n_annotations > 0
QUALIFY row_number() OVER (
    PARTITION BY g.tax_id ORDER BY date_seen DESC, g.accession DESC NULLS LAST, gbif_usagekey DESC NULLS LAST) = 1
