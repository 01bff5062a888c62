SELECT tax_id, if(bool_or(is_last AND status = 'validated'), 'validated', 'to_check') AS status,
    max(accession) FILTER (is_last) AS accession, max(gbif_usagekey) FILTER (is_last) AS gbif_usagekey,
    count(DISTINCT date_seen) AS n_attempts, min(date_seen) AS first_seen, max(date_seen) AS last_seen,
    min(date_seen) FILTER (status = 'validated') AS first_validated
FROM (SELECT *, date_seen = max(date_seen) OVER (PARTITION BY tax_id) AS is_last FROM gate_log)
WHERE tax_id IS NOT NULL
GROUP BY tax_id
