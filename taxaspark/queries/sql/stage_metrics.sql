-- uses: catalog_scan, species_fetch_status, raw_numbers, gtf_url_lookup
WITH records AS (
    SELECT decimallatitude IS NULL OR decimallongitude IS NULL
            OR coalesce(coordinateuncertaintyinmeters, '') IN ('', 'NaN') AS is_missing,
        lat IS NULL OR lon IS NULL OR uncertainty IS NULL AS is_invalid
    FROM raw_numbers
), files AS (
    SELECT coalesce(accession <> '' AND accession IN (SELECT accession FROM gtf_lines), false) AS is_there
    FROM gtf_url_lookup
)
SELECT (SELECT count(*) FROM catalog_scan WHERE n_annotations > 0) AS catalog_emitted,
    (SELECT count(*) FROM species_fetch_status WHERE status = 'SUCCESS') AS species_processed,
    (SELECT count(*) FROM species_fetch_status WHERE status = 'FAILURE') AS species_failed,
    (SELECT coalesce(sum(n_occurrences), 0)::BIGINT FROM species_fetch_status) AS occurrences_written,
    (SELECT count(*) FROM records WHERE is_missing) AS missing_fields,
    (SELECT count(*) FROM records WHERE is_invalid AND NOT is_missing) AS invalid_numeric,
    (SELECT count(*) FROM records WHERE NOT is_invalid) AS bufferable,
    (SELECT count(*) FROM files) AS gtf_found,
    (SELECT count(DISTINCT tax_id) FROM gate_log WHERE status = 'validated') - (SELECT count(*)
        FROM files) AS gtf_missing,
    (SELECT count(*) FROM files WHERE is_there) AS gtf_downloaded,
    (SELECT count(*) FROM files WHERE NOT is_there) AS gtf_failed
