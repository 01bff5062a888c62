-- uses: run_lines, run_names, missed_species, to_check_triage
WITH facts(window_start, run_ts, fact, species_key) AS (
    SELECT DISTINCT window_start, run_ts, 'file', NULL FROM run_lines
    UNION ALL SELECT DISTINCT window_start, run_ts, evidence, species_key FROM run_names
    UNION ALL SELECT window_start, run_ts, stage, species_key FROM missed_species
    UNION ALL SELECT window_start, run_ts, triage, NULL FROM to_check_triage
)
SELECT window_start, run_ts, count(*) FILTER (fact = 'expected') AS total_species_in_run,
    count(DISTINCT species_key) FILTER (fact IN ('download', 'cleaning', 'spatial'))
        + count(*) FILTER (fact IN ('rerun', 'taxonomic_issue')) AS total_species_missed,
    count(*) FILTER (fact = 'taxonomic_issue') AS taxonomy_issues,
        count(*) FILTER (fact = 'rerun') AS taxonomy_ena_rerun,
    count(*) FILTER (fact = 'download') AS rerun_occs_download,
        count(*) FILTER (fact = 'cleaning') AS rerun_occs_cleaning,
    count(*) FILTER (fact = 'spatial') AS rerun_spatial_issues
FROM facts
GROUP BY window_start, run_ts
