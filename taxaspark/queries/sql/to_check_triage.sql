-- uses: run_lines
SELECT file_path, line_no, window_start, run_ts, doc ->> 'tax_id' AS tax_id, doc ->> 'accession' AS accession,
    doc ->> 'species' AS species,
    CASE WHEN json_type(doc, '$.ena_error') = 'VARCHAR' AND (doc ->> 'ena_error') <> '' THEN 'rerun'
        WHEN list_contains(json_keys(doc), 'gbif_matchType') THEN 'taxonomic_issue' ELSE 'neither' END AS triage
FROM run_lines
WHERE artifact = 'taxonomy/taxonomy_tocheck.jsonl' AND doc IS NOT NULL
