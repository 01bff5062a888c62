-- uses: gtf_load_job
SELECT accession, 'repeated_gene' AS problem, gene_id AS feature_name, count(*) AS n_rows
FROM gtf_load_job WHERE gene_id IS NOT NULL GROUP BY 1, 3 HAVING count(*) FILTER (record_type = 'gene') > 1
UNION ALL
SELECT accession, 'missing_gene', gene_id, count(*)
FROM gtf_load_job WHERE gene_id IS NOT NULL GROUP BY 1, 3 HAVING NOT bool_or(record_type = 'gene')
UNION ALL
SELECT accession, 'missing_transcript', transcript_id, count(*)
FROM gtf_load_job WHERE transcript_id IS NOT NULL GROUP BY 1, 3 HAVING NOT bool_or(record_type = 'transcript')
UNION ALL
SELECT accession, 'no_exons', transcript_id, count(*)
FROM gtf_load_job WHERE transcript_id IS NOT NULL GROUP BY 1, 3
HAVING bool_or(record_type = 'transcript') AND NOT bool_or(record_type = 'exon')
