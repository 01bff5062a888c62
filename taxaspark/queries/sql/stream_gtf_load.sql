-- uses: gtf_load_job
SELECT accession, record_type, count(*) AS n_rows, count(DISTINCT gene_id) AS n_genes,
    count(DISTINCT transcript_id) AS n_transcripts
FROM gtf_load_job
GROUP BY ALL
