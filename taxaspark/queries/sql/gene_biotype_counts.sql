-- uses: gtf_load_job
SELECT *, n_genes / nullif(sum(n_genes) OVER (PARTITION BY accession), 0) AS gene_share
FROM (
    SELECT accession, gene_biotype, count(*) AS n_rows,
        count(DISTINCT gene_id) FILTER (record_type = 'gene') AS n_genes,
        count(DISTINCT transcript_id) FILTER (record_type = 'transcript') AS n_transcripts,
        count(DISTINCT exon_id) FILTER (record_type = 'exon') AS n_exons,
        count(DISTINCT protein_id) FILTER (record_type = 'CDS') AS n_proteins
    FROM gtf_load_job GROUP BY ALL
)
