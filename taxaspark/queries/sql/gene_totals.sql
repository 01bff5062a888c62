-- uses: gtf_load_job
SELECT accession, count(DISTINCT gene_id) AS n_genes,
    count(DISTINCT gene_id) FILTER (gene_biotype = 'protein_coding') AS n_coding_genes
FROM gtf_load_job
WHERE record_type = 'gene' AND gene_id IS NOT NULL
GROUP BY accession
