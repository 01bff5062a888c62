-- uses: gtf_load_job
WITH named AS (
    SELECT accession, translate(gene_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS gene,
        count(*) OVER (PARTITION BY accession) AS n
    FROM gtf_load_job WHERE record_type = 'gene' AND gene_name <> '' GROUP BY 1, 2 QUALIFY n >= 5
)
SELECT a.accession AS accession_a, b.accession AS accession_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM named a JOIN named b ON a.gene = b.gene AND a.accession < b.accession
GROUP BY a.accession, b.accession, a.n, b.n
HAVING jaccard >= 0.5
