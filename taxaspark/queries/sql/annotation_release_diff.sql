-- uses: gtf_load_job
WITH genes AS (
    SELECT accession, gene_id, max(gene_version) AS gene_version, max(gene_biotype) AS gene_biotype
    FROM gtf_load_job WHERE record_type = 'gene' AND gene_id IS NOT NULL GROUP BY 1, 2
), releases AS (
    SELECT tax_id, annotation[-2].accession AS old_accession, annotation[-1].accession AS new_accession
        FROM genome_catalog
), compared AS (
    SELECT DISTINCT tax_id, gene_id, old_accession, new_accession
    FROM releases JOIN genes ON accession IN (old_accession, new_accession)
    WHERE old_accession IN (SELECT accession FROM genes) AND new_accession IN (SELECT accession FROM genes)
)
SELECT c.*, CASE WHEN o.gene_id IS NULL THEN 'added' WHEN n.gene_id IS NULL THEN 'removed'
    ELSE 'changed' END AS change_type,
    o.gene_version AS old_version, n.gene_version AS new_version, o.gene_biotype AS old_biotype,
        n.gene_biotype AS new_biotype
FROM compared c
LEFT JOIN genes o ON o.accession = old_accession AND o.gene_id = c.gene_id
LEFT JOIN genes n ON n.accession = new_accession AND n.gene_id = c.gene_id
WHERE [o.gene_id, o.gene_version, o.gene_biotype] IS DISTINCT FROM [n.gene_id, n.gene_version, n.gene_biotype]
