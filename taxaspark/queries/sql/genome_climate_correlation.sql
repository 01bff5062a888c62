-- uses: gene_totals, climate_summary
WITH fits AS (
    SELECT variable, count(x) AS n, min(x) < max(x) AND min(y) < max(y) AND count(x) >= 3 AS is_defined,
        corr(y, x) AS r, regr_slope(y, x) AS b
    FROM (SELECT 'bio' || i AS variable FROM range(1, 20) numbers(i))
    LEFT JOIN (
        SELECT variable, median AS x, n_coding_genes / n_genes AS y
            FROM climate_summary JOIN gene_totals USING (accession)
    ) USING (variable)
    GROUP BY variable
)
SELECT variable, n AS n_accessions, if(is_defined, r, NULL) AS correlation, if(is_defined, b, NULL) AS slope FROM fits
