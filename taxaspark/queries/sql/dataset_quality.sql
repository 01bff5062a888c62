-- uses: cleaning_verdicts
SELECT datasetkey, count(*) AS n_rows, count(DISTINCT file_name) AS n_species,
    count(*) FILTER (verdict IN ('no_coordinates', 'zero', 'out_of_range')) AS n_bad_coordinates,
    count(*) FILTER (verdict = 'uncertainty') AS n_uncertainty, count(*) FILTER (verdict = 'sea') AS n_sea,
    count(*) FILTER (verdict = 'centroid') AS n_centroid, avg((verdict IN ('kept', 'duplicate'))::INT) AS pass_share,
    first(verdict ORDER BY n_alike DESC, verdict) FILTER (verdict NOT IN ('kept', 'duplicate')) AS main_fault
FROM (SELECT *, count(*) OVER (PARTITION BY datasetkey, verdict) AS n_alike FROM cleaning_verdicts)
GROUP BY datasetkey
