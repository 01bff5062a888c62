-- uses: latest_versions
WITH RECURSIVE walk(usagekey, path) AS (
    SELECT usagekey, [usagekey] FROM name_backbone
    UNION ALL
    SELECT w.usagekey, list_append(path, above.usagekey)
    FROM walk w
    JOIN name_backbone here ON here.usagekey = path[-1]
    JOIN name_backbone above ON above.usagekey = here.parentkey
    WHERE NOT list_contains(path, above.usagekey)
), clades AS (
    SELECT path[-1] AS usagekey, count(DISTINCT w.usagekey) - 1 AS n_descendants,
        count(gbifid) FILTER (len(path) = 1) AS n_own_records, count(gbifid) AS n_clade_records
    FROM walk w LEFT JOIN latest_versions ON taxonkey = w.usagekey
    GROUP BY 1
)
SELECT * FROM (SELECT usagekey, count(*) - 1 AS n_ancestors FROM walk GROUP BY 1) JOIN clades USING (usagekey)
