WITH RECURSIVE walk(usagekey, path) AS (
    SELECT usagekey, [usagekey] FROM name_backbone
    UNION ALL
    SELECT w.usagekey, list_append(path, onward.usagekey)
    FROM walk w
    JOIN name_backbone here ON here.usagekey = path[-1] AND here.taxonomicstatus = 'SYNONYM'
    JOIN name_backbone onward ON onward.usagekey = here.acceptedusagekey
    WHERE NOT list_contains(path, onward.usagekey)
)
SELECT w.usagekey,
    CASE WHEN taxonomicstatus <> 'SYNONYM' THEN 'resolved' WHEN list_contains(path, acceptedusagekey) THEN 'cycle'
        ELSE 'dangling' END AS outcome,
    if(outcome = 'resolved', b.usagekey, NULL) AS resolved_key,
    if(outcome = 'resolved', canonicalname, NULL) AS resolved_name,
    if(outcome = 'resolved', len(path) - 1, NULL) AS n_hops
FROM walk w JOIN name_backbone b ON b.usagekey = path[-1]
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY w.usagekey)
