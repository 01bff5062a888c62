-- uses: feed_rows
SELECT gbifid, count(DISTINCT lastinterpreted) AS n_versions, min(lastinterpreted) AS first_seen,
    max(lastinterpreted) AS last_seen, arg_max(is_eligible, lastinterpreted) AS eligible_now,
    bool_or(is_eligible) AS ever_eligible
FROM feed_rows
GROUP BY gbifid
