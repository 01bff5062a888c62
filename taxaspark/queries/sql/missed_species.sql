-- uses: run_names, artifact_listing
WITH seen AS (
    SELECT window_start, run_ts, species_key, list(evidence) AS kinds
    FROM (
        SELECT window_start, run_ts, species_key, evidence FROM run_names
        UNION SELECT window_start, run_ts, species_key, stage FROM artifact_listing
    )
    GROUP BY ALL
), stages(stage, went_in, came_out) AS (
    VALUES ('download', 'expected', 'raw'), ('cleaning', 'raw', 'cleaned'), ('spatial', 'cleaned', 'summarized')
)
SELECT window_start, run_ts, stage, species_key, list_contains(kinds, 'dead') AS in_dead_letters
FROM seen JOIN stages ON list_contains(kinds, went_in) AND NOT list_contains(kinds, came_out)
