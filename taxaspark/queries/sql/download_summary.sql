-- uses: species_fetch_status
SELECT count(*) FILTER (status = 'SUCCESS') AS species_succeeded,
    count(*) FILTER (status = 'FAILURE') AS species_failed,
    coalesce(sum(n_occurrences), 0)::BIGINT AS occurrences_written
FROM species_fetch_status
