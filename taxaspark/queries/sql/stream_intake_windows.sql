-- uses: feed_rows
SELECT to_timestamp(epoch(date_trunc('week', make_timestamp(epoch_us(lastinterpreted))))) AS week_start, datasetkey,
    count(*) AS n_rows, count(*) FILTER (is_eligible) AS n_eligible,
    count(*) FILTER (is_eligible AND coordinateuncertaintyinmeters BETWEEN 1000 AND 5000) AS n_in_band,
    count(*) FILTER (hasgeospatialissue) AS n_flagged
FROM feed_rows
GROUP BY 1, 2
