-- uses: cleaning_verdicts
SELECT file_name, count(*) AS total_records,
    count(*) FILTER (verdict NOT IN ('no_coordinates', 'zero')) AS after_zero,
    count(*) FILTER (verdict NOT IN ('no_coordinates', 'zero', 'out_of_range')) AS after_range,
    count(*) FILTER (verdict IN ('sea', 'centroid', 'duplicate', 'kept')) AS after_uncertainty,
    count(*) FILTER (verdict IN ('centroid', 'duplicate', 'kept')) AS after_land,
    count(*) FILTER (verdict IN ('duplicate', 'kept')) AS after_centroid,
    count(*) FILTER (verdict = 'kept') AS retained_records,
    round_even(round(1e8 * retained_records / total_records) / 1e4, 0) / 100 AS percent_retained
FROM cleaning_verdicts
GROUP BY file_name
