-- uses: raw_numbers
SELECT lat AS decimallatitude, lon AS decimallongitude, count(*) AS count_estimate
FROM raw_numbers
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY lat, lon
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
