-- uses: place_distances
SELECT species, lat AS decimallatitude, lon AS decimallongitude,
    min(metres) FILTER (lat <> other_lat OR lon <> other_lon) AS nearest_m,
        coalesce(nearest_m > 1e6, false) AS is_outlier
FROM place_distances
GROUP BY species, lat, lon
