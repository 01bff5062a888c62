-- uses: species_places
SELECT species, a.lat, a.lon, b.lat AS other_lat, b.lon AS other_lon,
    2 * 6371000 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) AS metres
FROM species_places a JOIN species_places b USING (species)
