-- uses: place_distances
WITH RECURSIVE links AS (
    SELECT species, [lat, lon] AS here, [other_lat, other_lon] AS there FROM place_distances WHERE metres <= 10000
), reach(species, here, there) AS (
    SELECT * FROM links
    UNION
    SELECT r.species, r.here, l.there FROM reach r JOIN links l ON l.species = r.species AND l.here = r.there
)
SELECT species, here[1] AS decimallatitude, here[2] AS decimallongitude, min(there)[1] AS anchor_lat,
    min(there)[2] AS anchor_lon, count(*) AS n_places
FROM reach
GROUP BY species, here
