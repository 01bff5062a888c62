WITH bins AS (
    SELECT species, [floor(clim_chelsa.bio1 / 2), floor(clim_chelsa.bio12 / 200)] AS bin,
        count(*) / sum(count(*)) OVER (PARTITION BY species) AS portion
    FROM annotated_occurrences
    WHERE isfinite(clim_chelsa.bio1) AND isfinite(clim_chelsa.bio12)
    GROUP BY 1, 2
    QUALIFY sum(count(*)) OVER (PARTITION BY species) >= 5
)
SELECT a.species AS species_a, b.species AS species_b, split_part(a.species, ' ', 1) AS genus,
    count(*) FILTER (a.bin = b.bin) AS n_shared_bins,
        sum(if(a.bin = b.bin, least(a.portion, b.portion), 0)) AS niche_overlap
FROM bins a JOIN bins b ON split_part(a.species, ' ', 1) = split_part(b.species, ' ', 1) AND a.species < b.species
GROUP BY ALL
