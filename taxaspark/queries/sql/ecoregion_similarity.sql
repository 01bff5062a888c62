-- uses: ecoregion_presence
SELECT a.ecoregion AS ecoregion_a, b.ecoregion AS ecoregion_b, a.n_species AS n_a, b.n_species AS n_b,
    count(*) AS n_shared,
    count(*) / (a.n_species + b.n_species - count(*)) AS jaccard
FROM ecoregion_presence a JOIN ecoregion_presence b ON a.species = b.species AND a.ecoregion < b.ecoregion
GROUP BY 1, 2, 3, 4
