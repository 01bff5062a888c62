SELECT ecoregion, species, count(*) AS n_rows, count(*) OVER (PARTITION BY species) AS n_ecoregions,
    count(*) OVER (PARTITION BY ecoregion) AS n_species
FROM (SELECT species, unnest(list_distinct(biogeo_ecoregion.ecoregion)) AS ecoregion FROM annotated_occurrences)
GROUP BY ecoregion, species
