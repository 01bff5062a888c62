-- uses: ecoregion_presence
SELECT ecoregion, sum(n_rows)::BIGINT AS n_records, n_species, count(*) FILTER (n_ecoregions = 1) AS n_endemic,
    first(species ORDER BY n_rows DESC, species) AS top_species, max(n_rows) AS top_records
FROM ecoregion_presence
GROUP BY ecoregion, n_species
