WITH lists AS (
    SELECT species, tax_id, unnest(['realm', 'biome', 'ecoregion']) AS region_field,
        unnest([biogeo_ecoregion.realm, biogeo_ecoregion.biome, biogeo_ecoregion.ecoregion]) AS named
    FROM annotated_occurrences
), merged AS (
    SELECT species, region_field, min(tax_id) AS tax_id, list_sort(list_distinct(flatten(list(named)))) AS region_values
    FROM lists GROUP BY ALL HAVING count(named) > 0
)
SELECT species, region_field, tax_id, len(region_values) AS region_count, region_values FROM merged
