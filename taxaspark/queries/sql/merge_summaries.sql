-- uses: climate_summary
WITH accessions AS (
    SELECT accession, count(*) AS n_records,
        list_sort(list_distinct(flatten(list(named) FILTER (named IS NOT NULL)))) AS ecoregion_values
    FROM (SELECT accession, biogeo_ecoregion.ecoregion AS named FROM annotated_occurrences)
    GROUP BY accession
)
SELECT a.accession, n_records, temperature.mean AS bio1_mean, rain.median AS bio12_median, ecoregion_values
FROM accessions a
LEFT JOIN climate_summary temperature ON temperature.accession = a.accession AND temperature.variable = 'bio1'
LEFT JOIN climate_summary rain ON rain.accession = a.accession AND rain.variable = 'bio12'
