WITH mentions AS (
    SELECT file_name, gbifid, iucnredlistcategory, unnest(range(4)) AS admin_level,
        unnest([gadm.level0, gadm.level1, gadm.level2, gadm.level3]) AS area
    FROM raw_occurrences
), spread AS (
    SELECT *, count(DISTINCT area.gid) OVER (PARTITION BY admin_level, file_name) AS n_areas FROM mentions
        WHERE area.gid <> ''
)
SELECT admin_level, area.gid AS gid, min(area.name) AS area_name, count(DISTINCT gbifid) AS n_records,
    count(DISTINCT file_name) AS n_species,
    count(DISTINCT file_name) FILTER (iucnredlistcategory IN ('VU', 'EN', 'CR')) AS n_threatened,
    count(DISTINCT file_name) FILTER (n_areas = 1) AS n_endemic
FROM spread
GROUP BY 1, 2
