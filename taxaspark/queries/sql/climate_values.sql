SELECT *
FROM (
    UNPIVOT (SELECT accession, occurrenceid, decimallatitude, decimallongitude, unnest(clim_chelsa)
        FROM annotated_occurrences)
    ON COLUMNS('^bio[0-9]+$') INTO NAME variable VALUE x
)
WHERE isfinite(x)
