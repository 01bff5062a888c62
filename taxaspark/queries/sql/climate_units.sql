WITH converted AS (
    SELECT cell_row, cell_col, variable, CASE
        WHEN NOT isfinite(x) THEN NULL
        WHEN variable SIMILAR TO 'bio(1|5|6|8|9|10|11)' THEN round_even(round((x * 0.1 - 273.15) * 1e6) / 1e4, 0) / 100
        WHEN variable SIMILAR TO 'bio1[2346789]' THEN round_even(round(x * 0.1 * 1e6) / 1e6, 0)
        ELSE round_even(round(x * 1e6) / 1e4, 0) / 100 END AS x
    FROM climate_cells UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS('^bio[0-9]+$')))
)
PIVOT converted ON variable IN (
    'bio1', 'bio2', 'bio3', 'bio4', 'bio5', 'bio6', 'bio7', 'bio8', 'bio9', 'bio10',
    'bio11', 'bio12', 'bio13', 'bio14', 'bio15', 'bio16', 'bio17', 'bio18', 'bio19'
) USING first(x)
