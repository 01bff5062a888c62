"""Zonal statistics of a climate raster over buffers and regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from taxaspark.functions.climate import (
    MEAN_TEMPERATURE,
    YEARLY_RAIN,
    climate_units,
    real_units,
)
from taxaspark.functions.geometry import contains_point
from taxaspark.functions.numbers import clamp, finite_or_null
from taxaspark.grid import ZONE_CELLS, ZONES, Grid
from taxaspark.operators.buffers import (
    BUFFERS_PER_TASK,
    buffer_boxes,
    buffer_slabs,
    reach_at,
)
from taxaspark.operators.relational import computed_once, span, union_all
from taxaspark.operators.tiles import (
    TILE_KEY,
    build_polygon_tiles,
    point_tile_key,
    explode_box_tiles,
)
from taxaspark.schemas import CLIMATE_VARIABLES, LOCATION_COLUMNS
from taxaspark.workspace import is_small_scan, prepare_lookup_scan, prepare_lookup_table

# Cells in a block share a join key. A block is one band of raster rows by one strip of columns. Larger blocks split
# fewer buffers, but each run is compared with every cell in its block.
BAND_ROWS = 16
STRIP_CELLS = 32

# The raster scan gets one range predicate per map sector, so at most 7 x 13 predicates.
_SECTOR_DEGREES = 30


def _compute_raster_runs(sites: DataFrame, grid: Grid, key: Sequence[str]) -> DataFrame:
    """Return the run of cells (``first_col`` to ``last_col``) centred inside each buffer, per raster row."""
    first_row = floor(grid.rows_down_to(col("top_lat")) + 0.5)
    last_row = floor(grid.rows_down_to(col("bottom_lat")) + 0.5) - 1
    rows = buffer_slabs(buffer_boxes(sites)).withColumn(
        "cell_row", explode(span(first_row, last_row))
    )
    rows = rows.withColumn("reach", reach_at(grid.centre_lat(col("cell_row"))))
    west = greatest(col("centre_lon") - col("reach"), lit(-180.0))
    east = least(col("centre_lon") + col("reach"), lit(180.0))
    runs = computed_once(
        rows,
        first_col=ceil(grid.columns_up_to(west) - 0.5),
        last_col=floor(grid.columns_up_to(east) - 0.5),
    )
    return runs.select(*key, "cell_row", "first_col", "last_col")


def crop_cells(cells: DataFrame, boxes: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Filter cells to the extents of the bounding boxes, using predicates that prune partitions and row groups."""
    nw_cell = grid.cell_of(col("west"), col("north"))
    se_cell = grid.cell_of(col("east"), col("south"))
    sectors = boxes.groupBy(
        *(floor(col(side) / _SECTOR_DEGREES) for side in ("north", "west"))
    )
    extents = sectors.agg(
        *(
            array(F.min(nw_cell[index]), F.max(se_cell[index])).alias(index)
            for index in ZONES
        )
    ).collect()

    def build_extent_predicate(columns: dict[str, str], cells_per_unit: int) -> str:
        predicates = {
            " AND ".join(
                f"{name} >= {extent[index][0] // cells_per_unit} AND {name} <= {extent[index][1] // cells_per_unit}"
                for index, name in columns.items()
            )
            for extent in extents
        }
        return " OR ".join(sorted(predicates)) or "false"

    cells = cells.filter(build_extent_predicate({index: index for index in ZONES}, 1))
    if "zone_row" in cells.columns:
        cells = cells.filter(
            f"zone_row IS NULL OR {build_extent_predicate(ZONES, ZONE_CELLS)}"
        )
    return cells.drop(*ZONES.values())


def _get_covered_tiles(boxes: DataFrame) -> DataFrame:
    """Return each map tile intersected by ``boxes``, with their count (``n_boxes``) and combined bounding box."""
    agg_by_side = {"west": F.min, "south": F.min, "east": F.max, "north": F.max}
    bounds = (agg_fn(side).alias(side) for side, agg_fn in agg_by_side.items())
    return prepare_lookup_table(
        explode_box_tiles(boxes)
        .groupBy(*TILE_KEY)
        .agg(count("*").alias("n_boxes"), *bounds)
    )


def _filter_cells_by_tiles(
    covered_tiles: DataFrame, cells: DataFrame, grid: Grid
) -> DataFrame:
    """Filter cells to ``covered_tiles`` so that a small job does not shuffle the global raster."""
    tile_key = point_tile_key(
        grid.centre_lon(col("cell_col")), grid.centre_lat(col("cell_row"))
    )
    return (
        cells.withColumns(tile_key)
        .join(covered_tiles, TILE_KEY, "left_semi")
        .drop(*TILE_KEY)
    )


def _with_salt_count(df: DataFrame, covered_tiles: DataFrame, grid: Grid) -> DataFrame:
    """Add ``n_parts``, the salt count for each row's block, based on the buffer count of the tile at its centre."""
    lon = grid.centre_lon((col("strip") + 0.5) * STRIP_CELLS)
    lat = grid.centre_lat((col("band") + 0.5) * BAND_ROWS)
    skewed_tiles = covered_tiles.filter(col("n_boxes") > BUFFERS_PER_TASK).select(
        *TILE_KEY, "n_boxes"
    )
    n_parts = coalesce(ceil(col("n_boxes") / BUFFERS_PER_TASK), lit(1)).alias("n_parts")
    return (
        df.withColumns(point_tile_key(lon, lat))
        .join(skewed_tiles, TILE_KEY, "left")
        .select(*df.columns, n_parts)
    )


def find_cells_in_buffers(
    sites: DataFrame,
    cells: DataFrame,
    grid: Grid = Grid(),
    key: Sequence[str] = LOCATION_COLUMNS,
    covered_tiles: DataFrame | None = None,
) -> DataFrame:
    """Return one row per site (identified by ``key``) and raster cell whose centre lies in the site's buffer.

    Buffers are joined as runs of cells rather than individual cells, so the number of shuffled rows scales with
    buffer height, not area. Runs in one band are co-located with their cells, so most buffers can be fully
    aggregated in a single task. A broadcast raster needs no banding. Where ``covered_tiles`` shows skew, the join
    key is salted to spread sites across tasks, and the cells are replicated for each salt value.
    """
    band_rows = 1 if is_small_scan(cells) else BAND_ROWS
    band = floor(col("cell_row") / band_rows).alias("band")

    def get_block_offset(column: str) -> Column:
        col_offset = clamp(col(column) - col("strip") * STRIP_CELLS, 0, STRIP_CELLS - 1)
        return pmod("cell_row", band_rows) * STRIP_CELLS + col_offset

    strips = span(
        floor(col("first_col") / STRIP_CELLS), floor(col("last_col") / STRIP_CELLS)
    )
    runs = _compute_raster_runs(sites, grid, key).withColumn("strip", explode(strips))
    run_bounds = get_block_offset("first_col").alias("first_place"), get_block_offset(
        "last_col"
    ).alias("last_place")
    keyed_cells = cells.withColumn("strip", floor(col("cell_col") / STRIP_CELLS))
    keyed_cells = keyed_cells.select(
        "*", band, get_block_offset("cell_col").alias("place")
    )
    runs = runs.select(*key, band, "strip", *run_bounds)
    join_keys = ["band", "strip"]
    if covered_tiles is not None and band_rows > 1:
        runs = _with_salt_count(runs, covered_tiles, grid).withColumn(
            "part", pmod(xxhash64(*key), "n_parts")
        )
        all_salts = explode(sequence(lit(0), col("n_parts") - 1))
        keyed_cells = _with_salt_count(keyed_cells, covered_tiles, grid).withColumn(
            "part", all_salts
        )
        join_keys.append("part")
    matches = runs.join(prepare_lookup_scan(keyed_cells), join_keys)
    return matches.filter("place BETWEEN first_place AND last_place").select(
        *key, *cells.columns
    )


def compute_zonal_climate(
    sites: DataFrame,
    cells: DataFrame,
    variables: Sequence[str] = CLIMATE_VARIABLES,
    grid: Grid = Grid(),
    key: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Compute the cell count and the mean of each variable, in physical units, over each site's buffer.

    A variable with no values in the buffer is null; there is no fallback to the nearest cell. The ``key`` columns
    uniquely identify a site, and the result is partitioned by them.
    """
    boxes, covered_tiles = buffer_boxes(sites), None
    if not is_small_scan(cells):
        # The per-tile bounding boxes contain the buffers' boxes, so one pass over the sites serves both filters.
        boxes = covered_tiles = _get_covered_tiles(boxes)
        cells = _filter_cells_by_tiles(covered_tiles, cells, grid)
    values = crop_cells(cells, boxes, grid).select(
        *ZONES, *(finite_or_null(col(name)).alias(name) for name in variables)
    )
    passthrough_cols = [name for name in LOCATION_COLUMNS if name not in key]
    # Union in a placeholder row per site to keep sites with no cells without a second join.
    means = (
        union_all(
            find_cells_in_buffers(sites, values, grid, key, covered_tiles),
            sites.select(*key, *passthrough_cols),
        )
        .groupBy(*key)
        .agg(
            *(F.max(name).alias(name) for name in passthrough_cols),
            count("cell_col").alias("n_cells"),
            *(avg(name).alias(name) for name in variables),
        )
    )
    return means.withColumns(
        {name: climate_units(name, col(name)) for name in variables}
    )


def compute_region_climate(
    regions: DataFrame,
    cells: DataFrame,
    name_col: str = "eco_name",
    grid: Grid = Grid(),
) -> DataFrame:
    """Aggregate temperature and rainfall per named region, over the cells whose centres lie strictly inside it.

    A region's polygon pieces are collected per tile, so a cell in two pieces counts once without shuffling cells.
    """
    named_regions = regions.filter(col(name_col).isNotNull())
    pieces = build_polygon_tiles(named_regions).join(
        named_regions.select("feature_id", name_col), "feature_id"
    )
    pieces = prepare_lookup_table(
        pieces.groupBy(*TILE_KEY, name_col).agg(collect_list("edges").alias("pieces"))
    )
    centres = computed_once(
        cells,
        lon=grid.centre_lon(col("cell_col")),
        lat=grid.centre_lat(col("cell_row")),
    )
    lon, lat = col("lon"), col("lat")
    temperature = real_units(MEAN_TEMPERATURE, finite_or_null(col(MEAN_TEMPERATURE)))
    return (
        centres.withColumns(point_tile_key(lon, lat))
        .join(pieces, TILE_KEY)
        .filter(exists("pieces", lambda edges: contains_point(edges, lon, lat)))
        .groupBy(name_col)
        .agg(
            count("*").alias("n_cells"),
            avg(temperature).alias("temp_mean"),
            F.min(temperature).alias("temp_min"),
            F.max(temperature).alias("temp_max"),
            avg(real_units(YEARLY_RAIN, finite_or_null(col(YEARLY_RAIN)))).alias(
                "rain_mean"
            ),
        )
    )
