"""Load climate rasters from text exports (``gdal_translate -of XYZ``), and read and write the resulting cell table."""

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    rint,
    split,
    substr,
    trim,
    when,
)

from taxaspark import filesystem
from taxaspark.functions.geodesy import is_valid_coordinate
from taxaspark.functions.numbers import is_finite
from taxaspark.grid import ZONE_CELLS, ZONES, Grid
from taxaspark.operators.relational import (
    unpivot_values,
    computed_once,
    get_task_count_for_size,
    union_all,
)
from taxaspark.schemas import CLIMATE_VARIABLES, DOUBLE, LONG, struct, uniform
from taxaspark.sources.vector import WGS84_NAMES, validate_rows
from taxaspark.workspace import estimate_scan_bytes

CRS_HEADER = "# crs="
# Target input size per task. Each task aggregates its cells in memory.
TEXT_BYTES_PER_TASK = 2**27

_ZONE_COLUMNS = tuple(ZONES.values())
_SIDECAR_SUFFIXES = (".prj", ".xml", ".md")
_WGS84_WKT_PATTERN = r'\A\s*GEOGCR?S\["(WGS 84|GCS_WGS_1984)"'
# Maximum offset of an exported point from a cell centre, in cells.
_CENTRE_TOLERANCE = 0.1


def list_layer_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the layer paths in a folder, keyed by variable (the second ``_``-separated token of the file name)."""
    layer_paths = {}
    for name in filesystem.list_dir(spark, folder):
        tokens = name.split("_")
        if (
            len(tokens) > 1
            and not name.startswith(("_", "."))
            and not name.endswith(_SIDECAR_SUFFIXES)
        ):
            variable = PurePosixPath(tokens[1]).stem.lower()
            if variable in layer_paths or not variable.isalnum():
                raise ValueError(
                    f"The layer {name} in {folder} does not name a variable of its own."
                )
            layer_paths[variable] = f"{folder}/{name}"
    if not layer_paths:
        raise FileNotFoundError(
            f"{folder} holds no layer named like climate_<variable>_v1."
        )
    return layer_paths


def _check_projection_files(spark: SparkSession, folder: str) -> None:
    if filesystem.glob_exists(spark, f"{folder}/*.prj"):
        projections_df = spark.read.text(f"{folder}/*.prj", wholetext=True).select(
            "value", "_metadata.file_name"
        )
        if invalid_row := projections_df.filter(
            ~col("value").rlike(_WGS84_WKT_PATTERN)
        ).first():
            raise ValueError(
                f"{invalid_row.file_name} says that its layer is not in EPSG:4326."
            )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Validate any CRS headers, then drop comments and blank lines."""
    line = col("value")
    declared_crs = trim(substr(line, lit(len(CRS_HEADER) + 1)))
    is_valid_crs = ~line.startswith(CRS_HEADER) | declared_crs.isin(*WGS84_NAMES)
    validated_df = validate_rows(
        lines_df, is_valid_crs, "The layer is not in EPSG:4326", declared_crs
    )
    return validated_df.filter(~line.startswith("#") & (trim(line) != ""))


def _parse_xyz_lines(lines_df: DataFrame, grid: Grid) -> DataFrame:
    """Parse each ``x y value`` line and add ``cell_row``, ``cell_col`` and ``reading`` columns."""
    x, y, value = (get("words", index).try_cast("double") for index in range(3))
    points_df = computed_once(
        lines_df.withColumn("words", split(trim("value"), " ")),
        row=grid.rows_down_to(y) - 0.5,
        column=grid.columns_up_to(x) - 0.5,
        reading=value,
    )
    row, column = col("row"), col("column")
    is_centre = (
        greatest(F.abs(row - rint(row)), F.abs(column - rint(column)))
        < _CENTRE_TOLERANCE
    )
    is_on_grid = is_centre & is_valid_coordinate(
        grid.centre_lat(row), grid.centre_lon(column)
    )
    validated_df = validate_rows(
        points_df, is_on_grid, "A point is not a cell centre in EPSG:4326", col("value")
    )
    return validated_df.withColumns(
        {"cell_row": rint(row).cast("long"), "cell_col": rint(column).cast("long")}
    )


def read_raster_layers(
    spark: SparkSession, folder: str, nodata: float | None = None, grid: Grid = Grid()
) -> DataFrame:
    """Read a folder of raster layers into one row per populated cell, with one column per variable.

    Each layer has one ``x y value`` line per cell. Values that are not finite numbers, or equal ``nodata``, are
    dropped. The job fails if a ``.prj`` file or ``# crs=...`` header declares a CRS other than EPSG:4326, or if a
    layer's points are not aligned with the grid.
    """
    _check_projection_files(spark, folder)
    layer_paths = list_layer_files(spark, folder)
    reading = col("reading")
    lines_df = union_all(
        *(
            spark.read.text(path).withColumn("layer", lit(i))
            for i, path in enumerate(layer_paths.values())
        )
    )
    return (
        _parse_xyz_lines(_filter_data_lines(lines_df), grid)
        .filter(is_finite(reading) & ~reading.eqNullSafe(nodata))
        # A cell's values come from different files, so partial aggregation before the shuffle would not help.
        .repartition(
            get_task_count_for_size(
                lines_df, estimate_scan_bytes(lines_df), TEXT_BYTES_PER_TASK
            ),
            "cell_row",
            "cell_col",
        )
        .groupBy("cell_row", "cell_col")
        .agg(
            *(
                F.max(when(col("layer") == index, reading)).alias(name)
                for index, name in enumerate(layer_paths)
            )
        )
    )


def write_cells(cells_df: DataFrame, path: str) -> None:
    """Write cells to a new table, partitioned by grid zone so that spatial filters can prune partitions."""
    zone_exprs = {
        zone: floor(col(index_col) / ZONE_CELLS) for index_col, zone in ZONES.items()
    }
    sorted_df = (
        cells_df.withColumns(zone_exprs)
        .hint("rebalance", *_ZONE_COLUMNS)
        .sortWithinPartitions(*_ZONE_COLUMNS, "cell_row", "cell_col")
    )
    sorted_df.write.partitionBy(*_ZONE_COLUMNS).parquet(path)


def is_cell_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains a Parquet cell table rather than text layers."""
    return any(
        name.endswith(".parquet") or name.startswith(_ZONE_COLUMNS)
        for name in filesystem.list_dir(spark, path)
    )


def read_cells(
    spark: SparkSession,
    path: str,
    variables: Sequence[str] = CLIMATE_VARIABLES,
    bbox: tuple[float, float, float, float] | None = None,
    grid: Grid = Grid(),
) -> DataFrame:
    """Read a cell table, optionally filtered to the cells that intersect ``bbox`` (west, south, east, north).

    Zone columns are retained so that downstream filters can prune partitions. They are null in a table without zones.
    """
    schema = struct(
        uniform(["cell_row", "cell_col"], LONG),
        uniform(variables, DOUBLE),
        uniform(_ZONE_COLUMNS, LONG),
    )
    cells_df = spark.read.schema(schema).parquet(path)
    if bbox:
        west, south, east, north = map(lit, bbox)
        min_cell = grid.cell_of(west, north)
        max_cell = grid.cell_of(east, south)
        for zone, index_col in zip(map(col, _ZONE_COLUMNS), min_cell):
            in_zone_range = zone.between(
                floor(min_cell[index_col] / ZONE_CELLS),
                floor(max_cell[index_col] / ZONE_CELLS),
            )
            cells_df = cells_df.filter(zone.isNull() | in_zone_range).filter(
                col(index_col).between(min_cell[index_col], max_cell[index_col])
            )
    return cells_df


def block_statistics(cells_df: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Compute each variable's count, min, max and mean per one-degree block, to check a newly loaded raster."""
    block_cols = [
        floor(col(f"cell_{axis}") / grid.cells_per_degree).alias(f"block_{axis}")
        for axis in ("row", "col")
    ]
    value_cols = {
        name: [col(name).alias("value")]
        for name in cells_df.drop(*ZONES, *_ZONE_COLUMNS).columns
    }
    return (
        cells_df.select(unpivot_values("variable", value_cols), *block_cols)
        .filter(col("value").isNotNull())
        .groupBy("variable", "block_row", "block_col")
        .agg(
            count("*").alias("n_cells"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
        )
    )
