"""Read and write occurrence records as JSON Lines, partitioned by species.

Each species, regardless of size, is written as a folder of part files, ``file_name=occ_<key>.jsonl/``. Readers also
accept the legacy single-file layout, ``occ_<key>.jsonl``, and handle both the same way.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    substring_index,
    try_to_timestamp,
    when,
)

from taxaspark import filesystem, layout
from taxaspark.functions.json_values import file_schema
from taxaspark.operators.relational import (
    computed_once,
    get_task_count_for_size,
    union_all,
)
from taxaspark.schemas import OCCURRENCE, RAW_RECORD
from taxaspark.sources.jsonl import select_schema_columns, to_json_line
from taxaspark.sources.lines import output_path, scanned_path, with_partitions
from taxaspark.sources.partitions import replace_partitions
from taxaspark.workspace import estimate_scan_bytes

_METADATA_FILE_NAMES = (layout.DEAD_LETTERS_NAME, layout.DOWNLOAD_SUMMARY_NAME)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 8
_BYTES_PER_TASK = 2**26


@contextmanager
def _scoped_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism, unless it is already configured.

    By default, Spark runs one listing task per folder, up to 10,000, however small the folders are.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None):
        yield
        return
    spark.conf.set(
        _LISTING_PARALLELISM_KEY,
        _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def _reader_options(strict: bool) -> dict[str, str]:
    return {
        "mode": "FAILFAST" if strict else "DROPMALFORMED",
        "recursiveFileLookup": "true",
    }


def _with_source_metadata(parsed_df: DataFrame) -> DataFrame:
    uri = col("_metadata.file_path")
    file_name = substring_index(output_path(scanned_path()), "/", -1)
    run_ts_str = regexp_extract(
        substring_index(uri, "/run_ts=", -1), r"\A([0-9]{8}T[0-9]{6})/", 1
    )
    run_ts = when(
        run_ts_str != "",
        try_to_timestamp(concat(run_ts_str, lit("Z")), lit("yyyyMMdd'T'HHmmssX")),
    )
    # Spark pushes this filter down to the file listing, so temporary files from interrupted writes are never opened.
    records = parsed_df.filter(
        ~file_name.isin(*_METADATA_FILE_NAMES) & ~uri.endswith(".tmp")
    )
    return select_schema_columns(
        computed_once(records, file_name=file_name, run_ts=run_ts),
        RAW_RECORD,
        "file_name",
        "run_ts",
    )


def species_file_scan(
    spark: SparkSession, pattern: str, strict: bool = True
) -> DataFrame:
    """Read species files from a folder or glob pattern, adding ``file_name`` and ``run_ts`` from each file's path.

    A malformed line fails the job, or is dropped if ``strict`` is false.
    """
    reader = spark.read.schema(file_schema(RAW_RECORD)).options(
        **_reader_options(strict)
    )
    with _scoped_listing_parallelism(spark):
        parsed_df = reader.json(with_partitions(spark, pattern))
    # Coalesce because Spark estimates the file open cost at several megabytes and would start a task per few small files.
    return _with_source_metadata(parsed_df).coalesce(
        get_task_count_for_size(
            parsed_df, estimate_scan_bytes(parsed_df), _BYTES_PER_TASK
        )
    )


def species_file_stream(spark: SparkSession, pattern: str) -> DataFrame:
    """Read species files as they arrive. This is the streaming equivalent of ``species_file_scan``."""
    return _with_source_metadata(
        spark.readStream.schema(file_schema(RAW_RECORD))
        .options(**_reader_options(True))
        .json(pattern)
    )


def list_written_species(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` of every species written by ``species_partitioned_sink``, without opening any files."""
    part_files_df = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    )
    return part_files_df.select(
        substring_index(output_path(col("path")), "/", -1).alias("file_name")
    ).distinct()


def species_partitioned_sink(
    records: DataFrame, folder: str, empty_files: DataFrame | None = None
) -> None:
    """Overwrite the entire partition of every species in ``records``, leaving other partitions unchanged.

    Each name in ``empty_files`` gets a partition with one blank line. Raises ``FileExistsError`` if the folder uses the
    legacy single-file layout, because its stale records would be read along with the new ones.
    """
    if filesystem.glob_exists(records.sparkSession, f"{folder}/occ_*.jsonl"):
        raise FileExistsError(
            f"{folder} holds plain species files, which are never replaced. Choose another folder."
        )
    lines_df = records.select(
        "file_name", to_json_line(records, *OCCURRENCE.names).alias("line")
    )
    if empty_files is not None:
        lines_df = union_all(lines_df, empty_files.select("file_name"))
    replace_partitions(lines_df, folder, "file_name")
