"""Stage and read gzipped gene annotation (GTF) files.

Both steps run in Python on the executors. Spark's built-in text reader can skip a corrupt file or fail on it, but
cannot report which file was truncated, and the load status needs that information.
"""

import contextlib
import http.client
import shutil
import time
import urllib.request
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    lit,
    substring_index,
    url_encode,
    when,
)

from taxaspark import filesystem
from taxaspark.functions.text import is_non_empty
from taxaspark.operators.relational import repartition_by_keys, union_all
from taxaspark.schemas import TEXT
from taxaspark.sources.task_files import opened, published
from taxaspark.workspace import prepare_lookup_table

NO_URL = "NO_URL"
ALREADY_EXISTS = "ALREADY_EXISTS"
DOWNLOADED = "DOWNLOADED"
FAILED = "FAILED"
SUFFIX = ".gtf.gz"
GTF_SUFFIX = 3  # Maximum number of copy attempts per file.
MAX_ATTEMPTS = 60  # Network timeout in seconds.

_WEB_SCHEMES = ("http://", "https://", "ftp://")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSED_BYTES, _BLOCK_BYTES = 2**16, 2**21


def staged_path(folder: str, accession: Column) -> Column:
    """Build the path of an accession's file in ``folder``. The accession is URL-encoded to prevent path traversal."""
    return concat(lit(f"{folder.rstrip('/')}/"), url_encode(accession), lit(SUFFIX))


def _open_url(url: str):
    # URLs are untrusted input and must not give access to an executor's local files.
    if not url.startswith(_WEB_SCHEMES):
        raise ValueError(f"Not a web address: {url}")
    return urllib.request.urlopen(url, timeout=MAX_ATTEMPTS)


def copy_file(
    source: str, target: str, is_link: bool, retry_wait_seconds: float
) -> bool:
    """Copy a file as is, with retries, and return whether it succeeded. The target is visible only once complete."""
    for attempt in range(GTF_SUFFIX):
        time.sleep(retry_wait_seconds * attempt)
        with contextlib.suppress(OSError, ValueError, http.client.HTTPException):
            with (
                _open_url(source) if is_link else opened(source)
            ) as input_stream, published(target) as output_stream:
                shutil.copyfileobj(input_stream, output_stream)
                if getattr(input_stream, "length", None):
                    raise OSError(
                        "The connection closed before the announced length was sent."
                    )
            return True
    return False


def gtf_stage_files(
    files: DataFrame,
    staging: str,
    mirror: str | None = None,
    retry_wait_seconds: float = 1.0,
) -> DataFrame:
    """Download the ``gtf_url`` of every ``accession`` to ``staging``, and add ``gtf_path`` and ``status`` columns.

    If ``mirror`` is set, files are copied from that folder instead; it must have the same layout as ``staging``.
    Existing files are listed before any copy starts, so a retried task still reports its files as downloaded.
    """
    spark = files.sparkSession
    staging = filesystem.qualify_path(spark, staging)
    filesystem.make_dirs(spark, staging)
    existing_df = spark.read.load(
        staging, format="binaryFile", pathGlobFilter=f"*{SUFFIX}"
    ).select(
        concat(lit(f"{staging}/"), substring_index("path", "/", -1)).alias("gtf_path"),
        lit(ALREADY_EXISTS).alias("status"),
    )

    @arrow_udf(TEXT)
    def copy_files(sources: pa.Array, targets: pa.Array) -> pa.Array:
        path_pairs = zip(sources.to_pylist(), targets.to_pylist())
        results = (
            copy_file(source, target, mirror is None, retry_wait_seconds)
            for source, target in path_pairs
        )
        return pa.array(
            [DOWNLOADED if succeeded else FAILED for succeeded in results], pa.string()
        )

    accession = col("accession")
    url = col("gtf_url")
    requested_df = files.withColumn(
        "gtf_path",
        when(
            is_non_empty(accession) & is_non_empty(url), staged_path(staging, accession)
        ),
    )
    source = (
        url
        if mirror is None
        else staged_path(filesystem.qualify_path(spark, mirror), accession)
    )
    missing_df = (
        requested_df.filter(col("gtf_path").isNotNull())
        .groupBy("gtf_path")
        .agg(F.min(source).alias("source"))
    )
    missing_df = repartition_by_keys(
        missing_df.join(existing_df, "gtf_path", "left_anti"), "gtf_path"
    )
    copied_df = missing_df.select(
        "gtf_path",
        copy_files.asNondeterministic()("source", "gtf_path").alias("status"),
    )
    return requested_df.join(
        prepare_lookup_table(union_all(existing_df, copied_df)), "gtf_path", "left"
    ).select(*requested_df.columns, coalesce("status", lit(NO_URL)).alias("status"))


def _decompress_blocks(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield decompressed blocks from all gzip members. Errors are raised only after all preceding data is yielded."""
    decompressor = None
    while compressed := stream.read(_COMPRESSED_BYTES):
        while compressed:
            decompressor = decompressor or zlib.decompressobj(_GZIP_WBITS)
            snapshot = decompressor.copy()
            try:
                yield decompressor.decompress(compressed)
            except zlib.error:
                # A failed call discards its partial output, so replay the block byte by byte to recover it.
                yield from (snapshot.decompress(bytes([byte])) for byte in compressed)
                raise
            compressed, decompressor = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (b"", decompressor)
            )
    if decompressor:
        raise EOFError("The file ends within a gzip member.")


def _read_line_blocks(path: str | None) -> Iterator[bytes | None]:
    """Yield blocks of complete lines, each without its final newline, then None if the file is missing or corrupt."""
    buffer = bytearray()
    try:
        with opened(path or "") as stream:
            for block in _decompress_blocks(stream):
                buffer += block
                if len(buffer) >= _BLOCK_BYTES and b"\n" in block:
                    complete_lines, _, buffer = buffer.rpartition(b"\n")
                    yield bytes(complete_lines)
    except (OSError, EOFError, ValueError, zlib.error):
        yield from (bytes(buffer.rpartition(b"\n")[0]), None)
    else:
        # A trailing blank line distinguishes an empty file from a missing one.
        yield bytes(buffer.removesuffix(b"\n") + b"\n" if buffer else buffer)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_line_batch(
        accessions: list[str], blocks: list[bytes | None]
    ) -> pa.RecordBatch:
        lines = pc.split_pattern(pa.array(blocks, pa.binary()), b"\n").fill_null([None])
        line_accessions = pa.array(accessions, pa.string()).take(
            lines.value_parent_indices()
        )
        return pa.record_batch({"accession": line_accessions, "line": lines.flatten()})

    accessions, blocks, n_bytes = [], [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for block in _read_line_blocks(entry["gtf_path"]):
            accessions.append(entry["accession"])
            blocks.append(block)
            n_bytes += len(block or b"")
            if n_bytes >= _BLOCK_BYTES:
                yield build_line_batch(accessions, blocks)
                accessions, blocks, n_bytes = [], [], 0
    yield build_line_batch(accessions, blocks)


def gtf_scan(manifest: DataFrame) -> DataFrame:
    """Stream every ``gtf_path`` in bounded blocks and return ``accession`` and ``line_text`` for each line.

    Arrow splits the blocks into lines and Spark drops those that are not valid UTF-8. A missing or corrupt file yields
    any complete lines read before the error, followed by a row with a null ``line_text``.
    """
    files_df = repartition_by_keys(
        manifest.select("accession", "gtf_path"), "accession"
    )
    lines_df = files_df.mapInArrow(_read_files, "accession string, line binary")
    text = col("line").cast("string")
    return lines_df.filter(text.isNull() | is_valid_utf8(text)).select(
        "accession", text.alias("line_text")
    )
