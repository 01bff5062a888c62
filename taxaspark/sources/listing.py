"""Distributed file listing on the executors.

Spark's scans skip empty files, but the audit needs to detect empty species files. Tasks therefore walk the file system
directly, and the directories found in the top levels are repartitioned before the traversal continues.
"""

import itertools
import math
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from taxaspark import filesystem
from taxaspark.operators.relational import create_small_df, repartition_by_keys
from taxaspark.schemas import BOOLEAN, LONG, TEXT, struct
from taxaspark.sources.task_files import children

_ENTRY_SCHEMA = struct(path=TEXT, depth=LONG, is_folder=BOOLEAN)
_LEVELS_BEFORE_REPARTITION = 2
_ENTRIES_PER_BATCH = 10_000


def _matches_glob(name: str, pattern: str) -> bool:
    """Return whether a name matches a single glob segment, with support for ``{a,b}`` brace expansion."""
    if brace_match := re.search(r"\{([^{}]*)\}", pattern):
        prefix = pattern[: brace_match.start()]
        suffix = pattern[brace_match.end() :]
        return any(
            _matches_glob(name, prefix + alternative + suffix)
            for alternative in brace_match[1].split(",")
        )
    return fnmatchcase(name, pattern.replace("[^", "[!"))


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _walk_directories(
    batches: Iterator[pa.RecordBatch], parts: Sequence[str], levels: float
) -> Iterator[pa.RecordBatch]:
    def walk(
        path: str, depth: int, is_folder: bool, remaining_levels: float = levels
    ) -> Iterator[dict]:
        if not (is_folder and remaining_levels):
            yield {"path": path, "depth": depth, "is_folder": is_folder}
            return
        for name, child_is_folder in children(path):
            if not _is_hidden(name) and (
                depth >= len(parts) or _matches_glob(name, parts[depth])
            ):
                yield from walk(
                    f"{path.rstrip('/')}/{name}",
                    depth + 1,
                    child_is_folder,
                    remaining_levels - 1,
                )

    entries = (
        entry
        for batch in batches
        for root in batch.to_pylist()
        for entry in walk(**root)
    )
    while chunk := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def list_file_paths(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of every non-hidden file matching a glob or under a matching folder, including empty files."""
    parts = filesystem.qualify_path(spark, pattern).split("/")
    prefix_len = next(
        (index for index, part in enumerate(parts) if re.search(r"[*?\[{]", part)),
        len(parts) - 1,
    )
    root_df = create_small_df(
        spark, _ENTRY_SCHEMA, [("/".join(parts[:prefix_len]) + "/", 0, True)]
    )
    walk = partial(_walk_directories, parts=parts[prefix_len:])
    top_levels_df = root_df.mapInArrow(
        partial(walk, levels=_LEVELS_BEFORE_REPARTITION), _ENTRY_SCHEMA
    )
    entries_df = repartition_by_keys(top_levels_df, "path").mapInArrow(
        partial(walk, levels=math.inf), _ENTRY_SCHEMA
    )
    return entries_df.filter(
        f"NOT is_folder AND depth >= {len(parts) - prefix_len}"
    ).select("path")
