"""Batch jobs: each takes DataFrames, applies operators and writes its outputs.

Jobs that append to a table take a ``run_id`` and are idempotent. Rerunning with the same id replaces the output of
the previous attempt, so a job interrupted at any point is safe to retry.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class JobResult(NamedTuple):
    """A job's primary output and its monitoring counters."""

    rows: DataFrame
    counts: dict[str, int]
