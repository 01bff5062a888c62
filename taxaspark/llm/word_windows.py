"""Detection of repeated passages that meet a word count threshold but are too short for the byte-length search.

Words are delimited by ASCII whitespace. A string has at least ``n`` words if and only if it contains a *window*: the
span from the last byte of one word to the first byte of the ``n - 1``-th word after it. Identical windows are grouped
by a 128-bit digest, then extended while their context matches, up to the range covered by the next window. Typical
prose has few short windows.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    sequence,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from taxaspark.llm import arrays
from taxaspark.llm.frames import digest, stored, encode_utf8, with_group_aggregates

_CONTEXT_COLUMNS = ["passage", "before", "after"]
_WINDOWS_SCHEMA = pa.schema(
    dict.fromkeys(["owner", *_CONTEXT_COLUMNS], pa.binary())
    | dict.fromkeys(["start", "length", "copies"], pa.int32())
)
_WINDOWS_PER_BATCH = 10_000


def _runs(content: bytes, locations: Iterable[tuple]) -> Iterator[tuple]:
    """Merge a text's overlapping windows with the same content and context into runs, to keep periodic text compact."""
    runs = defaultdict(list)
    for _, context_start, start, stop, context_stop in locations:
        prev_runs = runs[
            hashlib.sha256(content[start:stop]).digest()[:16],
            content[context_start:start],
            content[stop:context_stop],
        ]
        run_start, _, n_copies = (
            prev_runs.pop()
            if prev_runs and prev_runs[-1][1] >= start
            else (start, stop, 0)
        )
        prev_runs.append((run_start, stop, n_copies + 1))
    return (
        (context, *run)
        for context, context_runs in runs.items()
        for run in context_runs
    )


def _chunk_windows(
    texts: pa.Array, text_digests: list[bytes], n_words: int, max_length: int
) -> Iterator[tuple]:
    """Yield windows under ``max_length`` bytes, with the ``before`` and ``after`` context they can extend into."""
    data, offsets = arrays.flat_bytes(texts)
    words = arrays.split_words(data, offsets)
    content = data.tobytes()
    word_ends, (text_ids, word_positions) = (
        words.starts + words.lengths,
        arrays.expand_counts(np.diff(words.bounds)),
    )
    last = np.flatnonzero(word_positions >= n_words - 1)
    last = last[words.starts[last] - word_ends[last - n_words + 1] + 2 < max_length]
    first = last - n_words + 1
    text_ids = text_ids[last]
    starts = word_ends[first] - 1
    stops = words.starts[last] + 1
    context_starts = np.where(
        word_positions[first] > 0, word_ends[first - 1], offsets[text_ids]
    )
    context_stops = np.where(
        last + 1 < words.bounds[text_ids + 1],
        words.starts.take(last + 1, mode="clip"),
        offsets[text_ids + 1],
    )
    locations = (
        text_ids,
        np.maximum(context_starts, stops - max_length),
        starts,
        stops,
        np.minimum(context_stops, starts + max_length),
    )
    for row, text_locations in groupby(
        zip(*(column.tolist() for column in locations)), itemgetter(0)
    ):
        for context, start, stop, n_copies in _runs(content, text_locations):
            yield text_digests[row], *context, start - offsets[
                row
            ], stop - start, n_copies


def _generate_word_windows(
    batches: Iterator[pa.RecordBatch], n_words: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_digests = iter(batch["owner"].to_pylist())
        for texts in arrays.iter_chunks(batch["text"]):
            windows = _chunk_windows(
                texts, list(islice(text_digests, len(texts))), n_words, max_length
            )
            while window_batch := list(islice(windows, _WINDOWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*window_batch)), schema=_WINDOWS_SCHEMA)


def _filter_repeated(df: DataFrame, key: str) -> DataFrame:
    return with_group_aggregates(
        df, key, having="n_occurrences > 1", n_occurrences=F.sum("copies")
    )


def _compute_window_extensions(windows: DataFrame) -> DataFrame:
    """Compute the ``left`` and ``right`` extension lengths in bytes, once per distinct window and context."""
    contexts = windows.groupBy(*_CONTEXT_COLUMNS).agg(F.sum("copies").alias("copies"))
    # A negative ``gain`` extends the window to the left.
    gain = col("gain")
    extension = when(gain < 0, substring("before", gain, -gain)).otherwise(
        substring("after", lit(1), gain)
    )
    extended = contexts.withColumn(
        "gain", explode(sequence(-length("before"), length("after")))
    )
    extended = extended.withColumn(
        "grown",
        digest(concat("passage", (gain < 0).cast("string").cast("binary"), extension)),
    )
    repeated = _filter_repeated(extended, "grown")
    return stored(
        repeated.groupBy(*_CONTEXT_COLUMNS).agg(
            (-F.min(gain)).alias("left"), F.max(gain).alias("right")
        )
    )


def find_short_repeats(docs: DataFrame, min_words: int, max_length: int) -> DataFrame:
    """Find spans covering every repeated substring of at least ``min_words`` words and under ``max_length`` bytes.

    Returns ``owner`` (the text digest), ``start`` and ``length``. Each span is fully covered by repeated substrings of
    at least ``min_words`` words.
    """
    if min_words < 2:
        raise ValueError("Repeats must be at least 2 words long.")
    texts = docs.select(encode_utf8("text").alias("text")).withColumn(
        "owner", digest("text")
    )
    generate_windows = partial(
        _generate_word_windows, n_words=min_words, max_length=max_length
    )
    windows = stored(
        _filter_repeated(
            stored(
                texts.mapInArrow(generate_windows, from_arrow_schema(_WINDOWS_SCHEMA))
            ),
            "passage",
        )
    )
    return windows.join(_compute_window_extensions(windows), _CONTEXT_COLUMNS).select(
        "owner",
        (col("start") - col("left")).alias("start"),
        (col("left") + col("length") + col("right")).alias("length"),
    )
