"""Exact, byte-level substring deduplication across a corpus.

A suffix array over the full corpus does not fit on one machine. Instead, texts are split into anchored segments
(``anchors``), segments with a unique anchor are filtered out, and Spark sorts the rest by anchor and suffix into a
partitioned, sparse suffix array. Scanning it (``suffix_intervals``) yields the maximal repeats with all their
occurrences. Hashes are only used to bucket the segments; matches are determined by comparing bytes.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from taxaspark.llm import word_windows
from taxaspark.llm.anchors import SEGMENTS_SCHEMA, AnchorConfig
from taxaspark.llm.frames import (
    digest,
    map_groups,
    stored,
    materialize_with_metrics,
    unique_column_name,
    encode_utf8,
    with_group_aggregates,
)
from taxaspark.llm.suffix_intervals import (
    Repeat,
    find_maximal_repeats,
    max_repeat_extents,
)
from taxaspark.llm.whole_repeats import extend_to_maximal_repeats
from taxaspark.operators.relational import union_all
from taxaspark.schemas import struct

MIN_LENGTH = 400
MAX_BUCKET_SIZE = 4096

# Number of ranges that a skewed bucket's anchor offsets are split into at each level.
_FAN_OUT = 17
_SEGMENTS_PER_BATCH = 10_000
_REPEATS_PER_BATCH = 250
_LOCATION_COLUMNS = ("level", "owner", "start", "times", "period")
_MATCH_SCHEMA = "level int, owner binary, start int, times int, period int, length int, passage binary"
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"

_ScanFunction = Callable[[pa.RecordBatch, int], Iterator[pa.RecordBatch]]


def _iter_entries(segments: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
    return zip(
        *(
            segments[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("bucket", "lead", "content")
        )
    )


def _build_suffix_array(
    entries: Iterable[tuple[int, int, bytes]],
) -> tuple[Sequence[int], list[bytes], list[bytes]]:
    buckets, leads, contents = zip(*entries)
    suffixes = [content[lead:] for content, lead in zip(contents, leads)]
    return (
        buckets,
        suffixes,
        [content[:lead][::-1] for content, lead in zip(contents, leads)],
    )


def _find_bucket_repeats(
    segments: pa.RecordBatch, min_length: int
) -> tuple[np.ndarray, Iterator[Repeat]]:
    """Return the row index of each suffix array entry, and the repeats. Recurring segments get two entries."""
    rows = np.repeat(
        np.arange(len(segments)), 1 + segments["recurs"].to_numpy(zero_copy_only=False)
    )
    return rows, find_maximal_repeats(
        *_build_suffix_array(_iter_entries(segments.take(rows))), min_length
    )


def _build_match_batch(
    segments: pa.RecordBatch,
    rows: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    passages: pa.Array,
) -> pa.RecordBatch:
    """Build a batch of matches spanning ``left`` bytes before to ``right`` bytes after the anchors of ``rows``."""
    locations = segments.select([*_LOCATION_COLUMNS, "lead"]).take(rows)
    start = locations["start"].to_numpy() + locations["lead"].to_numpy() - left
    columns = {name: locations[name] for name in _LOCATION_COLUMNS} | {
        "start": start.astype(np.int32)
    }
    return pa.record_batch(
        columns | {"length": (left + right).astype(np.int32), "passage": passages}
    )


def _list_occurrences(
    segments: pa.RecordBatch, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per repeat and containing segment, with a digest of the repeat's bytes as ``passage``."""
    rows, repeats = _find_bucket_repeats(segments, min_length)

    def hash_passage(left: int, right: int, members: Sequence[int]) -> bytes:
        lead, content = (
            segments[name][rows[members[0]]].as_py() for name in ("lead", "content")
        )
        return hashlib.sha256(content[lead - left : lead + right]).digest()[:16]

    while repeat_batch := list(islice(repeats, _REPEATS_PER_BATCH)):
        lefts, rights, members = zip(*repeat_batch)
        member_rows = [np.unique(rows[entries]) for entries in members]
        repeat_ids = np.repeat(
            np.arange(len(repeat_batch)), list(map(len, member_rows))
        )
        passages = pa.array(starmap(hash_passage, repeat_batch), pa.binary()).take(
            repeat_ids
        )
        yield _build_match_batch(
            segments,
            np.concatenate(member_rows),
            np.take(lefts, repeat_ids),
            np.take(rights, repeat_ids),
            passages,
        )


def _merge_occurrences(
    segments: pa.RecordBatch, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment with a repeat. Its repeats all contain its anchor, so they merge into one span.

    Identical segments match in full and share one suffix array entry.
    """
    entry_to_id = {}
    entry_ids = np.array(
        [
            entry_to_id.setdefault(key, len(entry_to_id))
            for key in _iter_entries(segments)
        ]
    )
    buckets, suffixes, extensions = _build_suffix_array(entry_to_id)
    is_duplicate = (
        np.bincount(entry_ids, 1 + segments["recurs"].to_numpy(zero_copy_only=False))
        > 1
    )
    full_extents = [list(map(len, side)) for side in (extensions, suffixes)]
    lefts, rights = np.where(
        is_duplicate,
        full_extents,
        max_repeat_extents(buckets, suffixes, extensions, min_length),
    )[:, entry_ids]
    matched = np.flatnonzero(rights)
    yield _build_match_batch(
        segments,
        matched,
        lefts[matched],
        rights[matched],
        pa.nulls(len(matched), pa.binary()),
    )


def _with_bucket_sizes(segments: DataFrame) -> DataFrame:
    """Add the bucket size as ``n_segments`` and drop segments that have no possible match."""
    aggregates = {"n_segments": count("*"), "any_recurs": bool_or("recurs")}
    return with_group_aggregates(
        segments, "bucket", having="n_segments > 1 OR any_recurs", **aggregates
    ).drop("any_recurs")


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment in each text's ``wanted`` array, with its ``content``."""
    for batch in batches:
        texts, all_rows = (
            batch["text"].to_pylist(),
            batch["wanted"].value_parent_indices(),
        )
        all_segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        for offset in range(0, len(all_rows), _SEGMENTS_PER_BATCH):
            rows, segments = (
                column.slice(offset, _SEGMENTS_PER_BATCH)
                for column in (all_rows, all_segments)
            )
            locations = zip(
                *(
                    column.to_numpy().tolist()
                    for column in (rows, segments["start"], segments["length"])
                )
            )
            content = pa.array(
                [
                    texts[row][start : start + length]
                    for row, start, length in locations
                ],
                pa.binary(),
            )
            yield segments.append_column(
                "owner", batch["owner"].take(rows)
            ).append_column("content", content)


def _find_candidate_segments(docs: DataFrame, anchor_config: AnchorConfig) -> DataFrame:
    """Return segments with a repeated anchor and their ``content``. Texts are deduplicated by digest (``owner``)."""

    @arrow_udf(SEGMENTS_SCHEMA)
    def segment_texts(texts: pa.Array) -> pa.Array:
        return anchor_config.segments(texts)

    texts = docs.select(encode_utf8("text").alias("text")).withColumn(
        "owner", digest("text")
    )
    segmented = texts.select("owner", segment_texts("text").alias("segments"))
    deduped = segmented.groupBy("owner").agg(
        first("segments").alias("segments"), count("*").alias("copies")
    )
    deduped = stored(deduped.withColumn("node", monotonically_increasing_id()))
    segments = deduped.select("node", "copies", inline("segments"))
    segments = _with_bucket_sizes(
        segments.withColumn("recurs", col("copies") * col("times") > 1)
    )
    fields = segments.select(
        "start", "length", "bucket", "n_segments", "recurs", "lead", "times", "period"
    ).schema
    candidates = segments.groupBy("node").agg(
        sort_array(collect_list(F.struct(*fields.names))).alias("wanted")
    )
    candidates = stored(
        candidates.join(deduped.select("node", "owner"), "node").drop("node")
    )
    schema = struct(fields, owner=BinaryType(), content=BinaryType())
    return (
        texts.dropDuplicates(["owner"])
        .join(candidates, "owner")
        .mapInArrow(_extract_segments, schema)
        .drop("length")
    )


def _split_skewed_buckets(
    skewed_segments: DataFrame, anchor_config: AnchorConfig, n_offsets: int
) -> DataFrame:
    """Split the distinct segments of skewed buckets into smaller buckets, with the parent's digest as ``owner``.

    Windows whose anchor falls in the same range of ``n_offsets`` offsets share a substring longer than the anchor,
    which becomes the new bucket key. Identical windows get identical keys. With a single offset the substring is the
    full window, so only exact duplicates share a bucket.
    """
    deduped = skewed_segments.groupBy("content", "lead").agg(
        ((count("*") > 1) | bool_or("recurs")).alias("recurs")
    )
    first_offset = col("lead")
    last_offset = first_offset - (F.length("content") - anchor_config.min_length)
    ranges = sequence(
        floor(last_offset / n_offsets), floor(first_offset / n_offsets)
    ).cast("array<int>")
    low = col("range") * n_offsets
    high = least(low + n_offsets, lit(anchor_config.n_offsets)) - 1
    lead = least(high, first_offset)

    def slice_around_anchor(bytes_before: Column, length: Column) -> Column:
        return substring("content", first_offset - bytes_before + 1, length)

    return deduped.withColumn("range", explode(ranges)).select(
        xxhash64(
            "range", slice_around_anchor(low, anchor_config.min_length - (high - low))
        ).alias("bucket"),
        "recurs",
        (first_offset - lead).alias("start"),
        lead.alias("lead"),
        lit(1).alias("times"),
        lit(0).alias("period"),
        digest("content").alias("owner"),
        slice_around_anchor(
            lead, anchor_config.min_length + lead - greatest(low, last_offset)
        ).alias("content"),
    )


def _merge_part_matches(matches: DataFrame) -> DataFrame:
    """Aggregate the matches from split segments by parent segment (``part``) and ``passage``.

    Spans with a null passage all contain the segment's anchor and are merged, which avoids joining one row per window
    to every copy of the segment. Occurrences of a passage at different offsets in a segment remain separate rows.
    """
    position = when(col("passage").isNotNull(), col("start")).alias("place")
    length = F.max(col("start") + col("length")) - F.min("start")
    grouped = matches.groupBy(col("owner").alias("part"), "passage", position)
    return stored(
        grouped.agg(F.min("start").alias("shift"), length.alias("length")).drop("place")
    )


def _find_matches(
    docs: DataFrame, scan_fn: _ScanFunction, min_length: int, max_bucket: int
) -> DataFrame:
    """Run ``scan_fn`` on suffix array buckets of at most ``max_bucket`` segments and map matches to text offsets."""
    anchor_config = AnchorConfig(min_length)
    is_skewed = col("n_segments") > max(max_bucket, 1)
    segments = _find_candidate_segments(docs, anchor_config)
    n_offsets = anchor_config.n_offsets
    levels = []
    while True:
        segments, metrics = materialize_with_metrics(
            segments, crowded=count_if(is_skewed)
        )
        levels.append(segments.withColumn("level", lit(len(levels))))
        if not metrics["crowded"]:
            break
        n_offsets = -(-n_offsets // _FAN_OUT)
        segments = _with_bucket_sizes(
            _split_skewed_buckets(segments.filter(is_skewed), anchor_config, n_offsets)
        )

    suffix = substring("content", col("lead") + 1, lit(min_length))
    non_skewed = union_all(*levels).filter(~is_skewed)
    matches = stored(
        map_groups(
            non_skewed,
            "bucket",
            partial(scan_fn, min_length=min_length),
            _MATCH_SCHEMA,
            [suffix],
        )
    )

    resolved = matches.filter(col("level") == len(levels) - 1)
    for level in reversed(range(len(levels) - 1)):
        skewed = (
            levels[level]
            .filter(is_skewed)
            .select(*_LOCATION_COLUMNS, digest("content").alias("part"))
        )
        part_matches = _merge_part_matches(resolved)
        remapped = (
            skewed.join(part_matches, "part")
            .withColumn("start", col("start") + col("shift"))
            .drop("part", "shift")
        )
        resolved = matches.filter(col("level") == level).unionByName(remapped)
    return resolved.drop("level")


def _merge_repeated_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent matches into a sorted array of byte spans per text digest."""
    stop = col("start") + (col("times") - 1) * col("period") + col("length")
    intervals = matches.select("owner", "start", stop.alias("stop"))
    text_window = Window.partitionBy("owner").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        intervals.withColumn(
            "is_head", coalesce(col("start") > prev_max_stop, lit(True))
        )
        .withColumn("run", count_if("is_head").over(text_window))
        .groupBy("owner", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
    )
    return stored(
        merged.groupBy("owner").agg(sort_array(collect_list("span")).alias("spans"))
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return one row per repeat occurrence: ``group_id``, ``n_occurrences``, ``doc_id``, ``start``, ``length``.

    Positions are zero-based UTF-8 byte offsets. Each group is a maximal repeat with all its occurrences, including
    overlapping ones: extending it by a byte on either side would lose an occurrence. Every repeated substring of
    ``min_length`` bytes is contained in a group with exactly the same occurrences. Repeats that only combine such
    groups may be omitted, as their number can be quadratic. Null texts have no repeats, duplicate rows count as
    separate occurrences, and other columns are ignored.
    """
    matches = _find_matches(docs, _list_occurrences, min_length, max_bucket)
    texts = docs.select("doc_id", encode_utf8("text").alias("text")).withColumn(
        "owner", digest("text")
    )
    starts = transform(
        sequence(lit(0), col("times") - 1), lambda i: col("start") + i * col("period")
    )
    fragments = stored(
        matches.select("passage", "owner", "length", explode(starts).alias("start"))
    )
    repeats = extend_to_maximal_repeats(
        fragments, _merge_repeated_spans(matches), texts, min_length
    )
    occurrences = with_group_aggregates(
        stored(repeats.join(texts.drop("text"), "owner")),
        "passage",
        n_occurrences=count("*"),
    )
    return occurrences.selectExpr(
        "lower(hex(passage)) AS group_id", "n_occurrences", "doc_id", "start", "length"
    )


def _split_around_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        if text_spans is None:
            yield None
        else:
            offsets = [
                0,
                *(position for span in text_spans for position in span.values()),
                len(text),
            ]
            yield [text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (parts and b"".join(parts) for parts in _split_around_spans(texts, spans)),
        pa.binary(),
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = (
        parts and "".join(part.decode("utf-8", "ignore") for part in parts)
        for parts in _split_around_spans(texts, spans)
    )
    return pa.array(cleaned, pa.string())


def spans_by_text(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket: int = MAX_BUCKET_SIZE,
    min_words: int | None = None,
) -> DataFrame:
    """Return the digest (``owner``) and ``spans`` of each distinct text with repeats. See ``mark_repeats``.

    If ``min_words`` is set, repeated substrings with at least that many words also count, regardless of byte length.
    """
    matches = _find_matches(docs, _merge_occurrences, min_length, max_bucket)
    if min_words is not None:
        short_repeats = word_windows.find_short_repeats(docs, min_words, min_length)
        matches = matches.drop("passage").unionByName(
            short_repeats.withColumns({"times": lit(1), "period": lit(0)})
        )
    return _merge_repeated_spans(matches)


def _with_spans(
    docs: DataFrame,
    spans_col: str,
    min_length: int,
    max_bucket: int,
    min_words: int | None = None,
) -> tuple[DataFrame, Column]:
    """Left-join spans as the new column ``spans_col``. Also return the text bytes, null for rows without spans."""
    digest_col = unique_column_name(docs, "owner")
    spans = spans_by_text(docs, min_length, max_bucket, min_words).toDF(
        digest_col, spans_col
    )
    joined = (
        docs.withColumn(digest_col, digest(encode_utf8("text")))
        .join(spans, digest_col, "left")
        .drop(digest_col)
    )
    return joined, when(col(spans_col).isNotNull(), encode_utf8("text"))


def mark_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Mark every byte that belongs to a repeated substring of ``min_length`` bytes.

    All occurrences are marked, including the first, whether in other documents, duplicate rows or the same text.
    Adds the marked bytes as maximal ``spans`` (``start`` and ``stop`` in UTF-8 bytes) and the remaining bytes as
    ``kept``, overwriting existing columns with those names. Null text is treated as empty.
    """
    joined, affected_text = _with_spans(
        docs.drop("spans"), "spans", min_length, max_bucket
    )
    remaining_bytes = coalesce(
        arrow_udf(_remove_spans_as_bytes, "binary")(affected_text, "spans"),
        encode_utf8("text"),
    )
    return joined.withColumns(
        {
            "kept": remaining_bytes,
            "spans": coalesce("spans", array().cast(_SPANS_SCHEMA)),
        }
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket: int = MAX_BUCKET_SIZE,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``, along with any partially covered characters.

    If ``min_words`` is set, also remove repeated substrings with at least that many words, regardless of byte length.
    Rows left with no words are dropped. Rows without repeats, including null and empty texts, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    joined, affected_text = _with_spans(
        docs, spans_col, min_length, max_bucket, min_words
    )
    cleaned_text = coalesce(
        arrow_udf(_remove_spans_as_text, "string")(affected_text, spans_col), "text"
    )
    # Filtering on the UDF result would make Catalyst evaluate it twice; exploding to zero or one row avoids that.
    should_keep = col(spans_col).isNull() | col("text").rlike(r"\S")
    cleaned = joined.withColumn("text", cleaned_text)
    return cleaned.withColumn("text", explode(when(should_keep, array("text")))).drop(
        spans_col
    )
