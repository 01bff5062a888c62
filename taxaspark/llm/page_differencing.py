"""Extract the main text of web pages by diffing each against its nearest neighbour on the same host.

Pages with adjacent URL paths usually share a template. Their lines are aligned by longest common subsequence (LCS), and
the shared lines are removed. Adverts and comments vary between pages, so they are removed afterwards based on markup.

Pairing shuffles only URLs and line hashes. Pages are sorted globally by host and path and split into blocks, which
spreads large hosts across tasks. Any number of duplicate or unrelated pages can be skipped: if a page cannot be
resolved within its block, further candidates are looked up in an inverted index of the lines in each block of its host.
"""

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter, or_
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from taxaspark.llm.frames import (
    digest,
    map_groups,
    stored,
    materialize_with_metrics,
    unique_column_name,
    encode_utf8,
)
from taxaspark.llm.html_lines import Line, extract_article_text, extract_lines
from taxaspark.llm.url_filters import extract_host, extract_path
from taxaspark.operators.relational import computed_once, with_row_number

BLOCK_PAGES = 256

# A line signature is a hash whose low bits store the capped line length, or 0 for boilerplate.
_LENGTH_MASK = 2**12 - 1
_DEFLATE_LEVEL = 3

_DIFF_SCHEMA = pa.schema({"page": pa.binary(), "shared": pa.list_(pa.int32())})
# A lookup request for the nearest pages that contain the line ``has`` but not the line ``lacks``.
# ``is_distinct`` is true when ``lacks`` is the requesting page's longest line.
_REQUEST_TYPE = pa.struct(
    {"has": pa.int64(), "lacks": pa.int64(), "is_distinct": pa.bool_()}
)
_SEARCH_SCHEMA = pa.schema(
    [
        *_DIFF_SCHEMA,
        ("own", pa.int64()),
        ("nearby", pa.list_(pa.int64())),
        ("requests", pa.list_(_REQUEST_TYPE)),
    ]
)


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``a`` and each prefix of ``b``."""
    row = np.zeros(len(b) + 1, np.int32)
    for item in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == item)))
    return row


def _hirschberg_align(a: np.ndarray, b: np.ndarray, offset: int = 0) -> list[int]:
    """Return the LCS positions in ``a``, plus ``offset``, using Hirschberg's linear-space algorithm (1975)."""
    min_length = min(len(a), len(b))
    if (a[:min_length] == b[:min_length]).all():
        return list(range(offset, offset + min_length))
    if len(a) == 1:
        return [offset] if a[0] in b else []
    mid = len(a) // 2
    split = (
        _lcs_lengths(a[:mid], b) + _lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
    ).argmax()
    return _hirschberg_align(a[:mid], b[:split], offset) + _hirschberg_align(
        a[mid:], b[split:], offset + mid
    )


def longest_common_subsequence(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Return the positions in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    common_items = set(a) & set(b)
    positions = [position for position, item in enumerate(a) if item in common_items]
    filtered = (
        np.array([item for item in items if item in common_items], np.int64)
        for items in (a, b)
    )
    return [positions[position] for position in _hirschberg_align(*filtered)]


def _line_signature(line: Line) -> int:
    line_hash = int.from_bytes(
        hashlib.blake2b(f"{line.tag} {line.text}".encode(), digest_size=8).digest(),
        signed=True,
    )
    return line_hash & ~_LENGTH_MASK | (
        0 if line.is_furniture else min(len(line.text), _LENGTH_MASK)
    )


def _parse_page_lines(page: bytes) -> list[Line]:
    return extract_lines(page.decode("utf-8", "replace"))


def _page_signatures(pages: pa.Array) -> pa.Array:
    return pa.array(
        [list(map(_line_signature, _parse_page_lines(page.as_py()))) for page in pages],
        pa.list_(pa.int64()),
    )


def _longest_line(lines: Sequence[int]) -> int:
    return max(lines, key=lambda line: line & _LENGTH_MASK)


def _diff_page(target: dict, candidates: Sequence[dict]) -> dict:
    """Diff a page against the candidate with the closest URL path.

    Candidates containing the page's longest line may be duplicates and are used only as a fallback.
    """
    longest = _longest_line(target["lines"])

    def rank_key(other: dict) -> tuple[bool, int, int, int]:
        offset = other["position"] - target["position"]
        return (
            longest not in other["lines"],
            len(commonprefix([target["path"], other["path"]])),
            -abs(offset),
            -offset,
        )

    return {
        "page": target["page"],
        "shared": longest_common_subsequence(
            target["lines"], max(candidates, key=rank_key)["lines"]
        ),
    }


def _search_host(pages: Sequence[dict]) -> Iterator[dict]:
    """Search one host's pages in one block, yielding diffs or ``nearby`` candidates with cross-block ``requests``.

    A candidate shares at least one line with the page but does not contain all its content. Page sets are stored as
    integer bitsets.
    """
    pages_by_line = defaultdict(int)
    for i, page in enumerate(pages):
        for line in page["lines"]:
            pages_by_line[line] |= 1 << i
    for i, target in enumerate(pages):
        content_lines = {line for line in target["lines"] if line & _LENGTH_MASK}
        if not (target["is_home"] and content_lines):
            continue
        longest = _longest_line(target["lines"])
        eligible = reduce(or_, map(pages_by_line.get, target["lines"])) & ~reduce(
            and_, map(pages_by_line.get, content_lines)
        )
        distinct = eligible & ~pages_by_line[longest]
        before_mask, after_mask = (1 << i) - 1, -2 << i
        preceding, following = (
            distinct & mask or eligible & mask for mask in (before_mask, after_mask)
        )
        local_candidates = [
            pages[bits.bit_length() - 1]
            for bits in (preceding, following & -following)
            if bits
        ]

        # The host extends past the block boundary if its first or last page is overlap from an adjacent block.
        cross_block_masks = [
            mask
            for mask, edge_page in ((before_mask, pages[0]), (after_mask, pages[-1]))
            if not edge_page["is_home"]
        ]
        requests = []
        if not all(distinct & mask for mask in cross_block_masks):
            requests += [
                (line, longest, True) for line in set(target["lines"]) - {longest}
            ]
        if not distinct and not all(eligible & mask for mask in cross_block_masks):
            requests += [(longest, line, False) for line in content_lines - {longest}]
        if requests:
            yield {
                "own": target["position"],
                "nearby": [page["position"] for page in local_candidates],
                "requests": requests,
            }
        elif local_candidates:
            yield _diff_page(target, local_candidates)


def _search_blocks(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    hosts = groupby(blocks.to_pylist(), itemgetter("block", "host"))
    yield pa.RecordBatch.from_pylist(
        [row for _, pages in hosts for row in _search_host(list(pages))], _SEARCH_SCHEMA
    )


def _diff_groups(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Diff the first page of each group against the candidates that follow it."""
    groups = (pages for _, pages in groupby(rows.to_pylist(), itemgetter("own")))
    yield pa.RecordBatch.from_pylist(
        [
            _diff_page(target, candidates)
            for target, *candidates in groups
            if candidates
        ],
        _DIFF_SCHEMA,
    )


def _find_candidate_blocks(line_pairs: DataFrame, index: DataFrame) -> DataFrame:
    """For each line pair, return the blocks that may hold the nearest page containing ``has`` but not ``lacks``.

    A search starts in a block with both lines and stops no later than the next block with only ``has``. Blocks with
    both are looked up by the less frequent line, so template lines do not fan out to every block of the host.
    """
    line_window = Window.partitionBy("host", "line").orderBy("block")
    adjacent_blocks = array_compact(
        array(lag("block").over(line_window), "block", lead("block").over(line_window))
    )
    adjacency = index.select(
        "host", col("line").alias("has"), "block", adjacent_blocks.alias("around")
    )
    block_counts = computed_once(
        index.groupBy("host", "line").count(), line=col("line")
    ).select("host", "line", "count")
    return (
        line_pairs.join(block_counts.toDF("host", "has", "n_has"), ["host", "has"])
        .join(block_counts.toDF("host", "lacks", "n_lacks"), ["host", "lacks"])
        .withColumn(
            "line",
            when(col("n_has") < col("n_lacks"), col("has")).otherwise(col("lacks")),
        )
        .join(index, ["host", "line"])
        .join(adjacency, ["host", "has", "block"])
        .select(*line_pairs.columns, explode("around").alias("block"))
        .distinct()
    )


def _find_cross_block_candidates(
    unresolved: DataFrame, page_signatures: DataFrame
) -> DataFrame:
    """For each page (``own``), return the ``position`` of the nearest matching pages before and after its block."""
    page_blocks = page_signatures.select(col("position").alias("own"), "host", "block")
    requests = unresolved.join(page_blocks, "own").select(
        "own", "host", "block", inline("requests")
    )
    key_cols = ["host", "has", "lacks"]
    unique_requests = stored(requests.select(*key_cols, "block").distinct())
    requested_lines = unique_requests.select(
        "host", explode(array("has", "lacks")).alias("line")
    )
    lines = page_signatures.select(
        "host", "block", "position", explode("lines").alias("line")
    )
    index = (
        lines.join(requested_lines, ["host", "line"], "semi")
        .groupBy("host", "line", "block")
        .agg(collect_set("position"))
    )
    index = stored(index.toDF("host", "line", "block", "holders"))

    match_positions = coalesce(array_except("holders", "excluded"), "holders")
    block_matches = (
        _find_candidate_blocks(unique_requests.select(*key_cols).distinct(), index)
        .join(index.withColumnRenamed("line", "has"), ["host", "has", "block"])
        .join(
            index.toDF("host", "lacks", "block", "excluded"),
            ["host", "lacks", "block"],
            "left",
        )
        .select(
            *key_cols,
            "block",
            array_min(match_positions).alias("first"),
            array_max(match_positions).alias("last"),
        )
        .where(col("first").isNotNull())
    )
    preceding_window, following_window = (
        Window.partitionBy(*key_cols)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
        for order in (asc("block"), desc("block"))
    )
    request_matches = (
        block_matches.unionByName(unique_requests, allowMissingColumns=True)
        .withColumns(
            {
                "before": F.max("last").over(preceding_window),
                "after": F.min("first").over(following_window),
            }
        )
        .where(col("first").isNull())
    )
    nearest = array_compact(array(F.max("before"), F.min("after"))).alias("nearest")
    candidates = (
        requests.join(request_matches, [*key_cols, "block"])
        .groupBy("own", "is_distinct")
        .agg(nearest)
    )
    return candidates.select("own", explode("nearest").alias("position"))


def _page_key() -> Column:
    return digest(concat(digest(encode_utf8("url")), encode_utf8("html")))


def _find_shared_lines(pages: DataFrame, block_pages: int) -> DataFrame:
    """For each distinct ``page`` with a matching neighbour, return the indices of the lines ``shared`` with it."""
    valid_pages = pages.select(
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        _page_key().alias("page"),
        "html",
    ).where((col("host") != "") & (col("html") != ""))
    sort_keys = stored(
        valid_pages.select(struct("host", "path", "page").alias("place")).distinct()
    )
    positions = with_row_number(sort_keys, "place", "position").select(
        "place.*", "position"
    )
    signatures = valid_pages.select(
        "page",
        arrow_udf(_page_signatures, "array<long>")(encode_utf8("html")).alias("lines"),
    )

    def get_block_id(offset: int) -> Column:
        return floor((col("position") + offset) / block_pages)

    page_signatures = stored(
        positions.join(signatures.dropDuplicates(["page"]), "page").withColumn(
            "block", get_block_id(0)
        )
    )
    blocks = page_signatures.withColumn(
        "block", explode(sequence(get_block_id(-1), get_block_id(1)))
    )
    blocks = blocks.withColumn("is_home", col("block") == get_block_id(0))
    search_results = map_groups(
        blocks, "block", _search_blocks, from_arrow_schema(_SEARCH_SCHEMA), ["position"]
    )
    search_results, metrics = materialize_with_metrics(
        search_results, unsettled=count("own")
    )
    local_diffs = search_results.where(col("own").isNull()).select(*_DIFF_SCHEMA.names)
    if not metrics["unsettled"]:
        return local_diffs

    unresolved = search_results.where(col("own").isNotNull())
    local_pairs = unresolved.select(
        "own", explode(array_append("nearby", col("own"))).alias("position")
    )
    groups = stored(
        local_pairs.unionByName(
            _find_cross_block_candidates(unresolved, page_signatures)
        )
    ).join(page_signatures, "position")
    is_candidate = col("position") != col("own")
    cross_block_diffs = map_groups(
        groups, "own", _diff_groups, from_arrow_schema(_DIFF_SCHEMA), [is_candidate]
    )
    return local_diffs.unionByName(stored(cross_block_diffs))


def _compress_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        (zlib.compress(page.as_py(), _DEFLATE_LEVEL) for page in pages), pa.binary()
    )


def _extract_articles(deflated: pa.Array, shared: pa.Array) -> pa.Array:
    pages = (_parse_page_lines(zlib.decompress(page.as_py())) for page in deflated)
    texts = (
        extract_article_text(lines, set(indices or ()))
        for lines, indices in zip(pages, shared.to_pylist())
    )
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """Replace ``html`` with the article ``text`` and ``n_shared_lines``, overwriting those columns if present.

    Null or empty HTML yields empty text. A page with no host in its ``url``, or the only page on its host, has no
    neighbour and is extracted using markup alone. Duplicate rows get identical results and are never paired with each
    other. Ties between neighbours go to the earlier page.
    """
    page_col, shared_col, compressed_col = (
        unique_column_name(pages, prefix) for prefix in ("page", "shared", "deflated")
    )
    diffs = _find_shared_lines(pages, block_pages).toDF(page_col, shared_col)
    # This is the only shuffle of full pages, so use zlib for a better compression ratio than Spark's fast codec.
    compressed_pages = pages.withColumns(
        {
            page_col: _page_key(),
            compressed_col: arrow_udf(_compress_pages, "binary")(encode_utf8("html")),
        }
    )
    output_cols = {
        "text": arrow_udf(_extract_articles, "string")(compressed_col, shared_col),
        "n_shared_lines": coalesce(array_size(shared_col), lit(0)),
    }
    return (
        compressed_pages.drop("html")
        .join(diffs, page_col, "left")
        .withColumns(output_cols)
        .drop(page_col, shared_col, compressed_col)
    )
