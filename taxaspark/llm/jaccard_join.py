"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingle sets.

Identical texts collapse into one node. Chosen Path generates candidate groups of nodes, whose members are then compared
exactly. For this step, nodes are partitioned into blocks of bounded size and each pair of blocks to compare forms a
tile. Each node pair is thus counted once however often it was found, and a large cluster is spread over many tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from taxaspark.llm import arrays
from taxaspark.llm.chosen_path import ChosenPathConfig, find_candidate_groups, sketch
from taxaspark.llm.frames import (
    digest,
    map_groups,
    stored,
    materialize_with_metrics,
    encode_utf8,
    with_group_aggregates,
)
from taxaspark.operators.components import connected_components, label_local_components
from taxaspark.operators.relational import top_n_per_key

SHINGLE_WORDS = 5
BLOCK_BYTES = 2**21

# Each text counts as at least this many bytes, which also bounds the number of rows per block.
_MIN_TEXT_BYTES = 2**11
_CELLS_PER_PRODUCT = 2**22
_EDGES_PER_SCOPE = 500_000


def _shingle_chunks(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for data, offsets in map(arrays.flat_bytes, arrays.iter_chunks(texts)):
        words = arrays.split_words(data, offsets)
        yield arrays.hash_shingles(
            arrays.hash_spans(data, words.starts, words.lengths), words.bounds, width
        )


def _build_nodes(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct non-blank text, with its ``node`` id, number of ``copies`` and lowest ``doc_id``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch(*chunk) for chunk in _shingle_chunks(texts, width)]
        )

    content = encode_utf8("text")
    fingerprints = docs.select(
        "doc_id",
        digest(content).alias("digest"),
        octet_length(content).alias("n_bytes"),
        arrow_udf(compute_sketches, "binary")(content).alias("sketch"),
    )
    grouped = fingerprints.groupBy("digest", "n_bytes", "sketch")
    distinct_texts = grouped.agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return stored(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    ).filter(col("sketch").isNotNull())


def _plan_tiles(
    candidate_groups: DataFrame, nodes: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each candidate node a ``block`` and list its ``partners``, the blocks it must be compared against."""
    node_buckets = (
        candidate_groups.groupBy("node")
        .agg(F.min("lowest").alias("home"))
        .join(nodes, "node")
    )
    bucket_bytes = F.sum(greatest("n_bytes", lit(_MIN_TEXT_BYTES)))
    block = xxhash64("home", pmod(xxhash64("node"), "n_parts")).alias("block")
    blocks = with_group_aggregates(
        node_buckets, "home", n_parts=ceil(bucket_bytes / block_bytes)
    ).select("node", "digest", "copies", block)
    members = with_group_aggregates(
        candidate_groups.join(stored(blocks), "node"),
        "group",
        partners=collect_set("block"),
    )
    partners = array_distinct(flatten(collect_list("partners"))).alias("partners")
    return members.groupBy(*blocks.columns).agg(partners)


def _intersection_sizes(
    sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Compute left-by-right intersection sizes by multiplying incidence matrices. Self-pair values are not valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    run_offsets = arrays.find_run_offsets(elements[order])
    first_set = set_idx[run_offsets[:-1]]
    last_set = set_idx[run_offsets[1:] - 1]
    is_shared = (
        (first_set < last_set) & (first_set < left.stop) & (last_set >= right.start)
    )
    run_lengths = np.diff(run_offsets)
    set_idx = set_idx[np.repeat(is_shared, run_lengths)]
    n_shared = np.count_nonzero(is_shared)
    column_idx = np.repeat(np.arange(n_shared), run_lengths[is_shared])

    intersections = np.zeros((left.stop, right.stop - right.start))
    step = _CELLS_PER_PRODUCT // len(sets)
    for start in range(0, n_shared, step):
        cells = slice(*np.searchsorted(column_idx, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, n_shared - start)), np.float32)
        incidence[set_idx[cells], column_idx[cells] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def _verify_candidates(
    tiles: pa.RecordBatch, width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield, per tile, each matched node's count of linked documents and the ``root`` of its local component."""
    node, copies, block = (
        tiles[name].to_numpy() for name in ("node", "copies", "block")
    )
    chunks = _shingle_chunks(tiles["content"], width)
    sorted_shingles = (
        np.sort(shingles[start:stop])
        for shingles, offsets in chunks
        for start, stop in pairwise(offsets)
    )
    shingle_sets = (
        shingles[arrays.find_run_offsets(shingles)[:-1]] for shingles in sorted_shingles
    )
    n_links = np.zeros(len(node), np.int64)
    root = np.arange(len(node))
    for start, stop in pairwise(arrays.find_run_offsets(tiles["tile"].to_numpy())):
        tile_sets = [next(shingle_sets) for _ in range(start, stop)]
        sizes = np.array(list(map(len, tile_sets)))
        # A two-block tile compares one block with the other; a single-block tile compares the block with itself.
        left = slice(0, np.count_nonzero(block[start:stop] == block[start]))
        right = slice(left.stop % len(tile_sets), len(tile_sets))
        intersections = _intersection_sizes(tile_sets, left, right)
        src, dst = np.nonzero(
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= threshold
        )
        dst += right.start
        src, dst = src[src < dst], dst[src < dst]
        np.add.at(
            n_links,
            start + np.concatenate([src, dst]),
            copies[start + np.concatenate([dst, src])],
        )
        root[start:stop] = start + label_local_components(len(tile_sets), src, dst)
    yield pa.record_batch(
        {"node": node, "root": node[root], "n_links": n_links}
    ).filter(n_links > 0)


def _with_components(members: DataFrame) -> DataFrame:
    """Add each text's global ``component``. Tile-local components only need merging where a text has several ``roots``."""
    members, metrics = materialize_with_metrics(members, edges=F.sum(size("roots") - 1))
    members = members.withColumn("node", array_min("roots"))
    if not metrics["edges"]:
        return members.withColumnRenamed("node", "component")
    edges = (
        members.select(col("node").alias("src"), explode("roots").alias("dst"))
        .filter("src != dst")
        .distinct()
    )
    scope = pmod(xxhash64("src"), lit(math.ceil(metrics["edges"] / _EDGES_PER_SCOPE)))
    joined = members.join(
        connected_components(edges.withColumn("scope", scope)), "node", "left"
    )
    return joined.withColumn("component", coalesce("component", "node"))


def _find_linked_texts(
    docs: DataFrame, config: ChosenPathConfig, width: int, block_bytes: int
) -> DataFrame:
    """Return ``digest``, ``class_id`` and ``n_links`` per linked text. ``is_first`` flags the cluster's representative."""
    nodes = _build_nodes(docs, width)
    tile_plan = _plan_tiles(
        find_candidate_groups(nodes.select("node", "sketch"), config),
        nodes,
        block_bytes,
    )
    texts = docs.select(encode_utf8("text").alias("content")).withColumn(
        "digest", digest("content")
    )
    tiles = (
        texts.dropDuplicates(["digest"])
        .join(tile_plan, "digest")
        .select(
            "node", "copies", "block", "content", explode("partners").alias("partner")
        )
        .withColumn(
            "tile", xxhash64(least("block", "partner"), greatest("block", "partner"))
        )
    )
    verify = partial(_verify_candidates, width=width, threshold=config.threshold)
    tile_links = map_groups(
        tiles, "tile", verify, "node long, root long, n_links long", ["block", "node"]
    )

    node_links = tile_links.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), collect_set("root").alias("roots")
    )
    members = nodes.join(node_links, "node", "left").selectExpr(
        "digest",
        "first_id",
        "coalesce(roots, array(node)) AS roots",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    members = _with_components(members.filter("n_links > 0"))
    representative = F.min(struct(col("first_id").isNull(), "first_id", "digest"))
    return with_group_aggregates(members, "component", first=representative).selectExpr(
        "digest",
        "first.first_id AS class_id",
        "n_links",
        "digest = first.digest AS is_first",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows whose similarity to the row meets the threshold. A cluster is a connected
    component of these links, and ``class_id`` is its lowest ``doc_id``. Words are split on ASCII whitespace and compared
    exactly; a text with fewer than ``width`` words is a single shingle. Identical texts, including duplicate rows, are
    linked. Null and blank texts have no links. Other columns are ignored.
    """
    linked_texts = _find_linked_texts(docs, config, width, block_bytes)
    joined = docs.select("doc_id", digest(encode_utf8("text")).alias("digest")).join(
        linked_texts, "digest", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one unchanged row per ``cluster_near_duplicates`` cluster, choosing the lowest ``doc_id`` (nulls last)."""
    linked_texts = _find_linked_texts(docs, config, width, block_bytes)
    has_word = coalesce(col("text").rlike(r"\S"), lit(False))
    keyed_docs = docs.filter(has_word).select(
        digest(encode_utf8("text")).alias("digest"), struct("*").alias("row")
    )
    distinct_docs = top_n_per_key(
        keyed_docs, ["digest"], [col("row.doc_id").asc_nulls_last()]
    )
    deduplicated = distinct_docs.join(
        linked_texts.filter(~col("is_first")), "digest", "left_anti"
    )
    return deduplicated.select("row.*").union(docs.filter(~has_word))
