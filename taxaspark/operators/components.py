"""Distributed connected components using iterative graph contraction.

Each iteration contracts every partition's subgraph to one root per local component. Roots that share a node are linked
by edges, which form the much smaller graph for the next iteration. Roots are chosen by hash, so even a long path
shrinks by a constant factor per iteration (Lacki, Mirrokni and Wlodarczyk 2018).
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    xxhash64,
)

from taxaspark.schemas import struct
from taxaspark.workspace import materialize_measured

_BATCHES_PER_CONTRACTION = 100


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` with the lowest node in their component, given one task's edges."""
    root = np.arange(n_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, _BATCHES_PER_CONTRACTION)):
        src, dst, src_hash, dst_hash = pa.concat_batches(chunk).columns
        endpoints = pa.concat_arrays([src, dst]).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = pa.concat_arrays([src_hash, dst_hash]).to_numpy()
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        roots = label_local_components(
            len(nodes), *np.split(np.argsort(hash_order)[node_indices], 2)
        )
        yield pa.record_batch([nodes, nodes.take(roots)], ["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the (``src``, ``dst``) edge list with its ``component``, a representative node.

    Edges with the same ``scope`` start in the same partition unless the scope is too large for one. If components do
    not span scopes, only those in skewed scopes need more than one iteration.
    """
    node_type = edges.schema["src"].dataType
    label_stack = []
    for seed in itertools.count():
        partitioned = edges.hint("rebalance", "scope").sortWithinPartitions(
            "scope", "src", "dst"
        )
        hashed = partitioned.select(
            "src", "dst", xxhash64(lit(seed), "src"), xxhash64(lit(seed), "dst")
        )
        roots = hashed.mapInArrow(
            _contract_edges, struct(node=node_type, root=node_type)
        ).repartition("node")
        # A node has at most one root per contraction, so the number of contractions bounds the collect_set size.
        nodes, metrics = materialize_measured(
            roots.groupBy("node").agg(sort_array(collect_set("root")).alias("roots")),
            links=count_if(size("roots") > 1),
        )
        min_root = col("roots")[0]
        label_stack.append(nodes.select("node", min_root.alias("component")))
        if not metrics["links"]:
            break
        root_edges = nodes.select(
            min_root.alias("src"),
            explode(F.slice("roots", 2, size("roots"))).alias("dst"),
        )
        edges = root_edges.distinct().withColumn("scope", explode(array("src", "dst")))

    merged = label_stack.pop()
    while label_stack:
        parent_labels = merged.toDF("component", "merged")
        merged = (
            label_stack.pop()
            .join(parent_labels, "component", "left")
            .select("node", coalesce("merged", "component"))
        )
    return merged.toDF("node", "component")
