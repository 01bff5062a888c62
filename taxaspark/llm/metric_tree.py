"""Exact top-k inner product search over a forest of M-trees (Ciaccia, Patella and Zezula 1997).

The inner product is not a metric, so vectors are scaled into the unit ball and lifted onto the unit sphere with one
extra coordinate. The highest inner product then has the smallest chord distance, which obeys the triangle inequality.

Vectors are hash-partitioned into shards of bounded size, each indexed as one tree of pages. Every entry stores its
distance to its page's routing object, and routing entries also store the covering radius of their subtree. Each block
of queries is run against every shard, and only each shard's top ``k`` results are shuffled.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from taxaspark.llm import arrays
from taxaspark.llm.frames import stored, materialize_with_metrics
from taxaspark.operators.relational import top_n_per_key

PAGE_ENTRIES = 128
# A task holds one shard and one block of queries, each with about this many vector components.
SHARD_VALUES = 2**21

_QUERIES_PER_SEARCH = 2048
# Bounds are relaxed by far more than their rounding error, so valid results and ties are never pruned.
_TOLERANCE = 1e-6
_NO_CHILD = -1
_INT64_INFO = np.iinfo(np.int64)
_ENTRIES_SCHEMA = "shard int, page int, child int, vec_id long, vector array<{}>, parent_distance double, radius double"


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one vector per row, zero-padded to ``width``."""
    list_array = vectors.combine_chunks()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), width), values.dtype)
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split(points: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Cluster points around farthest-first seeds. On heavy skew (e.g. duplicates), use equal-sized distance bands."""
    labels = np.zeros(len(points), int)
    max_similarity = points @ points[0]
    for label in range(1, n_clusters):
        seed_similarity = points @ points[max_similarity.argmin()]
        labels[seed_similarity > max_similarity] = label
        max_similarity = np.maximum(max_similarity, seed_similarity)
    if np.bincount(labels).max() > 0.9 * len(points):
        return np.array_split(np.lexsort((max_similarity, labels)), n_clusters)
    return [np.flatnonzero(labels == label) for label in np.unique(labels)]


def _bulk_load(shard: pa.Table, width: int, page_entries: int) -> pa.Table:
    """Build the M-tree for one shard and return its entries. The root is page 0."""
    shard = shard.sort_by("vec_id")
    vectors = _to_padded_matrix(shard["vector"], width)
    scaled = vectors / (_norms(vectors).max() or 1)
    points = np.column_stack([scaled, np.sqrt(np.maximum(1 - _norms(scaled) ** 2, 0))])
    pages = []
    pending = deque([(np.arange(len(points)), None)])
    while pending:
        members, routing_object = pending.popleft()
        objects, children, radii = (
            members,
            np.full(len(members), _NO_CHILD),
            np.zeros(len(members)),
        )
        if len(members) > page_entries:
            n_clusters = min(page_entries, math.ceil(1.5 * len(members) / page_entries))
            clusters = [
                members[cluster] for cluster in _split(points[members], n_clusters)
            ]
            objects = np.array(
                [
                    cluster[(points[cluster] @ points[cluster].mean(axis=0)).argmax()]
                    for cluster in clusters
                ]
            )
            radii = np.array(
                [
                    _norms(points[cluster] - points[centre]).max()
                    for cluster, centre in zip(clusters, objects)
                ]
            )
            children = len(pages) + len(pending) + 1 + np.arange(len(clusters))
            pending.extend(zip(clusters, objects))
        distances = (
            np.zeros(len(objects))
            if routing_object is None
            else _norms(points[objects] - points[routing_object])
        )
        pages.append(
            (np.full(len(objects), len(pages)), children, objects, distances, radii)
        )
    page, child, objects, parent_distance, radius = map(np.concatenate, zip(*pages))
    rows = shard.take(objects)
    columns = {
        "shard": rows["shard"],
        "page": page.astype(np.int32),
        "child": child.astype(np.int32),
    }
    columns |= {"vec_id": rows["vec_id"], "vector": rows["vector"]}
    return pa.table(columns | {"parent_distance": parent_distance, "radius": radius})


class _PendingVisits(NamedTuple):
    """Queued (query, page) visits, with the distance to the routing object and a distance lower bound for the subtree."""

    query: np.ndarray
    page: np.ndarray
    to_router: np.ndarray
    bound: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Self:
        return _PendingVisits(*(column[rows] for column in self))


class _BestFirstSearch:
    """Best-first search of one tree for a batch of queries.

    Each query reads its pending pages in lower-bound order, doubling the page count every round. It therefore reads at
    most about twice the pages it needs, while all queries that visit a page in the same round share one matrix product.
    """

    def __init__(
        self,
        entries: pa.Table,
        queries: pa.Table,
        width: int,
        k: int,
        exclude_self: bool,
    ):
        self.k, self.skip_own = k, exclude_self
        self.page_bounds = arrays.find_run_offsets(entries["page"].to_numpy())
        self.child, self.ids, self.parent_distance, self.radius = (
            entries[name].to_numpy()
            for name in ("child", "vec_id", "parent_distance", "radius")
        )
        self.vectors = _to_padded_matrix(entries["vector"], width)
        self.queries = _to_padded_matrix(queries["vector"], width)
        self.query_ids = queries["vec_id"].to_numpy()
        scale = _norms(self.queries) * _norms(self.vectors).max()
        self.scale = np.where(scale > 0, scale, 1)
        self.is_integral = self.vectors.dtype.kind == self.queries.dtype.kind == "i"

        n_queries = len(self.queries)
        self.last_score = np.full(
            n_queries, _INT64_INFO.min if self.is_integral else -np.inf
        )
        self.last_id = np.full(n_queries, _INT64_INFO.max)
        self.reach = np.full(n_queries, np.inf)
        self.n_products = np.zeros(n_queries, np.int64)
        self.hits = [(np.empty(0, int), self.last_score[:0], self.ids[:0])]

    def _exact(
        self, products: np.ndarray, query_idx: np.ndarray, entry_idx: np.ndarray
    ) -> np.ndarray:
        """Convert float products to integer scores, recomputing them if the norms are too large for floats to be exact."""
        if self.scale[query_idx].max(initial=0) < 2.0**52:
            return products.astype(np.int64)
        limit = np.where(products > 0, _INT64_INFO.max, _INT64_INFO.min + 1)
        return np.where(
            np.abs(products) < 2.0**63,
            self.queries[query_idx] @ self.vectors[entry_idx].T,
            limit,
        )

    def _read(self, visits: _PendingVisits) -> Iterator[_PendingVisits]:
        """Read one page for several queries, recording hits for a leaf or yielding child visits for an internal page."""
        entry_idx = np.arange(*self.page_bounds[visits.page[0] : visits.page[0] + 2])
        is_leaf = self.child[entry_idx[0]] == _NO_CHILD
        # Apply the triangle inequality to the stored distances to prune entries before computing any inner products.
        min_distances = (
            np.abs(visits.to_router[:, None] - self.parent_distance[entry_idx])
            - self.radius[entry_idx]
        )
        is_candidate = min_distances <= self.reach[visits.query, None]
        query_idx = visits.query[is_candidate.any(axis=1)]
        entry_idx = entry_idx[is_candidate.any(axis=0)]
        products = (
            self.queries[query_idx].astype(float)
            @ self.vectors[entry_idx].astype(float).T
        )
        self.n_products[query_idx] += len(entry_idx)
        if is_leaf:
            scores = (
                self._exact(products, query_idx, entry_idx)
                if self.is_integral
                else products
            )
            ids = self.ids[entry_idx]
            kth_score = self.last_score[query_idx, None]
            is_hit = (scores > kth_score) | (
                (scores == kth_score) & (ids <= self.last_id[query_idx, None])
            )
            row, column = np.nonzero(
                is_hit & (ids != self.query_ids[query_idx, None])
                if self.skip_own
                else is_hit
            )
            self.hits.append((query_idx[row], scores[row, column], ids[column]))
        else:
            distances = _chord_distances(products / self.scale[query_idx, None])
            lower_bounds = distances - self.radius[entry_idx]
            row, column = np.nonzero(lower_bounds <= self.reach[query_idx, None])
            yield _PendingVisits(
                query_idx[row],
                self.child[entry_idx[column]],
                distances[row, column],
                lower_bounds[row, column],
            )

    def _keep_best(self) -> None:
        query_idx, scores, ids = map(np.concatenate, zip(*self.hits))
        order = np.lexsort((ids, -scores, query_idx))
        rank = arrays.expand_counts(np.diff(arrays.find_run_offsets(query_idx[order])))[
            1
        ]
        top_idx = order[rank < self.k]
        kth_idx = order[rank == self.k - 1]
        self.hits = [(query_idx[top_idx], scores[top_idx], ids[top_idx])]
        queries_with_k_hits = query_idx[kth_idx]
        self.last_score[queries_with_k_hits], self.last_id[queries_with_k_hits] = (
            scores[kth_idx],
            ids[kth_idx],
        )
        self.reach[queries_with_k_hits] = (
            _chord_distances(scores[kth_idx] / self.scale[queries_with_k_hits])
            + _TOLERANCE
        )

    def run(self) -> pa.Table:
        zeros = np.zeros(len(self.queries))
        pending = _PendingVisits(np.arange(len(zeros)), zeros.astype(int), zeros, zeros)
        pages_per_round = 1
        while len(pending.query):
            pending = pending.take(np.lexsort((pending.bound, pending.query)))
            is_scheduled = (
                arrays.expand_counts(np.diff(arrays.find_run_offsets(pending.query)))[1]
                < pages_per_round
            )
            scheduled = pending.take(is_scheduled)
            scheduled = scheduled.take(np.argsort(scheduled.page))
            deferred = [pending.take(~is_scheduled)]
            for start, stop in pairwise(arrays.find_run_offsets(scheduled.page)):
                deferred.extend(self._read(scheduled.take(slice(start, stop))))
            self._keep_best()
            pending = _PendingVisits(*map(np.concatenate, zip(*deferred)))
            pending = pending.take(pending.bound <= self.reach[pending.query])
            pages_per_round = min(2 * pages_per_round, len(self.page_bounds))
        query_idx, scores, ids = self.hits[0]
        columns = {
            "query_id": self.query_ids[query_idx],
            "vec_id": ids,
            "score": scores,
        }
        return pa.table(columns | {"n_products": self.n_products[query_idx]})


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with an id and a finite embedding, cast to longs or doubles."""
    element_type = (
        "long"
        if isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        else "double"
    )
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return df.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        col("embedding").cast(f"array<{element_type}>").alias("vector"),
    )


def _vector_element_type(df: DataFrame) -> str:
    return df.schema["vector"].dataType.elementType.simpleString()


def _partition_vectors(
    df: DataFrame, values_per_partition: int
) -> tuple[DataFrame, Column, int, int]:
    """Return the distinct valid rows, a partition id expression, the partition count and the maximum vector dimension."""
    distinct_vectors, metrics = materialize_with_metrics(
        _filter_valid_vectors(df).distinct(),
        rows=count("*"),
        width=F.max(size("vector")),
    )
    width = metrics["width"] or 1
    n_partitions = max(1, math.ceil(metrics["rows"] * width / values_per_partition))
    return (
        distinct_vectors,
        pmod(xxhash64("vec_id", "vector"), lit(n_partitions)).cast("int"),
        n_partitions,
        width,
    )


@dataclass(frozen=True)
class MetricForest:
    """An index over ``vec_id`` and ``embedding``. ``entries`` can be saved, reloaded and passed to the constructor.

    Rows with a null id or vector, or with a null or non-finite component, are skipped when indexing and querying. Rows
    are deduplicated, shorter vectors are zero-padded, and other columns are ignored. Integer vectors get exact integer
    scores, which saturate at the limits of a long.
    """

    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        page_entries: int = PAGE_ENTRIES,
        shard_values: int = SHARD_VALUES,
    ) -> Self:
        """Build an index over all valid rows."""
        if page_entries < 2:
            raise ValueError("A page must hold at least two entries.")
        valid_vectors, shard_id, _, width = _partition_vectors(vectors, shard_values)
        shards = valid_vectors.withColumn("shard", shard_id).groupBy("shard")
        schema = _ENTRIES_SCHEMA.format(_vector_element_type(valid_vectors))
        return cls(
            stored(
                shards.applyInArrow(
                    lambda table: _bulk_load(table, width, page_entries), schema
                )
            )
        )

    def search_shards(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        block_values: int = SHARD_VALUES,
    ) -> DataFrame:
        """Return the top ``k`` per query and shard. ``n_products`` counts the inner products computed for that pair."""
        if k < 1:
            raise ValueError("k must be at least 1.")
        valid_queries, block_id, n_blocks, query_width = _partition_vectors(
            queries, block_values
        )
        max_shard_id, entry_width = self.entries.agg(
            F.max("shard"), F.max(size("vector"))
        ).first()
        n_shards = (max_shard_id or 0) + 1
        width = max(query_width, entry_width or 0)

        def search_tile(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            entries = entries.sort_by("page")
            offsets = range(
                0, len(query_block) if len(entries) else 0, _QUERIES_PER_SEARCH
            )
            results = [
                _BestFirstSearch(
                    entries,
                    query_block.slice(offset, _QUERIES_PER_SEARCH),
                    width,
                    k,
                    exclude_self,
                ).run()
                for offset in offsets
            ]
            return pa.concat_tables(results) if results else pa.table({})

        def replicate_to_tiles(df: DataFrame, replica_col: str, n_replicas: int):
            replicated = df.withColumn(
                replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
            )
            return replicated.groupBy("shard", "block")

        score_type = (
            "bigint"
            if _vector_element_type(valid_queries)
            == _vector_element_type(self.entries)
            == "bigint"
            else "double"
        )
        cogrouped = replicate_to_tiles(self.entries, "block", n_blocks).cogroup(
            replicate_to_tiles(
                valid_queries.withColumn("block", block_id), "shard", n_shards
            )
        )
        return cogrouped.applyInArrow(
            search_tile,
            f"query_id long, vec_id long, score {score_type}, n_products long",
        )

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        block_values: int = SHARD_VALUES,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

        Ties are broken by the smaller ``vec_id``. With ``exclude_self``, rows with the query's own id are skipped.
        """
        candidates = self.search_shards(queries, k, exclude_self, block_values)
        ranked = top_n_per_key(
            candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", col("rank").cast("int"), "vec_id", "score")
