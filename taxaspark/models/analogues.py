"""Find accessions with the most similar climates using an inverted file (IVF) approximate nearest neighbour search.

Each profile is assigned to the inverted list of its nearest pivot profile. The first pass searches that list to get a
search radius, and the second probes the lists whose boundary is well within that radius. The number of pivots sent to
each task is capped, so oversized lists are split again using secondary pivots. Spark shuffles blocks of bounded size,
and NumPy compares two blocks at a time.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from taxaspark.functions.numbers import finite_or_null
from taxaspark.models.scaling import Scaling
from taxaspark.operators.annotation import climate_value
from taxaspark.operators.relational import top_n_per_key, union_all
from taxaspark.schemas import CLIMATE_VARIABLES, DOUBLE, LONG, TEXT, struct
from taxaspark.workspace import prepare_lookup_table, materialize, materialize_measured

N_ANALOGUES = 5
LIST_SIZE = 256
MAX_PIVOTS = 8192

_BLOCK_ROWS = 2048
# Probe a list if its boundary is within this fraction of the search radius; 1 would make the search exact.
_PROBE_FRACTION = 0.5
_MATCHES_SCHEMA = struct(accession=TEXT, neighbour=TEXT, distance=DOUBLE)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def _assign_probe_lists(
    pivots: np.ndarray, queries: pa.RecordBatch, list_offset: int
) -> pa.RecordBatch:
    """Assign each query to its nearest pivot's list and to any list whose boundary with that list is within ``reach``."""
    sq_distances = _squared_distances(_to_matrix(queries["vector"]), pivots)
    nearest = sq_distances.argmin(1)
    pivot_distances = np.maximum(
        np.sqrt(_squared_distances(pivots[nearest], pivots)), 1e-12
    )
    should_probe = (sq_distances - sq_distances.min(1, keepdims=True)) / (
        2 * pivot_distances
    ) < queries["reach"].to_numpy()[:, None]
    should_probe[np.arange(len(nearest)), nearest] = True
    query_idx, pivot_idx = np.nonzero(should_probe)
    return queries.take(query_idx).append_column(
        "list_no", pa.array(list_offset + pivot_idx)
    )


def _group_into_blocks(
    df: DataFrame, output_col: str, fields: Sequence[str] = ("accession", "vector")
) -> DataFrame:
    block_counts = prepare_lookup_table(
        df.groupBy("list_no").agg(ceil(F.count("*") / _BLOCK_ROWS).alias("n_blocks"))
    )
    return (
        df.join(block_counts, "list_no")
        .groupBy("list_no", pmod(xxhash64("accession"), col("n_blocks")))
        .agg(sort_array(collect_list(F.struct(*fields))).alias(output_col))
        .select("list_no", output_col)
    )


def _route_queries(queries: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Apply ``_assign_probe_lists`` to the queries using the first-level pivots and materialize the result."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _assign_probe_lists(pivots, batch.slice(offset, _BLOCK_ROWS), 0)
                for offset in range(0, len(batch), _BLOCK_ROWS)
            )

    return materialize(queries.mapInArrow(route, struct(queries.schema, list_no=LONG)))


def _sample_secondary_pivots(indexed: DataFrame, list_size: int) -> DataFrame:
    """Sample about one in ``list_size`` distinct profiles from each oversized list as its ``pivots``."""
    distinct = indexed.select("list_no", "vector").distinct()
    oversized = distinct.groupBy("list_no").count().filter(col("count") > 2 * list_size)
    is_sampled = (
        pmod(
            xxhash64("vector"),
            greatest(lit(list_size), ceil(col("count") / _BLOCK_ROWS)),
        )
        == 0
    )
    sampled = distinct.join(oversized, "list_no").filter(is_sampled)
    return materialize(
        sampled.groupBy("list_no").agg(
            sort_array(collect_list("vector")).alias("pivots")
        )
    )


def _refine_probes(probes: DataFrame, secondary_pivots: DataFrame | None) -> DataFrame:
    """Replace probes of oversized lists with probes of their sublists."""
    if secondary_pivots is None:
        return probes

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for list_no, queries, pivots in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            block = pa.RecordBatch.from_struct_array(queries.values)
            yield _assign_probe_lists(
                _to_matrix(pivots.values), block, (list_no.as_py() + 1) << 32
            )

    blocks = _group_into_blocks(probes, "seekers", probes.drop("list_no").columns).join(
        secondary_pivots, "list_no"
    )
    unsplit = probes.join(secondary_pivots, "list_no", "left_anti")
    return materialize(union_all(blocks.mapInArrow(route, probes.schema), unsplit))


def _nearest_in_blocks(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, candidates in zip(
            batch.column("seekers"), batch.column("members")
        ):
            (query_ids, query_vectors), (candidate_ids, candidate_vectors) = (
                queries.values.flatten(),
                candidates.values.flatten(),
            )
            query_vectors = _to_matrix(query_vectors)
            candidate_vectors = _to_matrix(candidate_vectors)
            k = min(count, len(candidate_vectors))
            neighbour_idx = np.argpartition(
                _squared_distances(query_vectors, candidate_vectors), k - 1, axis=1
            )[:, :k].ravel()
            query_idx = np.repeat(np.arange(len(query_vectors)), k)
            distances = np.linalg.norm(
                query_vectors[query_idx] - candidate_vectors[neighbour_idx], axis=1
            )
            yield pa.record_batch(
                [
                    query_ids.take(query_idx),
                    candidate_ids.take(neighbour_idx),
                    pa.array(distances),
                ],
                _MATCHES_SCHEMA.names,
            )


def find_climate_analogues(
    records: DataFrame,
    count: int = N_ANALOGUES,
    variables: Sequence[str] = CLIMATE_VARIABLES,
    list_size: int = LIST_SIZE,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Find each accession's ``count`` approximate nearest neighbours by standardized mean climate, with exact distances."""
    means = records.groupBy("accession").agg(
        *(avg(finite_or_null(climate_value(name))).alias(name) for name in variables)
    )
    means, metrics = materialize_measured(means.dropna(), profiles=F.count("*"))
    profiles = means.select(
        "accession", Scaling.fit(means, variables).vector().alias("vector")
    )

    n_pivots = math.ceil(metrics["profiles"] / list_size)
    pivot_candidates = (
        profiles.groupBy("vector")
        .agg(F.min(xxhash64("accession")).alias("lot"))
        .orderBy("lot")
    )
    pivots = np.array(
        [row.vector for row in pivot_candidates.take(min(n_pivots, max_pivots))]
    )
    indexed = _route_queries(profiles.withColumn("reach", lit(0.0)), pivots)
    secondary_pivots = (
        _sample_secondary_pivots(indexed, list_size) if n_pivots > max_pivots else None
    )
    indexed = _refine_probes(indexed, secondary_pivots)
    # Among identical profiles, only the first count + 1 can be returned as neighbours.
    candidate_blocks = materialize(
        _group_into_blocks(
            top_n_per_key(indexed, ["vector"], ["accession"], count + 1), "members"
        )
    )

    def search(queries: DataFrame) -> DataFrame:
        block_pairs = _group_into_blocks(queries, "seekers").join(
            candidate_blocks, "list_no"
        )
        return block_pairs.mapInArrow(
            partial(_nearest_in_blocks, count + 1), _MATCHES_SCHEMA
        ).filter("accession != neighbour")

    def select_nearest(matches: DataFrame) -> DataFrame:
        return top_n_per_key(
            matches, ["accession"], ["distance", "neighbour"], count, "neighbour_no"
        )

    initial_matches = materialize(select_nearest(search(indexed)))
    radii = initial_matches.filter(col("neighbour_no") == count).select(
        "accession", "distance"
    )
    probe_radius = coalesce(col("distance") * _PROBE_FRACTION, lit(math.inf)).alias(
        "reach"
    )
    queries = indexed.join(radii, "accession", "left").select(
        "accession", "vector", probe_radius, expr("list_no AS home")
    )
    probes = _refine_probes(_route_queries(queries, pivots), secondary_pivots).filter(
        "list_no != home"
    )
    matches = union_all(initial_matches.drop("neighbour_no"), search(probes))
    return select_nearest(matches).select(
        "accession", "neighbour_no", "neighbour", "distance"
    )
