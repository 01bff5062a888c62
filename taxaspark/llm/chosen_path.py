"""Candidate generation for a Jaccard similarity join using Chosen Path (Christiani, Pagh and Sivertsen 2018).

Each set is represented by a sketch of MinHash tokens, so the fraction of matching positions in two sketches estimates
their Jaccard similarity. A run starts with all sets in one bucket. Each bucket samples ``1 / threshold`` positions on
average and splits by the tokens at those positions, so the expected number of shared paths decays for dissimilar pairs
but not for similar ones. Small buckets are compared by brute force, and runs are repeated until pairs at the threshold
reach the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    lit,
    xxhash64,
)

from taxaspark.llm import arrays
from taxaspark.llm.frames import (
    map_groups,
    stored,
    materialize_with_metrics,
    with_group_aggregates,
)
from taxaspark.operators.components import label_local_components
from taxaspark.operators.relational import top_n_per_key, union_all

N_TOKENS = 128

_HASH_MULTIPLIERS = (
    arrays.mix(
        np.arange(1, N_TOKENS + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    ).astype(np.uint32)
    | 1
)
# Number of bucket splits between consecutive shuffles.
_LEVELS_PER_PASS = 3
# Depth assumed when planning the initial runs. More runs are added if buckets need deeper splitting.
_EXPECTED_DEPTH = 9
# Sample size for estimating a large bucket's mean pairwise agreement.
_PROBES = 16


def sketch(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute each set's MinHash sketch as a binary value of 16-bit tokens, or null for an empty set."""
    is_non_empty = np.diff(offsets) > 0
    values = shingles.astype(np.uint32) | 1
    starts = offsets[:-1][is_non_empty]
    tokens = np.zeros((len(is_non_empty), N_TOKENS), "<u2")
    minima = [
        np.minimum.reduceat(values * multiplier, starts)
        for multiplier in _HASH_MULTIPLIERS
    ]
    tokens[is_non_empty] = np.column_stack(minima) >> 1
    return pa.array([row.tobytes() for row in tokens], pa.binary(), mask=~is_non_empty)


def _tokens(sketches: pa.Array) -> np.ndarray:
    return arrays.flat_bytes(sketches)[0].view("<u2").reshape(-1, N_TOKENS)


def _mean_agreement(samples: pa.Array) -> pa.Array:
    def compute_agreement(tokens: np.ndarray) -> float:
        return ((tokens[:, None] == tokens).sum() - tokens.size) / (
            tokens.size * (len(tokens) - 1)
        )

    return pa.array(
        [compute_agreement(_tokens(sample.values)) for sample in samples], pa.float64()
    )


@dataclass(frozen=True)
class ChosenPathConfig:
    """Search parameters. ``recall`` is the minimum recall at the threshold; more similar pairs have higher recall."""

    threshold: float = 0.8
    recall: float = 0.999
    max_bucket: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.max_bucket > 0
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], the recall in (0, 1), and a bucket must hold a set."
            )
        if self.miss_chance(np.zeros(N_TOKENS + 1)) >= 1 - self.recall:
            raise ValueError(
                f"Sketches of {N_TOKENS} tokens cannot reach this recall at this threshold."
            )

    def _agreement_chances(self) -> np.ndarray:
        """Return the probabilities that a pair at the threshold matches in 0, 1, ... ``N_TOKENS`` positions."""
        p_match = self.threshold
        counts = range(N_TOKENS + 1)
        return np.array(
            [
                math.comb(N_TOKENS, n) * p_match**n * (1 - p_match) ** (N_TOKENS - n)
                for n in counts
            ]
        )

    def min_agreement(self) -> int:
        """Return how many positions a candidate pair must match in. The cutoff uses 1% of the false negative budget."""
        return max(
            1,
            int(
                np.searchsorted(
                    self._agreement_chances().cumsum(), (1 - self.recall) / 100
                )
            ),
        )

    def run_miss_chances(self, depth: int) -> np.ndarray:
        """Return the probability that one run separates a pair within ``depth`` levels, for each match count."""
        agreement = np.linspace(0, 1, N_TOKENS + 1)
        p_collision = 1.0
        min_branches, p_extra = divmod(1 / self.threshold, 1)
        for _ in range(depth):
            p_collision = 1 - (1 - agreement * p_collision) ** min_branches * (
                1 - p_extra * agreement * p_collision
            )
        return 1 - p_collision

    def miss_chance(self, miss_probs: np.ndarray) -> float:
        """Return the false negative rate at the threshold, given the product of all runs' ``run_miss_chances``."""
        return self._agreement_chances() @ np.where(
            np.arange(N_TOKENS + 1) < self.min_agreement(), 1, miss_probs
        )


def _extend_paths(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Extend each set's ``paths``. The sampled positions depend only on the path, so no shuffle is needed."""
    for batch in batches:
        tokens = _tokens(batch["sketch"])
        path = batch["paths"].flatten().to_numpy().view(np.uint64)
        row = arrays.expand_counts(batch["paths"].value_lengths().to_numpy())[0]
        for _ in range(_LEVELS_PER_PASS):
            parent, branch = arrays.expand_counts(
                (1 / threshold + (path >> 40) / 2**24).astype(np.int64)
            )
            branch_hash = arrays.mix(
                path[parent] + (branch + 1).astype(np.uint64) * arrays.GOLDEN_RATIO_64
            )
            row = row[parent]
            path = arrays.mix(branch_hash + tokens[row, branch_hash % N_TOKENS])
        yield pa.record_batch(
            {"path": path.view(np.int64), "node": batch["node"].take(row)}
        )


def _compare_within_buckets(
    buckets: pa.RecordBatch, min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare sketches within each bucket and yield the connected components of pairs that meet ``min_agreement``."""
    path = buckets["path"].to_numpy()
    tokens = _tokens(buckets["sketch"])
    nodes, node_idx = np.unique(buckets["node"].to_numpy(), return_inverse=True)
    n_following = np.searchsorted(path, path, "right") - np.arange(len(path)) - 1
    rows, pairs = np.arange(len(path)), []
    for offset in range(1, n_following.max() + 1):
        rows = rows[n_following[rows] >= offset]
        matches = rows[
            np.count_nonzero(tokens[rows] == tokens[rows + offset], axis=1)
            >= min_agreement
        ]
        pairs.append(node_idx[[matches, matches + offset]])
    root = label_local_components(len(nodes), *np.hstack(pairs))
    # Derive the group id from its members so that identical groups get the same id across runs.
    group_ids = np.zeros(len(nodes), np.uint64)
    np.add.at(
        group_ids, root, arrays.mix(nodes.view(np.uint64) + arrays.GOLDEN_RATIO_64)
    )
    groups = pa.record_batch(
        {"group": group_ids[root].view(np.int64), "lowest": nodes[root], "node": nodes}
    )
    yield groups.filter(np.bincount(root)[root] > 1)


def _runs(
    sketches_df: DataFrame, config: ChosenPathConfig, run_ids: range
) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Split until every bucket is small or dense. Return the small and dense bucket members and the depth reached."""
    frontier_df = sketches_df.withColumn(
        "paths", array(*(xxhash64(lit(config.seed), lit(run)) for run in run_ids))
    )
    is_large = col("count") > config.max_bucket
    # If the average pair is already a candidate, further splitting would only find fragments of the same group.
    is_dense = col("agreement") >= config.min_agreement() / N_TOKENS
    small_dfs, dense_dfs = [], []
    while True:
        paths_df = frontier_df.mapInArrow(
            partial(_extend_paths, threshold=config.threshold), "path long, node long"
        )
        shared_df = with_group_aggregates(
            paths_df, "path", having="count > 1", count=count("*"), lowest=F.min("node")
        )
        members_df, metrics = materialize_with_metrics(
            shared_df, large=count_if(is_large)
        )
        small_dfs.append(members_df.filter(~is_large).select("path", "node"))
        if not metrics["large"]:
            break
        large_df = members_df.filter(is_large)
        sample_df = top_n_per_key(
            large_df, ["path"], [xxhash64("path", "node")], _PROBES
        ).join(sketches_df, "node")
        agreement = arrow_udf(_mean_agreement, "double")(collect_list("sketch")).alias(
            "agreement"
        )
        scored_df, metrics = materialize_with_metrics(
            sample_df.groupBy("path").agg(agreement), mixed=count_if(~is_dense)
        )
        dense_dfs.append(
            large_df.join(scored_df.filter(is_dense), "path").selectExpr(
                "path AS group", "lowest", "node"
            )
        )
        if not metrics["mixed"]:
            break
        mixed_df = large_df.join(scored_df.filter(~is_dense), "path")
        frontier_df = (
            mixed_df.groupBy("node")
            .agg(collect_list("path").alias("paths"))
            .join(sketches_df, "node")
        )
    return small_dfs, dense_dfs, len(small_dfs) * _LEVELS_PER_PASS


def find_candidate_groups(
    sketches_df: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Find groups of potentially similar sets in a materialized DataFrame with ``node`` and ``sketch`` columns.

    Returns one row per ``group`` and ``node``, with the group's ``lowest`` node. Pairs are never materialized as rows.
    """
    small_dfs, dense_dfs, n_completed = [], [], 0
    miss_probs = np.ones(N_TOKENS + 1)
    depth = _EXPECTED_DEPTH
    while config.miss_chance(miss_probs) > 1 - config.recall:
        n_runs = 1
        while (
            config.miss_chance(miss_probs * config.run_miss_chances(depth) ** n_runs)
            > 1 - config.recall
        ):
            n_runs += 1
        new_small_dfs, new_dense_dfs, depth = _runs(
            sketches_df, config, range(n_completed, n_completed + n_runs)
        )
        small_dfs = small_dfs + new_small_dfs
        dense_dfs = dense_dfs + new_dense_dfs
        n_completed = n_completed + n_runs
        miss_probs *= config.run_miss_chances(depth) ** n_runs
    buckets_df = union_all(*small_dfs).join(sketches_df, "node")
    compare = partial(_compare_within_buckets, min_agreement=config.min_agreement())
    groups_df = map_groups(
        buckets_df, "path", compare, "group long, lowest long, node long"
    )
    return stored(union_all(groups_df, *dense_dfs).distinct())
