"""Graph traversals of the taxonomic backbone: synonym resolution and rollups over the taxonomic tree.

Both use pointer doubling. A chain of length n takes about log2(n) iterations, each holding at most one row per name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    when,
)

from taxaspark.operators.components import connected_components
from taxaspark.operators.fetch import get_latest_versions
from taxaspark.workspace import prepare_lookup_table, materialize, materialize_measured

_CLADE_SUMS = ("n_members", "n_clade_records")


def _with_known_parent(nodes: DataFrame, pointer_col: str) -> DataFrame:
    """Add ``parent``, set to ``pointer_col`` if it matches a ``usagekey`` in ``nodes`` and null otherwise."""
    keys = nodes.select(col("usagekey").alias("parent"))
    return nodes.join(keys, col(pointer_col) == col("parent"), "left")


def traverse_ancestors(
    nodes: DataFrame, sum_cols: Sequence[str] = ()
) -> tuple[DataFrame, bool]:
    """Follow ``parent`` pointers from every ``usagekey``. Also return whether a cycle was detected.

    Each node gets its root as ``top``, its ``depth`` below that root, and ``sum_cols`` summed over its whole subtree.
    These are undefined where ``is_endless`` is set; ``on_cycle`` then distinguishes a cycle from paths leading into it.
    """
    jump = col("jump")
    state = nodes.select(
        "usagekey",
        col("parent").alias("jump"),
        col("usagekey").alias("top"),
        lit(0).cast("long").alias("depth"),
        *sum_cols,
    )
    prev_n_targets = None
    while True:
        active = state.filter(jump.isNotNull())
        next_hops = state.select(
            col("usagekey").alias("jump"),
            struct("jump", "top", "depth").alias("onward"),
        )
        doubled = active.join(next_hops, "jump").select(
            "usagekey",
            "onward.jump",
            "onward.top",
            (col("depth") + col("onward.depth") + 1).alias("depth"),
            *sum_cols,
        )
        descendant_sums = active.groupBy(jump.alias("usagekey")).agg(
            struct(count("*"), *(F.sum(name).alias(name) for name in sum_cols)).alias(
                "below"
            )
        )
        updated_sums = {
            name: col(name) + coalesce(col("below")[name], lit(0)) for name in sum_cols
        }
        next_state, metrics = materialize_measured(
            doubled.unionByName(state.filter(jump.isNull()))
            .join(descendant_sums, "usagekey", "left")
            .withColumns({**updated_sums, "on_cycle": col("below").isNotNull()})
            .drop("below")
            .hint("rebalance"),
            walking=count("jump"),
            targets=count_if("on_cycle"),
        )
        # The set of jump targets shrinks each iteration until only nodes on cycles remain.
        if not metrics["walking"] or metrics["targets"] == prev_n_targets:
            return (
                next_state.withColumn("is_endless", jump.isNotNull()).drop("jump"),
                metrics["walking"] > 0,
            )
        state = next_state.drop("on_cycle")
        prev_n_targets = metrics["targets"]


def resolve_synonyms(backbone: DataFrame) -> DataFrame:
    """Resolve each row to its accepted name, or report that its synonym chain is ``dangling`` or ends in a ``cycle``."""
    is_synonym = col("taxonomicstatus").eqNullSafe("SYNONYM")
    synonyms = backbone.filter(is_synonym).select("usagekey", "acceptedusagekey")
    accepted = backbone.filter(~is_synonym).select(
        col("usagekey").alias("resolved_key"),
        col("canonicalname").alias("resolved_name"),
    )
    traversal, _ = traverse_ancestors(_with_known_parent(synonyms, "acceptedusagekey"))
    is_resolved = col("resolved_key").isNotNull()
    outcome = (
        when(col("is_endless"), "cycle")
        .when(is_resolved, "resolved")
        .otherwise("dangling")
    )
    synonym_outcomes = (
        traversal.join(synonyms.withColumnRenamed("usagekey", "top"), "top")
        .join(accepted, col("acceptedusagekey") == col("resolved_key"), "left")
        .select(
            "usagekey",
            outcome.alias("outcome"),
            *accepted.columns,
            when(is_resolved, col("depth") + 1).alias("n_hops"),
        )
    )
    return synonym_outcomes.union(
        accepted.select("resolved_key", lit("resolved"), "*", lit(0))
    )


def _compute_cycle_totals(nodes: DataFrame) -> DataFrame:
    """Compute depths and sums for nodes on or below a cycle, treating all nodes on a cycle as ancestors of each other."""
    on_cycle = col("on_cycle")
    trees, _ = traverse_ancestors(
        nodes.withColumn("parent", when(~on_cycle, col("parent"))), _CLADE_SUMS
    )
    cycle_edges = nodes.filter(on_cycle).selectExpr(
        "usagekey AS scope", "usagekey AS src", "parent AS dst"
    )
    members = trees.join(
        connected_components(cycle_edges).withColumnRenamed("node", "top"), "top"
    )
    cycles = (
        members.filter("depth = 0")
        .groupBy("component")
        .agg(
            struct(
                count("*").alias("length"),
                *(F.sum(name).alias(name) for name in _CLADE_SUMS),
            ).alias("cycle")
        )
    )
    cycle = col("cycle")
    return members.join(prepare_lookup_table(cycles), "component").select(
        "usagekey",
        (col("depth") + cycle["length"] - 1).alias("depth"),
        *(
            when(col("depth") == 0, cycle[name]).otherwise(col(name)).alias(name)
            for name in _CLADE_SUMS
        ),
    )


def compute_clade_record_totals(backbone: DataFrame, export: DataFrame) -> DataFrame:
    """Count the ancestors, descendants, direct records and clade records of each node in the taxonomic tree."""
    record_counts = (
        get_latest_versions(export).groupBy(col("taxonkey").alias("usagekey")).count()
    )
    nodes = materialize(
        _with_known_parent(backbone, "parentkey")
        .join(record_counts, "usagekey", "left")
        .select(
            "usagekey",
            nullif(col("parent"), col("usagekey")).alias("parent"),
            lit(1).cast("long").alias("n_members"),
            coalesce("count", lit(0)).alias("n_clade_records"),
        )
    )
    traversal, has_cycles = traverse_ancestors(nodes, _CLADE_SUMS)
    totals = traversal.filter(~col("is_endless")).select(
        "usagekey", "depth", *_CLADE_SUMS
    )
    if has_cycles:
        unrooted_nodes = nodes.join(
            traversal.filter("is_endless").select("usagekey", "on_cycle"), "usagekey"
        )
        totals = totals.unionByName(_compute_cycle_totals(unrooted_nodes))
    return totals.join(
        nodes.select("usagekey", col("n_clade_records").alias("n_own_records")),
        "usagekey",
    ).select(
        "usagekey",
        col("depth").alias("n_ancestors"),
        (col("n_members") - 1).alias("n_descendants"),
        "n_own_records",
        "n_clade_records",
    )
