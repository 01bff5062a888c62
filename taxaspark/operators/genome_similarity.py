"""Find genomes with similar gene name sets using MinHash (Broder 1997), LSH banding and exact verification."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    expr,
    greatest,
    least,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    xxhash64,
)

from taxaspark.functions.text import ascii_lower, is_non_empty
from taxaspark.operators.relational import (
    computed_once,
    partners,
    repartition_by_keys,
    union_all,
)
from taxaspark.workspace import prepare_lookup_table, materialize

MIN_JACCARD = 0.5
MIN_NAMES = 5

_HASHES_PER_BAND = 4
# LSH false negative rate for a pair exactly at the threshold. The rate is much lower for more similar pairs.
_MISS_RATE = 0.005
# Prune candidates whose estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 3


def find_candidate_pairs(
    genomes: DataFrame, min_jaccard: float = MIN_JACCARD
) -> DataFrame:
    """Find candidate pairs (``first``, ``second``) from rows of ``accession`` and its distinct gene ``names``.

    Candidates share at least one LSH band and pass filters on set size ratio and overall signature agreement.
    """
    n_bands = math.ceil(
        math.log(_MISS_RATE) / math.log1p(-min(min_jaccard**_HASHES_PER_BAND, 0.99))
    )
    n_hashes = n_bands * _HASHES_PER_BAND
    hashed = computed_once(
        repartition_by_keys(genomes, "accession"),
        hashes=transform("names", lambda name: xxhash64(name)),
    )
    signature_expr = f"transform(sequence(1, {n_hashes}), seed -> array_min(transform(hashes, name -> hash(seed, name))))"
    signatures = materialize(
        hashed.selectExpr(
            "accession", "size(names) AS size", f"{signature_expr} AS signature"
        )
    )
    band_hash_expr = (
        f"first -> xxhash64(first, slice(signature, first, {_HASHES_PER_BAND}))"
    )
    bucket_expr = f"explode(transform(sequence(1, {n_hashes}, {_HASHES_PER_BAND}), {band_hash_expr})) AS bucket"
    min_matches = n_hashes * min_jaccard - _STANDARD_ERRORS * math.sqrt(
        n_hashes * min_jaccard * (1 - min_jaccard)
    )
    return (
        partners(
            signatures.selectExpr("accession", "size", bucket_expr),
            ["bucket"],
            "accession",
        )
        .filter(least("a.size", "b.size") >= min_jaccard * greatest("a.size", "b.size"))
        .selectExpr("a.accession AS first", "b.accession AS second")
        .distinct()
        .join(signatures.selectExpr("accession AS first", "signature AS a"), "first")
        .join(signatures.selectExpr("accession AS second", "signature AS b"), "second")
        .filter(
            expr("size(filter(a, (value, position) -> value = b[position]))")
            >= min_matches
        )
        .select("first", "second")
    )


def find_similar_genomes(
    genes: DataFrame, min_jaccard: float = MIN_JACCARD, min_names: int = MIN_NAMES
) -> DataFrame:
    """Find accession pairs whose gene name sets have a Jaccard similarity of at least ``min_jaccard``.

    Identical sets are deduplicated before the search and expanded afterwards, so duplicate genomes only add the cost
    of their output rows.
    """
    named_genes = genes.filter(
        (col("record_type") == "gene") & is_non_empty(col("gene_name"))
    )
    gene_names = named_genes.select(
        "accession", ascii_lower(col("gene_name")).alias("name")
    ).distinct()
    # collect_list is bounded: a genome has at most tens of thousands of distinct gene names, regardless of file size.
    gene_sets = gene_names.groupBy("accession").agg(
        sort_array(collect_list("name")).alias("names")
    )
    gene_sets = gene_sets.withColumns(
        {"size": size("names").cast("long"), "fingerprint": sha2(to_json("names"), 256)}
    )
    gene_sets = materialize(gene_sets.filter(col("size") >= min_names))
    representatives = prepare_lookup_table(
        gene_sets.groupBy("fingerprint").agg(F.min("accession").alias("original"))
    )
    group_members = gene_sets.join(representatives, "fingerprint")
    distinct_genomes = group_members.filter("accession = original").select(
        "accession", "names"
    )
    group_members = group_members.select("original", "size", "accession")

    candidate_pairs = (
        find_candidate_pairs(distinct_genomes, min_jaccard)
        .join(distinct_genomes.toDF("first", "a"), "first")
        .join(distinct_genomes.toDF("second", "b"), "second")
    )
    verified_pairs = (
        computed_once(
            candidate_pairs, n_shared=size(array_intersect("a", "b")).cast("long")
        )
        .selectExpr(
            "first",
            "second",
            "n_shared",
            "n_shared / (size(a) + size(b) - n_shared) AS jaccard",
        )
        .filter(col("jaccard") >= min_jaccard)
        .join(group_members.selectExpr("original AS first", "accession AS a"), "first")
        .join(
            group_members.selectExpr("original AS second", "accession AS b"), "second"
        )
    )
    identical_pairs = partners(
        group_members, ["original", "size"], "accession"
    ).selectExpr(
        "a.accession AS a", "b.accession AS b", "size AS n_shared", "1D AS jaccard"
    )
    return union_all(verified_pairs, identical_pairs).select(
        least("a", "b").alias("accession_a"),
        greatest("a", "b").alias("accession_b"),
        "n_shared",
        "jaccard",
    )
