"""Matching of scientific names against the taxonomic backbone, and validation of the matches."""

import itertools
import json
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from taxaspark.functions.names import extract_genus
from taxaspark.functions.text import is_non_empty
from taxaspark.operators.catalog import TO_CHECK, VALIDATED
from taxaspark.operators.lineage import enrich_with_lineage
from taxaspark.operators.relational import unpivot_values, top_n_per_key, union_all
from taxaspark.session import together
from taxaspark.workspace import prepare_lookup_table, materialize

ALTERNATIVES = "gbif_alternatives"
N_ALTERNATIVES = 5
MAX_EDITS = 2
MIN_FUZZY_CONFIDENCE = 95

EXACT_CONFIDENCE = 100
CONFIDENCE_PER_EDIT = 4
GENUS_CONFIDENCE = 90

_SEGMENTS = 8

# Backbone column -> match output column.
_MATCH_COLUMNS = {
    "usagekey": "gbif_usagekey",
    "scientificname": "gbif_scientificname",
    "taxonrank": "gbif_rank",
    "taxonomicstatus": "gbif_status",
    "acceptedusagekey": "gbif_acceptedusagekey",
}


def _with_signature(
    df: DataFrame, text: Column, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Emit one row per way to delete two segments from ``text``, hashing the rest into the blocking key ``signature``.

    Segment boundaries follow the canonical name. ``length_deltas`` lists the amounts by which each deleted segment
    may be longer in ``text`` than in that name.
    """
    deletions = [
        {
            "first": first,
            "second": second,
            "first_growth": first_delta,
            "second_growth": second_delta,
        }
        for first, second in itertools.combinations(range(_SEGMENTS), 2)
        for first_delta, second_delta in itertools.product(length_deltas, repeat=2)
    ]
    schema = "array<struct<first int, second int, first_growth int, second_growth int>>"
    deletion = col("cut")
    total_delta = deletion["first_growth"] + deletion["second_growth"]
    canonical_length = length(text) - total_delta

    def segment_start(segment: Column) -> Column:
        return (segment * canonical_length / _SEGMENTS).cast("int")

    middle_start = segment_start(deletion["first"] + 1)
    signature = xxhash64(
        canonical_length,
        deletion["first"],
        deletion["second"],
        left(text, segment_start(deletion["first"])),
        substr(
            text,
            middle_start + deletion["first_growth"] + 1,
            segment_start(deletion["second"]) - middle_start,
        ),
        substr(text, segment_start(deletion["second"] + 1) + total_delta + 1),
    )
    return df.withColumn(
        "cut", explode(from_json(lit(json.dumps(deletions)), schema))
    ).select(*df.columns, signature.alias("signature"))


def find_fuzzy_matches(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each ``scientificname`` to all ``candidates`` whose ``canonicalname`` is at most two edits away.

    Two edits affect at most two of a canonical name's eight segments, so the other six must match. Using those as the
    join key gives no false negatives, and stays selective in a very large genus as they extend well into the epithet.
    """
    distance = levenshtein("scientificname", "canonicalname", MAX_EDITS)
    name_signatures = prepare_lookup_table(
        _with_signature(names, col("scientificname"), (-1, 0, 1))
    )
    return (
        _with_signature(candidates, col("canonicalname"), (0,))
        .join(name_signatures, "signature")
        .select(
            "scientificname",
            *candidates.columns,
            distance.cast("long").alias("edit_distance"),
        )
        .filter("edit_distance >= 0")
        .distinct()
    )


def _get_candidate_usages(backbone: DataFrame, choices: int) -> DataFrame:
    """Materialize the ``choices`` lowest-keyed usages per name and rank. No other row can be matched or suggested."""
    eligible = backbone.filter(
        "taxonrank IN ('SPECIES', 'SUBSPECIES', 'GENUS') AND canonicalname IS NOT NULL"
    )
    top_usages = top_n_per_key(
        eligible, ["canonicalname", "taxonrank"], ["usagekey"], choices
    )
    return materialize(
        top_usages.select("canonicalname", *_MATCH_COLUMNS).withColumnsRenamed(
            _MATCH_COLUMNS
        )
    )


def _match_names(taxa: DataFrame, usages: DataFrame, choices: int) -> DataFrame:
    """Return the best match per distinct ``scientificname``, with ``gbif_alternatives`` if the match is not exact."""
    name = col("scientificname")
    canonical_name = col("canonicalname")
    rank = col("gbif_rank")
    names = taxa.filter(is_non_empty(name)).select(name).distinct()

    def with_match_score(
        matches: DataFrame, match_type: str, confidence: Column | int
    ) -> DataFrame:
        return matches.withColumns(
            {
                "gbif_matchtype": lit(match_type),
                "gbif_confidence": lit(confidence).cast("long"),
            }
        )

    # A single backbone scan finds exact and genus matches, and identifies the names that need fuzzy matching.
    strategies = {
        "EXACT": (name, EXACT_CONFIDENCE),
        "HIGHERRANK": (extract_genus(name), GENUS_CONFIDENCE),
    }
    lookup_cols = {
        match_type: [
            text.alias("sought"),
            lit(confidence).cast("long").alias("gbif_confidence"),
        ]
        for match_type, (text, confidence) in strategies.items()
    }
    lookup_keys = names.select(name, unpivot_values("gbif_matchtype", lookup_cols))
    is_exact = col("gbif_matchtype") == "EXACT"
    hits = lookup_keys.join(
        usages, (col("sought") == canonical_name) & (is_exact == (rank != "GENUS"))
    ).drop("sought")
    lookup_results = materialize(union_all(hits, with_match_score(names, "NONE", 0)))
    unmatched_names = (
        lookup_results.groupBy(name)
        .agg(bool_or(is_exact).alias("is_known"))
        .filter("NOT is_known")
        .select(name)
    )
    fuzzy_matches = find_fuzzy_matches(
        unmatched_names, usages.filter(rank == "SPECIES")
    )

    # Fuzzy matches in another genus get a null confidence, so they can be suggested but never selected.
    distance = col("edit_distance")
    is_same_genus = extract_genus(name) == extract_genus(canonical_name)
    candidates = union_all(
        lookup_results,
        with_match_score(
            fuzzy_matches,
            "FUZZY",
            when(is_same_genus, EXACT_CONFIDENCE - CONFIDENCE_PER_EDIT * distance),
        ),
    )
    match = struct(
        -col("gbif_confidence"),
        *_MATCH_COLUMNS.values(),
        "gbif_matchtype",
        "gbif_confidence",
    )
    suggestion = struct(
        distance,
        col("gbif_usagekey").alias("usagekey"),
        canonical_name,
        col("gbif_status").alias("taxonomicstatus"),
    )
    best_matches = candidates.groupBy(name).agg(
        F.min(when(col("gbif_confidence").isNotNull(), match)).alias("best"),
        F.slice(
            sort_array(collect_list(when(distance.isNotNull(), suggestion))), 1, choices
        ).alias("near"),
    )
    best_match_cols = (
        f"best.{column}"
        for column in ("gbif_matchtype", "gbif_confidence", *_MATCH_COLUMNS.values())
    )
    return best_matches.select(
        name, *best_match_cols, when(size("near") > 0, col("near")).alias(ALTERNATIVES)
    )


def match_to_backbone(taxa: DataFrame, backbone: DataFrame) -> DataFrame:
    """Return the best match per distinct ``scientificname``: exact, fuzzy within its genus, genus-level, or none."""
    return _match_names(
        materialize(taxa.select("scientificname")),
        _get_candidate_usages(backbone, 1),
        1,
    ).drop(ALTERNATIVES)


def suggest_name_alternatives(
    taxa: DataFrame, backbone: DataFrame, choices: int = N_ALTERNATIVES
) -> DataFrame:
    """Return the closest species names in any genus for each name without an exact match, ranked by ``choice_no``."""
    matches = _match_names(
        materialize(taxa.select("scientificname")),
        _get_candidate_usages(backbone, choices),
        choices,
    )
    return matches.select(
        "scientificname", posexplode(ALTERNATIVES).alias("position", "choice")
    ).select(
        "scientificname",
        (col("position") + 1).cast("long").alias("choice_no"),
        *(
            f"choice.{name}"
            for name in (
                "usagekey",
                "canonicalname",
                "taxonomicstatus",
                "edit_distance",
            )
        ),
    )


def route_name_matches(matched: DataFrame) -> DataFrame:
    """Add ``status``: ``to_check`` if a taxon lacks a name or a confident species-level match, else ``validated``.

    The match columns may come from ``match_to_backbone`` or from recorded name service responses.
    """
    match_type = col("gbif_matchtype")
    is_low_confidence = (match_type == "FUZZY") & (
        coalesce("gbif_confidence", lit(0)) < MIN_FUZZY_CONFIDENCE
    )
    needs_review = (
        ~is_non_empty(col("scientificname"))
        | match_type.isin("NONE", "HIGHERRANK")
        | is_low_confidence
    )
    return matched.withColumns(
        {
            "gbif_acceptedusagekey": when(needs_review, col("gbif_acceptedusagekey")),
            "status": when(needs_review, TO_CHECK).otherwise(VALIDATED),
        }
    )


def validate_taxa(
    taxa: DataFrame, documents: DataFrame, backbone: DataFrame
) -> DataFrame:
    """Look up each taxon's lineage, match its name and assign a status, returning one row per input row.

    For ``to_check`` taxa, ``gbif_alternatives`` lists the candidate species, or is null if there are none.
    """
    materialize_lineage = partial(materialize, enrich_with_lineage(taxa, documents))
    enriched, usages = together(
        taxa.sparkSession,
        materialize_lineage,
        partial(_get_candidate_usages, backbone, N_ALTERNATIVES),
    )
    matches = _match_names(enriched, usages, N_ALTERNATIVES)
    matched = enriched.join(matches, "scientificname", "left")
    routed = route_name_matches(
        matched.select(*enriched.columns, *matches.drop("scientificname").columns)
    )
    return routed.withColumn(
        ALTERNATIVES, when(col("status") == TO_CHECK, col(ALTERNATIVES))
    )
