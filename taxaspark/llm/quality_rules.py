"""Evaluate quality rules and record each document's failures as a bitmask in a ledger table.

Texts are scanned once: ``build_rule_ledger`` stores every metric and one bit per failed rule. A policy is just a mask,
so applying a new version, comparing versions or ablating a rule needs only bitwise operations on the ledger.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from taxaspark.llm.frames import stored
from taxaspark.operators.relational import computed_once, span

REPEAT_WINDOW = 8

_SPACE = r"\x20\x09-\x0D"
_POSITION_BITS = 31

# A document fails a rule when the predicate on its metrics is true. A rule's position determines its bit in stored
# ledgers, so new rules must be appended at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "stuttering": "100 * n_echo_words > 40 * n_words",
}


def rule_bit(name: str) -> int:
    """Return the value of a rule's bit in ``failure_bits``."""
    return 1 << list(RULES).index(name)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return reduce(operator.or_, map(rule_bit, self.rules), 0)

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return whether a ledger row passes this policy."""
        return self.failures() == 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
        "stuttering",
    ),
)


def _filter_adjacent_duplicates(items: Column, key) -> Column:
    """Keep the items of a sorted array whose ``key`` equals that of the previous or next item."""
    return F.filter(
        items,
        lambda item, i: (key(item) == key(get(items, i - 1)))
        | (key(item) == key(get(items, i + 1))),
    )


def _with_repeat_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by a repeated n-gram, in O(n log n).

    Each n-gram is packed into an integer with its hash in the high bits and its position in the low bits. Sorting these
    finds the few candidate duplicates, and only those are converted to strings and compared exactly.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice("words", start.cast("int"), REPEAT_WINDOW)

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1)
        return struct(
            concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(start - get("starts", i - 1), lit(REPEAT_WINDOW))

    all_starts = span(lit(1).cast("long"), size("words") - REPEAT_WINDOW + 1)
    candidates = _filter_adjacent_duplicates(
        col("hashes"), lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_adjacent_duplicates(
        col("suspects"), lambda ngram: ngram["text"]
    )
    n_covered = aggregate(
        transform("starts", count_newly_covered), lit(0).cast("long"), operator.add
    )
    # Each array is referenced several times in the next step, which prevents Catalyst from inlining it into a lambda.
    return (
        docs.withColumn("hashes", sort_array(transform(all_starts, pack_ngram)))
        .withColumn("suspects", sort_array(transform(candidates, unpack_ngram)))
        .withColumn("starts", sort_array(duplicates["start"]))
        .withColumn("n_repeat_words", coalesce(n_covered, lit(0)))
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and metrics computed over each full text. All metrics are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank lines
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_echo_words`` counts words equal to the previous word.
    """
    text = coalesce("text", lit(""))
    tokenized = computed_once(
        docs.select("doc_id", "text"),
        words=array_remove(split(text, f"[{_SPACE}]"), ""),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_echo_words": size(
            F.filter("words", lambda word, i: word == get("words", i - 1))
        ),
    }
    return _with_repeat_words(tokenized).select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def build_rule_ledger(docs: DataFrame) -> DataFrame:
    """Materialize ``compute_text_metrics`` and ``failure_bits`` for each input row. Other columns are ignored."""
    bits = (
        when(expr(condition), rule_bit(name)).otherwise(0)
        for name, condition in RULES.items()
    )
    return stored(
        compute_text_metrics(docs).withColumn(
            "failure_bits", sum(bits, lit(0).cast("long"))
        )
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Apply a policy to a ledger, adding the ``kept`` flag, the ``failed_rules`` names and the ``policy`` version."""
    failed_rules = (
        when(policy.failures().bitwiseAND(rule_bit(name)) != 0, name) for name in RULES
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "failed_rules": array_compact(array(*failed_rules)),
            "policy": lit(policy.version),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Compute the impact of each rule under each policy from a single aggregation of the ledger.

    ``n_failed`` counts documents that fail the rule and ``n_kept`` those that pass the policy. ``n_kept_if_toggled``
    counts those that would pass if the rule were removed from the policy, or added when ``in_policy`` is false.
    """

    def count_docs(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_ablation(policy: Policy, name: str) -> Column:
        failure_bits = col("failure_bits")
        bit = rule_bit(name)
        return struct(
            lit(policy.version).alias("policy"),
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("in_policy"),
            count_docs(failure_bits.bitwiseAND(bit) != 0).alias("n_failed"),
            count_docs(policy.keeps()).alias("n_kept"),
            count_docs(failure_bits.bitwiseAND(policy.mask ^ bit) == 0).alias(
                "n_kept_if_toggled"
            ),
        )

    ablations = array(
        *(build_ablation(policy, name) for policy in policies for name in RULES)
    )
    return (
        ledger.groupBy("failure_bits")
        .count()
        .agg(ablations.alias("effects"))
        .select(inline("effects"))
    )
