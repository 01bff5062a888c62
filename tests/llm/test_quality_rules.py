import re
from collections import Counter

from taxaspark.llm import queries
from taxaspark.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    Policy,
    compute_ablations,
    apply_policy,
    compute_text_metrics,
    build_rule_ledger,
)
from tests.llm.support import (
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, executed_plan, collect_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_on_edge_cases(spark):
    ngram = "a b c d e f g h"
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "x\u00a0y\u2003z 😀\x1c",
        "a\n\n \na\na\r\n a\n",
        "<#*$%&|>",
        "w " * 8,
        "w " * 9,
    ]
    texts += [
        ngram,
        f"{ngram} x\n{ngram}",
        "ab c d e f g h i a bc d e f g h i",
        "w " * 50_000,
        generate_text(1, 30_000) * 2,
    ]
    metrics_df = compute_text_metrics(with_clashing_columns(documents(spark, texts)))
    assert_same_rows(
        metrics_df.select(*COUNT_COLUMNS),
        [reference_counts(*row) for row in enumerate(texts)],
    )
    assert not re.search("Python|Exchange", executed_plan(metrics_df))


def test_policies_and_ablations_require_only_rule_ledger(spark):
    # All but the first text are deliberately corrupted for the test.
    clean_text = generate_text(1, 100)
    texts = [
        clean_text,
        "too short",
        clean_text.upper(),
        clean_text.replace(" ", " | "),
        "SHORT AND LOUD",
        clean_text.upper(),
    ]
    ledger_df = build_rule_ledger(documents(spark, texts))
    failed_rules = [
        [],
        ["too_few_words"],
        ["mostly_capitals"],
        ["many_symbols"],
        ["too_few_words", "mostly_capitals"],
    ]
    expected = [
        (n, not rules, rules, "v2")
        for n, rules in enumerate([*failed_rules, failed_rules[2]])
    ]
    assert_same_rows(
        apply_policy(ledger_df).select("doc_id", "kept", "failed_rules", "policy"),
        expected,
    )
    assert apply_policy(ledger_df, BASE_POLICY).filter("kept").count() == 4
    assert apply_policy(ledger_df, Policy("open", ())).filter("kept").count() == 6

    ablations = {
        (policy, rule): tuple(stats)
        for policy, rule, *stats in collect_rows(compute_ablations(ledger_df))
    }
    assert ablations["v2", "mostly_capitals"] == (True, 3, 1, 3)
    assert ablations["v2", "too_few_words"] == (True, 2, 1, 2)
    assert ablations["v1", "mostly_capitals"] == (False, 3, 4, 2)


def test_empty_input_produces_empty_ledger(spark):
    ledger_df = build_rule_ledger(documents(spark, []))
    assert collect_rows(ledger_df) == []
    assert collect_rows(
        compute_ablations(ledger_df, [BASE_POLICY]), "n_failed", "n_kept"
    ) == [(0, 0)] * len(RULES)


def test_query_matches_reference_counts_and_rejects_low_quality_documents(
    spark, data_dir
):
    verdicts_df = queries.rule_verdicts(spark, data_dir)
    counts = [
        reference_counts(doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(data_dir, "documents")
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts]
    assert_same_rows(verdicts_df.select(*COUNT_COLUMNS, "base_failed"), expected)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(data_dir, "labels")
        if row["quality"] is not None
    }
    predictions = collect_rows(verdicts_df.filter("NOT base_failed"), "doc_id", "kept")
    assert sum(
        is_kept != true_labels[doc_id]
        for doc_id, is_kept in predictions
        if doc_id in true_labels
    ) <= 0.01 * len(true_labels)
