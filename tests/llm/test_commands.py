"""All texts and URLs in these tests are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException

from taxaspark.llm.commands import main
from tests.llm.support import documents, make_near_duplicate, generate_text
from tests.support import assert_same_rows, collect_rows, table


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Write keyword DataFrames to Parquet, run a command and return its output. ``@name`` means ``tmp_path/name``."""
    monkeypatch.setattr("taxaspark.cli.build_session", lambda *_: spark)

    def run_command(command: str, **tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / name))
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        main([*args, "--output", str(tmp_path / args[0])])
        result_df = spark.read.parquet(str(tmp_path / args[0]))
        assert json.loads(capsys.readouterr().out) == {"rows": result_df.count()}
        return result_df

    return run_command


def test_judge_applies_saved_host_reputation_to_new_pages(spark, run):
    sites = {"spam": True, "fine": False, "good": False}
    outcomes = [
        (f"http://h{n % 4}.{site}.test/", is_bad)
        for site, is_bad in sites.items()
        for n in range(80)
    ]
    run(
        "rate-hosts --outcomes @outcomes",
        outcomes=table(spark, "url string, is_bad boolean", outcomes),
    )
    verdicts = {
        "new.spam.test/": "block",
        "new.spam.test/about": "allow",
        "fine.test/": "allow",
        "good.test": "block",
    }
    expected = [(f"http://{url}", verdict) for url, verdict in verdicts.items()]
    verdicts_df = run(
        "judge --pages @pages --reputation @rate-hosts --allow spam.test/about --block Good.test",
        pages=table(spark, "url string", [row[:1] for row in expected]),
    )
    assert_same_rows(verdicts_df.select("url", "verdict"), expected)


def test_commands_run_end_to_end_from_training_to_sharding(spark, run):
    clean_texts = [generate_text(n, 100 + n) for n in range(60)]
    docs_df = documents(
        spark,
        [
            *clean_texts,
            *(text.replace(" ", "### ") for text in clean_texts),
            make_near_duplicate(clean_texts[0], 0, 1),
        ],
    )
    labels_df = table(
        spark, "doc_id long, quality int", [(n, int(n < 60)) for n in range(120)]
    )
    run("train --docs @docs --labels @labels", docs=docs_df, labels=labels_df)
    assert run("keep-good --docs @docs --model @train").count() == 61
    assert sorted(collect_rows(run("drop-copies --docs @keep-good"), "doc_id")) == [
        (n,) for n in range(60)
    ]
    mixed_df = run("mix --docs @drop-copies --weights web=1 --epochs 3")
    run("tokenize --docs @mix")
    shards_df = run("shard --records @tokenize --weights 1,0,1")
    assert_same_rows(
        shards_df.filter("n_tokens > 0").select("doc_id", "copy"),
        collect_rows(mixed_df, "doc_id", "copy"),
    )
    assert set(collect_rows(shards_df, "shard")) == {(0,), (2,)}


def test_saved_index_is_searchable_and_not_overwritten(spark, run):
    vectors_df = table(
        spark,
        "vec_id long, embedding array<long>",
        [(1, [3, 0]), (2, [2, 2]), (3, [0, 4])],
    )
    run("index --vectors @vectors", vectors=vectors_df)
    assert_same_rows(
        run("search --index @index --queries @vectors --k 1"),
        [(1, 1, 2, 6), (2, 1, 3, 8), (3, 1, 2, 8)],
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("index --vectors @vectors")


def test_computes_ablations_from_saved_ledger(spark, run):
    run(
        "ledger --docs @docs",
        docs=documents(spark, [generate_text(0, 100), "too short"]),
    )
    ablation_df = run("ablate --ledger @ledger").filter(
        "policy = 'v2' AND rule = 'too_few_words'"
    )
    assert collect_rows(ablation_df, "n_kept", "n_kept_if_toggled") == [(1, 2)]
