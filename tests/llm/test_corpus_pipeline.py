import random
from collections import Counter
from string import ascii_letters

import corpus_pipeline
from taxaspark.llm.byte_pairs import Vocabulary, decode
from taxaspark.llm.frames import stored
from taxaspark.llm.repeats import remove_repeats
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    make_near_duplicate,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows, table


def write_tables(spark, data_dir, docs_df, labels) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    table(spark, "doc_id long, quality int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(n, 100 + n) for n in range(100)]
    passage = generate_text(1000, 90)
    # These texts are deliberately corrupted for the test.
    corrupted_texts = [
        generate_text(200 + n, 100 + n).replace(" ", "### ") for n in range(50)
    ]
    texts_with_passage = [
        f"{generate_text(300 + n, 150)} {n}{passage}{n} {generate_text(400 + n, 50)}"
        for n in range(3)
    ]
    texts = [
        *clean_texts,
        *corrupted_texts,
        clean_texts[0],
        make_near_duplicate(clean_texts[1], 0, 1),
        *texts_with_passage,
        None,
        "",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, ["web", "web", "web", None])
    )
    data_dir = write_tables(
        spark, tmp_path, docs_df, [(n, int(n < 100)) for n in range(150)]
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs_df = docs_df.columns, stored(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        stage_outputs.append(
            {
                doc_id: text
                for doc_id, text in collect_rows(docs_df, "doc_id", "text")
                if text
            }
        )
    filtered, deduplicated, without_repeats, mixed = stage_outputs
    assert filtered.keys() == {*range(100), *range(150, 155)}
    assert deduplicated.keys() == filtered.keys() - {150, 151}
    assert without_repeats == {
        doc_id: text.replace(passage, "") for doc_id, text in deduplicated.items()
    }
    assert mixed.items() < without_repeats.items() and len(mixed) < docs_df.count()
    assert docs_df.filter("length(text) != n_chars").isEmpty()

    decoded_df = decode(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), Vocabulary.load()
    )
    assert {
        doc_id: content.decode()
        for doc_id, content in collect_rows(decoded_df, "doc_id", "decoded")
        if content
    } == mixed
    assert_clashing_columns_kept(decoded_df)


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark, tmp_path):
    over_limit = " ".join(ascii_letters[:51])
    at_limit = " ".join(ascii_letters[::-1][:50])
    texts = [
        over_limit,
        f"({over_limit})",
        f"[{over_limit}]",
        f"<{at_limit}>",
        at_limit,
        None,
    ]
    result_df = corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, texts), str(tmp_path)
    )
    assert dict(collect_rows(result_df, "doc_id", "text")) == {
        1: "()",
        2: "[]",
        3: texts[3],
        4: at_limit,
        5: None,
    }


def test_repeat_removal_by_word_or_byte_threshold_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "b", "cd ", "e\n ", "fghijk ", "l"], k=rng.randrange(20))
        )
        for _ in range(60)
    ]
    spans_by_doc = [
        [(start, end) for end in range(len(text) + 1) for start in range(end)]
        for text in texts
    ]
    counts = Counter(
        text[start:end]
        for text, spans in zip(texts, spans_by_doc)
        for start, end in spans
    )
    repeated = {
        substring
        for substring, count in counts.items()
        if count > 1 and (len(substring) >= 18 or len(substring.split()) >= 5)
    }
    expected = {}
    for doc_id, (text, spans) in enumerate(zip(texts, spans_by_doc)):
        removed_offsets = {
            n
            for start, end in spans
            if text[start:end] in repeated
            for n in range(start, end)
        }
        remaining_text = "".join(
            character for n, character in enumerate(text) if n not in removed_offsets
        )
        if remaining_text.strip() or not removed_offsets:
            expected[doc_id] = remaining_text
    assert (
        dict(
            collect_rows(
                remove_repeats(documents(spark, texts), 18, min_words=5),
                "doc_id",
                "text",
            )
        )
        == expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []), [])
    )
    assert collect_rows(tokens_df, "doc_id", "token_ids") == []
