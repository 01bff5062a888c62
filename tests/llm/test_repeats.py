import hashlib
import random
from collections import defaultdict
from os.path import commonprefix
from string import ascii_letters

import pyarrow as pa
import pytest

from taxaspark.llm import queries, repeats
from taxaspark.llm.anchors import AnchorConfig
from taxaspark.llm.repeats import mark_repeats, remove_repeats, find_repeat_groups
from taxaspark.llm.suffix_intervals import find_maximal_repeats, max_repeat_extents
from taxaspark.llm.word_windows import find_short_repeats
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    make_near_duplicate,
    brute_force_passage_bytes,
    generate_text,
    brute_force_repeats,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def assert_repeat_spans_match(marked_df, texts, min_length):
    rows = sorted(
        collect_rows(marked_df, "doc_id", "spans", "kept"), key=lambda row: row[0]
    )
    actual = [
        ([tuple(span.values()) for span in spans], kept_bytes)
        for _, spans, kept_bytes in rows
    ]
    assert actual == brute_force_repeats(texts, min_length)


def test_maximal_repeats_and_occurrences_match_brute_force():
    rng = random.Random(0)
    for _ in range(100):
        entries = sorted(
            (
                b"#" + bytes(rng.choices(b"ab", k=rng.randrange(6))),
                bytes(rng.choices(b"ab", k=rng.randrange(6))),
            )
            for _ in range(12)
        )
        occurrences = defaultdict(set)
        for index, (suffix, extension) in enumerate(entries):
            for right in range(1, len(suffix) + 1):
                for left in range(len(extension) + 1):
                    occurrences[extension[:left], suffix[:right]].add(index)
        expected = {
            (len(before), len(after), tuple(sorted(members)))
            for (before, after), members in occurrences.items()
            if len(members) > 1
            and len(before + after) >= 4
            and all(
                members != occurrences.get((before + letter, after))
                for letter in (b"a", b"b")
            )
            and all(
                members != occurrences.get((before, after + letter))
                for letter in (b"a", b"b")
            )
        }
        actual = [
            (left, right, tuple(sorted(group)))
            for left, right, group in find_maximal_repeats([0] * 12, *zip(*entries), 4)
        ]
        assert sorted(actual) == sorted(expected)


def test_extents_match_widest_maximal_repeats_per_segment():
    rng = random.Random(1)
    for _ in range(200):
        contexts = [bytes(rng.choices(b"ab", k=rng.randrange(6))) for _ in range(24)]
        entries = [
            [0] * 12,
            *zip(*sorted((b"#" + a, b) for a, b in zip(contexts[::2], contexts[1::2]))),
        ]
        maximal_repeats = list(find_maximal_repeats(*entries, 4))
        expected = [
            [
                max((r[side] for r in maximal_repeats if n in r.members), default=0)
                for n in range(12)
            ]
            for side in (0, 1)
        ]
        assert list(max_repeat_extents(*entries, 4)) == expected


def test_oversized_bucket_yields_at_most_one_span_per_segment(spark):
    texts = [make_near_duplicate(generate_text(1, 200), n, 2) for n in range(40)]
    n_segments = len(AnchorConfig(400).segments(pa.array(texts, pa.binary())).flatten())
    assert (
        0
        < repeats._find_matches(
            documents(spark, texts), repeats._merge_occurrences, 400, 10
        ).count()
        <= n_segments
    )


def test_segments_cover_each_window_once_with_bounded_count_on_periodic_text():
    texts = [
        generate_text(0, 20_000).encode(),
        b"short",
        b"a" * 100_000,
        b"",
        b"word " * 20_000,
        b"a" * 400,
        b"a" * 401,
    ]
    for text, segments in zip(
        texts, AnchorConfig(400).segments(pa.array(texts)).to_pylist()
    ):
        window_ranges = [
            (s["start"] + i * s["period"], s["length"] - 399)
            for s in segments
            for i in range(s["times"])
        ]
        assert [
            start + n for start, count in window_ranges for n in range(count)
        ] == list(range(len(text) - 399))
        assert len(segments) <= len(text) / 100


def test_short_repeats_are_exact_with_bounded_span_count_on_periodic_text(spark):
    texts = [
        f"{n} {'ho ' * 500}x{n} {'ho hum ' * 300}{n}{'ho ' * 60}" for n in range(5)
    ]
    texts += ["la " * 52, "do " * 51, "a b c " * 18]
    spans = collect_rows(
        find_short_repeats(documents(spark, texts), 51, 240), "owner", "start", "length"
    )
    covered_offsets = defaultdict(set)
    for text_hash, start, length in spans:
        covered_offsets[text_hash].update(range(start, start + length))
    byte_counts = [
        len(covered_offsets[hashlib.sha256(text.encode()).digest()[:16]])
        for text in texts
    ]
    assert byte_counts == brute_force_passage_bytes(texts, 240, 51)
    assert len(spans) <= 10 * len(texts)


@pytest.mark.parametrize(("min_length", "max_bucket"), [(12, 4096), (30, 3)])
def test_repeat_spans_match_brute_force_on_small_alphabet(
    spark, min_length, max_bucket
):
    rng = random.Random(min_length)
    texts = [
        "".join(rng.choices(["a", "ab", "é", "b" * 7, "abc" * 9], k=rng.randrange(40)))
        for _ in range(200)
    ]
    assert_repeat_spans_match(
        mark_repeats(documents(spark, texts), min_length, max_bucket), texts, min_length
    )


def test_repeat_spans_are_exact_when_frequent_passage_is_split_across_buckets(spark):
    passage = generate_text(0, 75)
    original = generate_text(1, 200)
    texts = [
        f"{generate_text(10 + n, 70)} {passage} {generate_text(500 + n, 70)}"
        for n in range(80)
    ]
    texts += [make_near_duplicate(original, n, 3) for n in range(60)] + [original] * 40
    assert_repeat_spans_match(
        mark_repeats(documents(spark, texts), max_bucket=10), texts, 400
    )


def test_mark_repeats_handles_edge_cases_and_min_length_boundary(spark):
    ascii_text = generate_text(0, 500).encode("ascii", "ignore").decode()
    at_min = ascii_text[:400]
    below_min = ascii_text[1000:1399]
    long_text = generate_text(1, 40_000)
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        f"1{at_min}2",
        f"3{at_min}4",
        f"1{below_min}2",
        f"3{below_min}4",
        "x" * 400,
        "y" * 401,
    ]
    texts += [at_min[:200], at_min[200:], long_text + long_text[5000:6000]]
    marked_df = mark_repeats(with_clashing_columns(documents(spark, texts)))
    assert_repeat_spans_match(marked_df, texts, 400)
    assert_clashing_columns_kept(marked_df)
    assert collect_rows(mark_repeats(documents(spark, []))) == []


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = generate_text(0, 100)
    duplicated_text = generate_text(1, 100)
    docs_df = documents(
        spark, [f"aé{passage}éb", f"cũ{passage}èd", None, "", "clean", duplicated_text]
    )
    result_df = remove_repeats(
        with_clashing_columns(docs_df.union(docs_df.filter("doc_id = 5")))
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(0, "ab"), (1, "cd"), (2, None), (3, ""), (4, "clean")],
    )
    assert_clashing_columns_kept(result_df)


@pytest.mark.parametrize("max_bucket", [4096, 2])
def test_groups_cover_full_repeat_and_list_every_occurrence(spark, max_bucket):
    first, second = (
        generate_text(seed, 300).encode("ascii", "ignore").decode() for seed in range(2)
    )
    texts = [f"1{first}2", f"33{first}4{first}", second, second, f"555{second}6"]
    groups = defaultdict(list)
    for group_id, *occurrence in collect_rows(
        find_repeat_groups(documents(spark, texts), max_bucket=max_bucket)
    ):
        groups[group_id].append(tuple(occurrence))
    assert sorted(map(sorted, groups.values())) == [
        [
            (3, 0, 1, len(first)),
            (3, 1, 2, len(first)),
            (3, 1, 3 + len(first), len(first)),
        ],
        [(3, 2, 0, len(second)), (3, 3, 0, len(second)), (3, 4, 3, len(second))],
    ]


@pytest.mark.parametrize("max_bucket", [4096, 3])
def test_groups_are_maximal_for_nested_overlapping_and_periodic_repeats(
    spark, max_bucket
):
    head, middle, tail = (generate_text(seed, 30) for seed in range(3))
    full_text = head + middle + tail
    texts = [
        f"1{full_text}2",
        f"3{full_text}4",
        f"5{middle}6",
        middle + tail,
        None,
        "",
        "abc" * 40,
        "x" + "abc" * 25,
    ]
    texts += [make_near_duplicate(generate_text(3, 80), n, 2) for n in range(5)]
    contents = [(text or "").encode() for text in texts]
    windows = defaultdict(list)
    for doc_id, content in enumerate(contents):
        for start in range(len(content) - 29):
            windows[content[start : start + 30]].append((doc_id, start))

    def extend_to_maximal_repeat(passage: bytes) -> frozenset:
        positions = [
            (n, start)
            for n, start in windows[passage[:30]]
            if contents[n].startswith(passage, start)
        ]
        left = len(commonprefix([contents[n][:start][::-1] for n, start in positions]))
        right = len(commonprefix([contents[n][start:] for n, start in positions]))
        return frozenset((n, start - left, left + right) for n, start in positions)

    groups = defaultdict(list)
    groups_df = find_repeat_groups(
        with_clashing_columns(documents(spark, texts)), 30, max_bucket
    )
    for group_id, doc_id, start, length in collect_rows(
        groups_df, "group_id", "doc_id", "start", "length"
    ):
        groups[group_id, contents[doc_id][start : start + length]].append(
            (doc_id, start, length)
        )
    for (_, passage), occurrences in groups.items():
        assert len(occurrences) > 1 and sorted(occurrences) == sorted(
            extend_to_maximal_repeat(passage)
        )
    distinct_groups = set(map(frozenset, groups.values()))
    assert len(distinct_groups) == len(groups)
    assert distinct_groups >= {
        extend_to_maximal_repeat(window)
        for window, positions in windows.items()
        if len(positions) > 1
    }


def test_empty_corpus_has_no_groups(spark):
    assert collect_rows(find_repeat_groups(documents(spark, []))) == []


def test_query_matches_brute_force(spark, data_root):
    docs = read_parquet_rows(str(data_root / "sf0.001"), "documents")
    texts = [doc["text"] for doc in docs]
    passage_bytes = brute_force_passage_bytes(texts, 240, 51)
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_passage_bytes,
        )
        for doc, (spans, kept_bytes), n_passage_bytes in zip(
            docs, brute_force_repeats(texts, 400), passage_bytes
        )
        for size in [len(doc["text"].encode())]
    ]
    assert_same_rows(
        queries.repeated_passages(spark, str(data_root / "sf0.001")), expected
    )


def test_query_reports_repeats_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    tiny_passage = " ".join(ascii_letters[:51])
    fifty_words = " ".join(ascii_letters[::-1][:50])
    short_passage = " ".join(f"w{n:04}" for n in range(51))
    long_passage = " ".join(f"word{n:04}" for n in range(51))
    assert len(tiny_passage) < 240 < len(short_passage) < 400 < len(long_passage)
    cases = [
        (None, "", 0),
        ("", "", 0),
        (generate_text(0, 100), generate_text(0, 100), 0),
    ]
    for template in "(%s)", "[%s]":
        cases += [
            (template % passage, template % passage, len(passage))
            for passage in (tiny_passage, short_passage)
        ]
        cases += [
            (template % long_passage, template % "", len(long_passage)),
            (template % fifty_words, template % fifty_words, 0),
        ]
    duplicated_text = " ".join(f"t{n:03}" for n in range(51))
    cases.append((duplicated_text, duplicated_text, len(duplicated_text)))
    docs_df = documents(spark, [text for text, _, _ in cases])
    last_id = len(cases) - 1
    docs_df.union(docs_df.filter(docs_df["doc_id"] == last_id)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            int(size > len(kept_bytes)),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_passage_bytes,
        )
        for doc_id, (text, kept_text, n_passage_bytes) in [
            *enumerate(cases),
            (last_id, cases[last_id]),
        ]
        for size, kept_bytes in [(len((text or "").encode()), kept_text.encode())]
    ]
    assert_same_rows(queries.repeated_passages(spark, str(tmp_path)), expected)
