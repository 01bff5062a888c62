import hashlib
import os
import random
import struct

import numpy as np
import pytest
import tiktoken

from taxaspark.llm import queries
from taxaspark.llm.byte_pairs import (
    MinimalPerfectHash,
    Vocabulary,
    decode,
    encode,
    merge_bytes,
)
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, table

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def reference_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(0).integers(2**64, size=30_000, dtype=np.uint64)
    perfect_hash = MinimalPerfectHash(keys[:20_000])
    assert sorted(perfect_hash.numbers(keys[:20_000])) == list(range(20_000))
    assert set(perfect_hash.numbers(keys[20_000:])) <= set(range(20_000))


def test_merge_bytes_prefers_lowest_rank_then_leftmost_pair():
    ranks = SINGLE_BYTES | {b"bc": 256, b"aa": 257, b"ab": 258, b"abc": 259}
    assert merge_bytes(b"aaa", ranks) == [257, 97]
    assert merge_bytes(b"abcab", ranks) == [259, 258]


def test_encode_uses_exact_vocabulary_match_unreachable_by_merges(spark):
    vocabulary = Vocabulary.from_ranks(SINGLE_BYTES | {b"xyz": 300})
    assert collect_rows(
        encode(documents(spark, ["xyz xyz"]), vocabulary), "token_ids"
    ) == [([300, 32, 120, 121, 122],)]
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary.from_ranks({b"a": 0})


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, file):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rng = random.Random(0)
    alphabet = [
        *"ab '\n\t\r\x00\x1c\x85\xa0\u2003\u200d\u0301.0٣²Ⅷéß漢😀",
        "'s",
        "'LL",
        "  ",
        " the",
    ]
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 20_000,
        " " * 3000 + "x",
        generate_text(0, 400_000),
        "same",
        "same",
    ]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    round_trip_df = decode(
        encode(with_clashing_columns(documents(spark, texts)), vocabulary), vocabulary
    )
    actual = sorted(collect_rows(round_trip_df, "doc_id", "token_ids", "decoded"))
    encoder = reference_encoder(vocabulary)
    assert actual == [
        (n, encoder(text or ""), (text or "").encode()) for n, text in enumerate(texts)
    ]
    assert_clashing_columns_kept(round_trip_df.filter("doc_id < 3"))
    assert collect_rows(encode(documents(spark, []), vocabulary)) == []


def test_decode_returns_null_for_unknown_token_ids(spark):
    rows = [([104, 105], b"hi"), ([], b""), ([195], b"\xc3")]
    rows += [(ids, None) for ids in (None, [104, None], [-1], [256])]
    decoded_df = decode(
        table(spark, "token_ids array<int>, decoded binary", rows),
        Vocabulary.from_ranks(SINGLE_BYTES),
    )
    assert_same_rows(decoded_df, rows)


def test_token_round_trips_query_matches_tiktoken(spark, data_dir):
    encoder = reference_encoder(Vocabulary.load())
    expected = []
    for doc in read_parquet_rows(data_dir, "documents"):
        ids = encoder(doc["text"] or "")
        contents = struct.pack(f"<{len(ids)}I", *ids), (doc["text"] or "").encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert_same_rows(queries.token_round_trips(spark, data_dir), expected)
