"""Byte-level byte-pair encoding (BPE) with a two-tier lookup.

A regex splits each text into pre-tokens. Most match a vocabulary entry exactly and are resolved by a vectorized minimal
perfect hash lookup. The rest are merged from single bytes, lowest rank first, using a heap over a linked list.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from taxaspark.llm import arrays
from taxaspark.llm.frames import encode_utf8

# The published pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokens are deduplicated per chunk of texts. Only a smaller sub-chunk is held as Python strings at a time.
_CHUNK_BYTES, _SPLIT_BYTES = 2**22, 2**17
# Length buckets (exclusive upper bounds) and batch size for vectorized merging of pre-tokens.
_LOCKSTEP_WIDTHS = (8, 16, 32, 64)
_LOCKSTEP_PIECES = 2**12
_NO_TOKEN, _NO_PAIR = -1, np.iinfo(np.int32).max
_POSITION_BITS = 32


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank, with the matching pre-tokenization regex."""

    tokens: pa.Array
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Self:
        token_by_rank = {rank: token for token, rank in ranks.items()}
        if len(token_by_rank) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "A byte-level vocabulary needs distinct ranks and a token for every single byte."
            )
        return cls(
            pa.array(
                map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
            ),
            pattern,
        )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one base64 token and rank per line. Defaults to ``DEFAULT_RANK_FILE`` in $TOKENIZER_DIR."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


class MinimalPerfectHash:
    """Maps ``n`` distinct 64-bit keys to indices 0 to ``n - 1`` (Limasset, Rizk, Chikhi and Peterlongo 2017).

    Each level hashes the remaining keys into a bit array and assigns those that do not collide. A key's index is the
    number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct.")
        self._levels = []
        n_assigned = 0
        while len(keys):
            size = 2 * len(keys)
            positions = self._positions(keys, len(self._levels), size)
            is_set = np.bincount(positions, minlength=size) == 1
            self._levels.append(
                np.where(is_set, n_assigned + np.cumsum(is_set) - 1, -1).astype(
                    np.int32
                )
            )
            n_assigned += int(is_set.sum())
            keys = keys[~is_set[positions]]

    @staticmethod
    def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return ((arrays.mix(keys + level) >> 32) * size >> 32).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. Unknown keys map to an arbitrary valid index, so callers must verify the match."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, table in enumerate(self._levels):
            indices[pending] = table[self._positions(keys[pending], level, len(table))]
            pending = pending[indices[pending] < 0]
        return np.maximum(indices, 0)


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token as token ids in O(n log n), merging adjacent pairs by lowest rank, leftmost first on ties."""
    size, get_rank = len(piece), ranks.get
    # Tokens are indexed by start offset. ``pair_rank`` is the rank of a token merged with the next; None once removed.
    next_idx = list(range(1, size + 2))
    prev_idx = list(range(-1, size))
    pair_rank = [get_rank(piece[start : start + 2]) for start in range(size - 1)] + [
        None
    ]
    heap = [
        rank << _POSITION_BITS | start
        for start, rank in enumerate(pair_rank)
        if rank is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, start = divmod(heapq.heappop(heap), 1 << _POSITION_BITS)
        if pair_rank[start] != rank:
            continue
        right = next_idx[start]
        end = next_idx[start] = next_idx[right]
        prev_idx[end] = start
        pair_rank[right] = None
        rank = pair_rank[start] = (
            get_rank(piece[start : next_idx[end]]) if end < size else None
        )
        if rank is not None:
            heapq.heappush(heap, rank << _POSITION_BITS | start)
        if start:
            prev_start = prev_idx[start]
            rank = pair_rank[prev_start] = get_rank(piece[prev_start:end])
            if rank is not None:
                heapq.heappush(heap, rank << _POSITION_BITS | prev_start)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_idx[start]]])
        start = next_idx[start]
    return ids


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    data, offsets = arrays.flat_bytes(pieces)
    return arrays.hash_spans(data, offsets[:-1], np.diff(offsets))


class _Encoder:
    """BPE encoder with precomputed lookup tables for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        ids = np.flatnonzero(
            vocabulary.tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        tokens = vocabulary.tokens.drop_null()
        self._pattern = regex.compile(vocabulary.pattern)
        self._ranks = ranks = dict(zip(tokens.to_pylist(), ids.tolist()))
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

        self._token_numbers = MinimalPerfectHash(_hash_pieces(tokens))
        hash_order = np.argsort(self._token_numbers.numbers(_hash_pieces(tokens)))
        self._tokens = tokens.take(hash_order)
        self._ids = ids[hash_order].astype(np.int32)

        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._pairs = pd.Index(pairs)
        self._joined = np.append(merged_ids, _NO_TOKEN)

    def _merge_in_lockstep(self, pieces: pa.Array, width: int) -> pa.ListArray:
        """Run a vectorized ``merge_bytes`` over a batch, applying one merge per pre-token in each iteration.

        Each pre-token has a padded row of linked-list cells and a heap with one leaf per cell, for the pair starting
        there. Each internal node holds the minimum of its children, so the next merge is at the root (node 1).
        """
        data, offsets = arrays.flat_bytes(pieces)
        changed = np.flatnonzero(np.arange(width) < np.diff(offsets)[:, None])
        ids = np.full(len(pieces) * width, _NO_TOKEN)
        ids[changed] = self._byte_ids[data]
        next_idx = np.roll(np.arange(len(ids)), -1)
        prev_idx = np.roll(np.arange(len(ids)), 1)
        heaps = np.full(2 * len(ids), _NO_PAIR, np.int32)
        roots = 2 * width * np.arange(len(pieces)) + 1
        while len(roots):
            rank = self._joined[
                self._pairs.get_indexer(ids[changed] << 32 | ids[next_idx[changed]])
            ]
            cell = changed & (width - 1)
            heap_offset = 2 * (changed - cell)
            node = width + cell
            heaps[heap_offset + node] = np.where(
                rank == _NO_TOKEN, _NO_PAIR, rank * width + cell
            )
            for _ in range(width.bit_length() - 1):
                child, node = heap_offset + node, node >> 1
                heaps[heap_offset + node] = np.minimum(heaps[child], heaps[child ^ 1])

            roots = roots[heaps[roots] < _NO_PAIR]
            start = roots // 2 + (heaps[roots] & (width - 1))
            right = next_idx[start]
            ids[start], ids[right] = heaps[roots] // width, _NO_TOKEN
            next_idx[start] = next_idx[right]
            prev_idx[next_idx[start]] = start
            changed = np.concatenate([prev_idx[start], start, right])
        is_token = ids != _NO_TOKEN
        n_tokens = is_token.reshape(-1, width).sum(axis=1)
        return pa.ListArray.from_arrays(
            arrays.counts_to_offsets(n_tokens), ids[is_token].astype(np.int32)
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        indices = self._token_numbers.numbers(_hash_pieces(pieces))
        in_vocabulary = pc.equal(self._tokens.take(indices), pieces).to_numpy(
            zero_copy_only=False
        )
        hits, misses = np.flatnonzero(in_vocabulary), np.flatnonzero(~in_vocabulary)
        positions = [hits]
        id_lists = [
            pa.ListArray.from_arrays(np.arange(len(hits) + 1), self._ids[indices[hits]])
        ]
        lengths = pc.binary_length(pieces).to_numpy()
        for width in _LOCKSTEP_WIDTHS:
            bucket, misses = (
                misses[lengths[misses] < width],
                misses[lengths[misses] >= width],
            )
            for batch_start in range(0, len(bucket), _LOCKSTEP_PIECES):
                positions.append(bucket[batch_start : batch_start + _LOCKSTEP_PIECES])
                id_lists.append(
                    self._merge_in_lockstep(pieces.take(positions[-1]), width)
                )
        positions.append(misses)
        fallback_ids = [
            merge_bytes(piece.as_py(), self._ranks) for piece in pieces.take(misses)
        ]
        id_lists.append(pa.array(fallback_ids, id_lists[0].type))
        return pa.concat_arrays(id_lists).take(np.argsort(np.concatenate(positions)))

    def _split(self, texts: pa.Array) -> pa.ListArray:
        decoded = (text.decode("utf-8", "replace") for text in texts.to_pylist())
        return pa.array(
            [self._pattern.findall(text, concurrent=False) for text in decoded],
            pa.list_(pa.string()),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = arrays.map_chunks(self._split, texts, _SPLIT_BYTES)
        distinct = pieces.values.dictionary_encode()
        ids = self._ids_of(distinct.dictionary.cast(pa.binary())).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, with no special tokens. Null gives an empty array; invalid UTF-8 becomes U+FFFD."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        for texts in batches:
            yield from map(encoder.encode, arrays.iter_chunks(texts, _CHUNK_BYTES))

    return arrow_udf(encode_batches, "array<int>")(encode_utf8(text))


def decode_token_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Returns null if the array is null or contains a null or out-of-vocabulary id."""
    tokens = vocabulary.tokens

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
            flat_ids,
            None,
        )
        offsets = arrays.counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, tokens.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return arrays.map_chunks(decode_chunk, id_lists)

    return arrow_udf(decode_batch, "binary")(ids)


def pack_token_ids(ids: Column | str) -> Column:
    """Pack token ids as little-endian unsigned 32-bit integers, the layout that training data loaders memory-map."""

    def pack_batch(id_lists: pa.Array) -> pa.Array:
        packed = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = 4 * arrays.counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
            pa.binary()
        )

    return arrow_udf(pack_batch, "binary")(ids)


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` and add or replace the ``token_ids`` and ``n_tokens`` columns."""
    encoded_df = docs_df.withColumn("token_ids", token_ids("text", vocabulary))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes and add or replace the ``decoded`` column."""
    return encoded_df.withColumn("decoded", decode_token_ids("token_ids", vocabulary))
