"""NumPy kernels that operate on the byte buffers of Arrow text columns."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the input text and should fit in the CPU cache.
CHUNK_BYTES = 2**19

# The SplitMix64 increment: an odd constant with well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_ROW_BYTES = 64
_SPANS_PER_PASS = 2**16
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a buffer. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each item's group index and position within that group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def iter_chunks(column: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_size`` bytes (items for list columns). An empty column yields one empty chunk."""
    lengths = (
        column.value_lengths()
        if isinstance(column, pa.ListArray)
        else pc.binary_length(column)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    offsets = (
        find_run_offsets(np.cumsum(sizes) // chunk_size) if len(column) else (0, 0)
    )
    return (column[start:stop] for start, stop in pairwise(offsets))


def map_chunks(
    function: Callable[[pa.Array], pa.Array],
    column: pa.Array,
    chunk_size: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply a function to each chunk from ``iter_chunks`` to limit peak memory, and concatenate the results."""
    return pa.concat_arrays(list(map(function, iter_chunks(column, chunk_size))))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split(is_separator: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal spans of non-separator bytes within each text."""
    is_boundary = np.ones(len(is_separator) + 1, bool)
    is_boundary[1:-1] = is_separator[1:] != is_separator[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_content = ~is_separator[boundaries[:-1]]
    starts = boundaries[:-1][is_content]
    return Spans(
        starts, np.diff(boundaries)[is_content], np.searchsorted(starts, offsets)
    )


def split_words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Split each text into word spans on ASCII whitespace."""
    return split((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)), offsets)


def sliding_window_integers(data: np.ndarray, width: int) -> np.ndarray:
    """Read ``width`` bytes as an integer at every offset from 0 through ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data) + 1, f"<u{width}", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span by summing the position-salted hashes of its 8-byte blocks."""
    uint64_windows = sliding_window_integers(data, 8)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPANS_PER_PASS):
        batch = slice(batch_start, batch_start + _SPANS_PER_PASS)
        n_blocks = lengths[batch] // 8 + 1
        span, position = expand_counts(n_blocks)
        remaining = lengths[batch][span] - 8 * position
        blocks = (
            uint64_windows[starts[batch][span] + 8 * position]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[batch] = np.add.reduceat(
            mix(blocks + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(n_blocks)[:-1],
        )
    return hashes


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and each text's offsets into them.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    n_words = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    n_windows = max(len(padded) - width, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        combined = combined * GOLDEN_RATIO_64 + padded[shift : shift + n_windows]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    row, position = expand_counts(n_shingles)
    return mix(combined[offsets[row] + width * row + position]), counts_to_offsets(
        n_shingles
    )
