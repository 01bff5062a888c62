"""Vectorized extraction of language-agnostic, document-level text features."""

import string

import numpy as np
import pyarrow as pa

from taxaspark.llm import arrays

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "pause": b".,;:",
    "emphasis": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES.values())
                if byte in members
            ),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_TEXT_INDEX_BITS = 20

FEATURES = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "echo_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
)


def _group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(arrays.counts_to_offsets(values)[offsets])


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that duplicate an earlier one and the top item's relative frequency."""
    n_items = np.diff(offsets)
    text_ids = np.repeat(np.arange(len(n_items), dtype=np.uint64), n_items)
    run_offsets = arrays.find_run_offsets(
        np.sort(text_ids << (64 - _TEXT_INDEX_BITS) | hashes >> _TEXT_INDEX_BITS)
    )
    max_counts = np.zeros(len(n_items), np.int64)
    np.maximum.at(max_counts, text_ids[run_offsets[:-1]], np.diff(run_offsets))
    total = np.maximum(n_items, 1)
    return (
        n_items - np.diff(np.searchsorted(run_offsets, offsets))
    ) / total, max_counts / total


def _chunk_features(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flat_bytes(texts)
    n_bytes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_ids = (
        np.repeat(np.arange(len(texts), dtype=np.int32) * n_classes, n_bytes)
        + _CLASS_OF_BYTE[data]
    )
    class_counts = np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    words = arrays.split_words(data, offsets)
    lines = arrays.split(data == 0x0A, offsets)
    hashes = arrays.hash_spans(data, words.starts, words.lengths)
    n_words = np.diff(words.bounds)
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[words.bounds] = False

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _group_sums(values, words.bounds) / np.maximum(n_words, 1)

    return np.column_stack(
        [
            class_counts[:, :-1] / np.maximum(n_bytes, 1)[:, None],
            n_words,
            average_over_words(words.lengths),
            average_over_words(words.lengths <= 3),
            average_over_words(words.lengths >= 15),
            average_over_words(repeats_previous),
            *_repetition_ratios(hashes, words.bounds),
            _repetition_ratios(*arrays.hash_shingles(hashes, words.bounds, 3))[0],
            n_words / np.maximum(np.diff(lines.bounds), 1),
            _repetition_ratios(
                arrays.hash_spans(data, lines.starts, lines.lengths), lines.bounds
            )[0],
        ]
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Null and empty texts get all zeros."""
    return np.concatenate(list(map(_chunk_features, arrays.iter_chunks(texts))))
