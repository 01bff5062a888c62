"""Minimizer-based text segmentation that gives duplicate passages the same shuffle key.

A *window* is any span of ``min_length`` bytes. Its *anchor* is its minimizer (Roberts et al. 2004): the fixed-length
substring with the lowest hash, taking the leftmost on ties. Identical windows have the same anchor at the same offset.
Consecutive windows usually share an anchor, and each such run of windows forms a *segment*.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from taxaspark.llm import arrays

SEGMENTS_SCHEMA = "array<struct<bucket: long, start: int, length: int, lead: int, times: int, period: int>>"

_WINDOWS_PER_PASS = 2**15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class AnchorConfig:
    """Segmentation parameters derived from the window length."""

    min_length: int

    def __post_init__(self):
        if self.min_length < 12:
            raise ValueError("Repeats must be at least 12 bytes long.")

    @property
    def anchor_bytes(self) -> int:
        """Largest power of two up to a third of a window: long enough to be rare, short enough for many offsets."""
        return 1 << (self.min_length // 3).bit_length() - 1

    @property
    def n_offsets(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.min_length - self.anchor_bytes + 1

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor position. Hashes and sliding minima are computed by repeated width doubling."""
        hashes = arrays.sliding_window_integers(data, 4)[:-4] * _HASH_MULTIPLIER
        width = 4
        while width < self.anchor_bytes:
            hashes = (
                (hashes[:-width] ^ (hashes[:-width] >> 15)) + hashes[width:]
            ) * _HASH_MULTIPLIER
            width *= 2
        minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        width = 1
        while width < self.n_offsets:
            step = min(width, self.n_offsets - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return minima & 2**31 - 1

    def _runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and anchor position of each segment. Segments never cross text boundaries."""
        anchor_changes = [np.array([[0], [-1]])]
        for batch_start in range(0, len(data) - self.min_length + 1, _WINDOWS_PER_PASS):
            anchors = self._anchors(
                data[
                    batch_start : batch_start + _WINDOWS_PER_PASS + self.min_length - 1
                ]
            )
            starts = arrays.find_run_offsets(anchors)[:-1]
            anchor_changes.append(batch_start + np.array([starts, anchors[starts]]))
        anchor_changes = np.hstack(anchor_changes)
        starts, anchors = anchor_changes[
            :, arrays.find_run_offsets(anchor_changes[1])[:-1]
        ]

        past_last_window = np.maximum(offsets[1:] - self.min_length + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([starts, offsets, past_last_window]))
        boundaries = boundaries[arrays.find_run_offsets(boundaries)[:-1]]
        is_within_text = (
            boundaries[:-1]
            < past_last_window[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
        )
        batch_start = boundaries[:-1][is_within_text]
        n_windows = np.diff(boundaries)[is_within_text]
        return (
            batch_start,
            n_windows + self.min_length - 1,
            anchors[np.searchsorted(starts, batch_start, "right") - 1],
        )

    def _chunk_segments(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = arrays.flat_bytes(texts)
        start, length, anchor = self._runs(data, offsets)
        bucket = arrays.hash_spans(
            data, anchor, np.full(len(anchor), self.anchor_bytes)
        ).view(np.int64)
        lead = anchor - start
        period = length - self.min_length + 1
        times = np.ones(len(start), np.int64)

        # Run-length encode consecutive duplicates, since periodic text can repeat a segment up to once per byte.
        is_repeat_candidate = (
            (np.diff(bucket) == 0)
            & (np.diff(length) == 0)
            & (np.diff(start) == period[:-1])
        )
        for first, last in np.flatnonzero(
            np.diff(is_repeat_candidate, prepend=False, append=False)
        ).reshape(-1, 2):
            run_bytes = data[start[first] : start[last] + length[last]]
            n_mismatches = arrays.counts_to_offsets(
                run_bytes[period[first] :] != run_bytes[: -period[first]]
            )
            shifts = start[first:last] - start[first]
            is_new = np.append(
                True, n_mismatches[shifts + length[first]] > n_mismatches[shifts]
            )
            times[first : last + 1] = 0
            times[first + np.flatnonzero(is_new)] = np.diff(
                np.flatnonzero(is_new), append=len(is_new)
            )

        row = np.searchsorted(offsets, start, "right") - 1
        int_fields = {
            "start": start - offsets[row],
            "length": length,
            "lead": lead,
            "times": times,
            "period": period,
        }
        fields = {"bucket": bucket} | {
            name: values.astype(np.int32) for name, values in int_fields.items()
        }
        segments = pa.record_batch(fields).filter(times > 0).to_struct_array()
        return pa.ListArray.from_arrays(
            np.searchsorted(start[times > 0], offsets), segments
        )

    def segments(self, texts: pa.Array) -> pa.Array:
        """Split each text into segments (``SEGMENTS_SCHEMA``) that cover each of its windows exactly once.

        ``bucket`` is the anchor's hash and ``lead`` is its byte offset within the segment. A segment occurs ``times``
        times in the text, every ``period`` bytes beginning at ``start``.
        """
        return arrays.map_chunks(self._chunk_segments, texts)
