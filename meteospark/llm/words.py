"""Vectorized word splitting and hashing for batches of text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from meteospark.llm.arrays import lengths_to_offsets, concat_ranges

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps word separators to 0.
_CASE_FOLD_TABLE = bytes(
    bytes([code]).lower()[0] if code > 127 or chr(code).isalnum() else 0
    for code in range(256)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words(NamedTuple):
    """The byte offset, byte length and ASCII case-insensitive hash of each word, in text order."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the segment, delimited by ``offsets``, in which each word starts."""
        return np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(self.starts, offsets))
        )


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find runs of letters and digits in concatenated UTF-8 texts, as returned by ``unpack_binary``."""
    folded = data.tobytes().translate(_CASE_FOLD_TABLE) + bytes(8)
    in_word = np.frombuffer(folded, np.uint8, len(data) + 1) != 0
    prev_in_word = np.roll(in_word, 1)
    is_start = in_word & ~prev_in_word
    is_end = prev_in_word & ~in_word
    is_start[offsets], is_end[offsets] = in_word[offsets], prev_in_word[offsets]
    starts = np.flatnonzero(is_start)
    lengths = np.flatnonzero(is_end) - starts
    return Words(starts, lengths, _hash_spans(folded, starts, lengths))


def hash_rows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the bytes between each pair of consecutive offsets."""
    return _hash_spans(data.tobytes() + bytes(8), offsets[:-1], np.diff(offsets))


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks; most need only one. The buffer must end with 8 bytes of padding."""
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - chunk_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_chunks + chunk_offsets.astype(np.uint64) * _GOLDEN),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values so that every output bit depends on every input bit."""
    values = values * _FIRST_MIX
    values ^= values >> np.uint64(32)
    values *= _SECOND_MIX
    values ^= values >> np.uint64(32)
    return values
