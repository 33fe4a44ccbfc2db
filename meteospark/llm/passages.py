"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from meteospark.llm.arrays import lengths_to_offsets, concat_ranges, unpack_binary
from meteospark.llm.words import find_words, mix64

PASSAGE_BYTES = 512

# Explicit character classes. Two implicit classes follow: all other ASCII characters, and non-ASCII bytes.
_CHAR_CLASSES = (
    "\n\r",
    " \t",
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ".",
    ",;:",
    "!?",
    "'\"()-",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (idx for idx, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars),
        len(_CHAR_CLASSES) + (code > 127),
    )
    for code in range(256)
)

_WORD_LENGTH_BUCKETS = 12
_WORD_HASH_BITS = 7

NUM_FEATURES = _NUM_CHAR_CLASSES**2 + _WORD_LENGTH_BUCKETS + 2**_WORD_HASH_BITS + 4


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of features in [0, 1] per passage, and the offset of each text's first row.

    Each text is split into equal-sized passages that cover all of it; an empty text yields one empty passage. The
    features are the frequencies of character class bigrams, word lengths and hashed words, three repetition rates and
    the passage size. They depend only on the text itself.
    """
    data, text_offsets = unpack_binary(texts)
    sizes = np.diff(text_offsets)
    passage_counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    text_idx = np.repeat(np.arange(len(sizes)), passage_counts)
    passage_offsets = np.append(
        text_offsets[text_idx]
        + concat_ranges(0, passage_counts)
        * sizes[text_idx]
        // passage_counts[text_idx],
        len(data),
    )

    def compute_frequencies(
        passage_idx: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = (
            np.bincount(
                passage_idx * num_bins + bins, minlength=len(text_idx) * num_bins
            )
            .reshape(-1, num_bins)
            .astype(np.float32)
        )
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    prev_classes = np.concatenate([np.zeros(1, np.uint8), char_classes])
    prev_classes[text_offsets] = 0
    byte_to_passage = np.repeat(np.arange(len(text_idx)), np.diff(passage_offsets))

    words = find_words(data, text_offsets)
    word_to_passage = words.owners(passage_offsets)
    hashes = words.hashes
    word_to_text = text_idx[word_to_passage]
    lag1_hashes, lag2_hashes = (
        _lag_hashes(hashes, word_to_text, lag) for lag in (1, 2)
    )
    repeat_masks = (
        hashes == lag1_hashes,
        _flag_duplicates(hashes, word_to_passage),
        _flag_duplicates(
            mix64(mix64(lag2_hashes) + lag1_hashes) + hashes, word_to_text
        ),
    )
    columns = [
        np.sqrt(
            compute_frequencies(
                byte_to_passage,
                prev_classes[:-1] * _NUM_CHAR_CLASSES + char_classes,
                _NUM_CHAR_CLASSES**2,
            )
        ),
        np.sqrt(
            compute_frequencies(
                word_to_passage,
                np.minimum(words.lengths, _WORD_LENGTH_BUCKETS) - 1,
                _WORD_LENGTH_BUCKETS,
            )
        ),
        np.sqrt(
            compute_frequencies(
                word_to_passage,
                (hashes >> np.uint64(64 - _WORD_HASH_BITS)).view(np.int64),
                2**_WORD_HASH_BITS,
            )
        ),
        *(
            compute_frequencies(word_to_passage, is_repeat, 2)[:, 1:]
            for is_repeat in repeat_masks
        ),
        np.log1p(np.diff(passage_offsets))[:, None] / np.log1p(PASSAGE_BYTES),
    ]
    return np.hstack(columns, dtype=np.float32), lengths_to_offsets(passage_counts)


def _lag_hashes(hashes: np.ndarray, group_ids: np.ndarray, lag: int) -> np.ndarray:
    """Return the hash of the word ``lag`` positions before each word, or 0 if there is none in the same text."""
    lagged = np.zeros_like(hashes)
    lagged[lag:] = hashes[:-lag] * (group_ids[:-lag] == group_ids[lag:])
    return lagged


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Flag hashes already seen in the same group. Relies on Arrow assigning dictionary indices in first-seen order."""
    indices = (
        pa.array(hashes + group_ids.view(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(indices), prepend=-1) == 0
