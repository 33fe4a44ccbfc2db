"""Read tokenizer files and tokenize text with a per-word cache."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meteospark.llm.arrays import pack_binary, unpack_binary
from meteospark.llm.words import hash_rows

TOKEN_ID = np.dtype("<u4")

# Vocabularies are sent to every executor, so their size is limited.
MAX_VOCABULARY_BYTES = 64 << 20

# Matches a space followed by ASCII or Latin-1 letters, as UTF-8 bytes.
_PLAIN_WORD = r"^ (?:[A-Za-z]|\xC3[^\x97\xB7])+$"
_WORD_BATCH_SIZE = 512

# Byte classes for word boundary detection. All non-ASCII whitespace starts with C2, E1, E2 or E3, so any other
# UTF-8 lead byte starts a non-whitespace character.
_BOUNDARY_PUNCTUATION = '.,;:!?#$%&*)"'
_UNTOLD, _SPACE, _LINE_FEED, _LEADS_TWO, _LEADS_MORE, _VISIBLE, _LETTER, _STOP = range(
    8
)
_BYTES_BY_ROLE = {
    _UNTOLD: range(256),
    _SPACE: b" ",
    _LINE_FEED: b"\n",
    _LEADS_TWO: range(0xC3, 0xE0),
    _LEADS_MORE: [0xE0, *range(0xE4, 0xF5)],
    _VISIBLE: range(0x21, 0x7F),
    _LETTER: ascii_letters.encode(),
    _STOP: _BOUNDARY_PUNCTUATION.encode(),
}
_BYTE_TO_ROLE = bytes(
    max(role for role, members in _BYTES_BY_ROLE.items() if code in members)
    for code in range(256)
)

# Pre-tokenizer patterns under which no token spans a word and the whitespace or punctuation after it.
_WORDWISE_PATTERNS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file. Its content is sent with the tasks, so executors do not need access to the file."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is over {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word, with leading spaces, is known to give the same ids as the full text."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (
            steps[0].get("use_regex", False)
            or steps[0].get("pattern", {}).get("Regex") in _WORDWISE_PATTERNS
        )
        and all(
            step["type"] == "ByteLevel" and not step.get("use_regex", True)
            for step in steps[1:]
        )
        and not any(step.get("add_prefix_space") for step in steps)
        and not any(
            token["rstrip"] or token["single_word"] for token in config["added_tokens"]
        )
        and not any(
            text.isalpha() or set(text) & set(" \n" + _BOUNDARY_PUNCTUATION)
            for text in added_tokens
        )
    )


class CachedWordEncoder:
    """Encode text columns as token ids, tokenizing only the words that are not cached.

    ``encode_text`` accepts arbitrary text. ``encode_plain`` accepts a sorted batch of plain words: a space followed
    by Latin letters, which no pre-tokenizer splits further. If it is None, texts are not split into words.

    Cached words and their ids are stored in two arrays, limited to about ``max_bytes`` in total. Each word hashes to
    one of ``2 ** slot_bits`` slots, which holds the row index of the last word inserted there. Lookups always compare
    the bytes, so hash collisions affect performance but never the ids.
    """

    def __init__(
        self,
        encode_text: Callable[[str], list[int]],
        encode_plain: Callable[[list[str]], pa.ListArray] | None,
        max_bytes: int = 40 << 20,
        slot_bits: int = 22,
    ) -> None:
        self._encode_text = encode_text
        self._encode_plain = encode_plain
        self._max_bytes = max_bytes
        self._slot_bits = slot_bits
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        data, offsets = unpack_binary(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._encode_plain
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary(data, boundaries).dictionary_encode()
        ids, word_offsets = unpack_binary(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_ID
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _forget(self) -> None:
        self._slots = np.zeros(2**self._slot_bits, np.int32)
        self._words = self._ids = pa.array([b""], pa.binary())

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for distinct words, encoding any cache misses."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        slots = (
            hash_rows(*unpack_binary(words)) >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        cache_rows = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_rows), words))
        if len(misses):
            self._slots[slots[misses]] = cache_rows[misses] = self._learn(
                words.take(misses)
            )
        return self._ids.take(cache_rows)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode words, append them to the cache and return their row indices."""
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD)) & (
            self._encode_plain is not None
        )
        sorted_idx = pc.sort_indices(words).to_numpy()
        plain_idx = sorted_idx[is_plain[sorted_idx]]
        other_idx = sorted_idx[~is_plain[sorted_idx]]
        plain_words = _to_pylist(words.take(plain_idx).cast(pa.string()))
        id_batches = [
            self._encode_plain(plain_words[start : start + _WORD_BATCH_SIZE])
            for start in range(0, len(plain_idx), _WORD_BATCH_SIZE)
        ]
        id_batches.append(
            to_token_id_array(
                self._encode_text(word.decode(errors="replace"))
                for word in _to_pylist(words.take(other_idx))
            )
        )

        order = np.concatenate([plain_idx, other_idx])
        cache_rows = np.empty(len(words), np.int32)
        cache_rows[order] = len(self._words) + np.arange(len(words))
        packed_ids = (
            pack_binary(
                batch.values.to_numpy().astype(TOKEN_ID), batch.offsets.to_numpy()
            )
            for batch in id_batches
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, words.take(order)]),
            pa.concat_arrays([self._ids, *packed_ids]),
        )
        return cache_rows


def to_token_id_array(ids: Iterable[list[int]]) -> pa.ListArray:
    """Convert lists of token ids to an Arrow list array."""
    return pa.array(list(ids), pa.list_(pa.uint32()))


def _to_pylist(column: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy, which is much faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a word or its trailing whitespace is guaranteed to end."""
    roles = np.frombuffer(
        (bytes(3) + data.tobytes() + bytes(1)).translate(_BYTE_TO_ROLE), np.uint8
    )
    current, prev1, prev2, prev3 = (
        roles[3 - lag : len(roles) - lag] for lag in range(4)
    )
    after_word = (prev1 >= _VISIBLE) | (prev2 == _LEADS_TWO) | (prev3 == _LEADS_MORE)
    is_boundary = after_word & ((current == _SPACE) | (current == _LINE_FEED)) | (
        prev1 == _LETTER
    ) & (current == _STOP)
    is_boundary[1:] |= (
        is_boundary[:-1] & (current[:-1] == _LINE_FEED) & (current[1:] == _LETTER)
    )
    return is_boundary
