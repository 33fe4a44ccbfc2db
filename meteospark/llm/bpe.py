"""Exact byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that the
pair's concatenated text encodes to exactly those two tokens. Each prefix of a word therefore has one valid last token.
An Aho-Corasick automaton lists the tokens ending at that position, and only one of them is compatible with the last
token of the preceding prefix. Backtracking from the end of the word yields the ids in time linear in its length.

Encoding and decoding are both row-wise maps and require no shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteospark.llm.arrays import lengths_to_offsets
from meteospark.llm.tasks import map_slices, ship_package, slices, select_texts
from meteospark.llm.vocabularies import (
    CachedWordEncoder,
    to_token_id_array,
    read_vocabulary,
    supports_wordwise_encoding,
)

# Byte-level alphabet: printable bytes map to themselves, and the rest map to code points starting at 256.
_UNPRINTABLE = [
    code for code in range(256) if code == ord(" ") or not chr(code).isprintable()
]
_ALPHABET = [
    chr(256 + _UNPRINTABLE.index(code) if code in _UNPRINTABLE else code)
    for code in range(256)
]

# With an end-of-word suffix, a word's last character is a distinct symbol, so it is shifted to a private use plane.
_WORD_END_SHIFT = 0xF0000

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")
_PAIR_CACHE_SIZE = 1 << 17

# Maximum DP table rows reused between consecutive words; checking for a longer common prefix is not worth the cost.
_SHARED_ROWS = 32


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``(doc_id, text)`` rows as ``(doc_id, ids)`` using a byte-level BPE file in ``tokenizers`` format.

    Special tokens are not added, but any that appear in the text map to their ids. Texts are never truncated or
    padded; null or empty text yields no ids. Equal-rank merges apply left to right. Duplicate rows and null document
    ids are preserved, extra columns are ignored, and empty input returns no rows.
    """
    definition = _read_validated_definition(tokenizer_path)
    return map_slices(
        select_texts(docs),
        partial(_encode_slice, definition),
        "doc_id long, ids array<int>",
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into the ``text`` column, including special tokens.

    As in ``tokenizers``, a byte-level decoder restores the original text; without a decoder, the token strings are
    joined with spaces. Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    definition = _read_validated_definition(tokenizer_path)
    ship_package(encoded.sparkSession)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"ids": ids})], "ids")
        return pa.concat_arrays(
            [_get_decoder(definition).decode(batch["ids"]) for batch in batches]
        )

    return encoded.withColumn("text", decode_ids("ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    definition = _read_validated_definition(tokenizer_path)

    def encode_and_decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = _encode_slice(definition, batch)
        return encoded.append_column(
            "text", _get_decoder(definition).decode(encoded["ids"])
        )

    return map_slices(
        select_texts(docs),
        encode_and_decode,
        "doc_id long, ids array<int>, text string",
    )


class PrefixEncoder:
    """Encodes individual words, given a vocabulary and its merges in rank order."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        self._word_end = end_of_word_suffix
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank = {
            token: -1
            for text, token in vocabulary.items()
            if len(self._symbols(text)) == 1
        }

        # A token can only appear in an encoding if its own text encodes to that token.
        reachable = set(self._rank)
        for rank, (left, right) in enumerate(merges):
            token, pair = vocabulary[left + right], (
                vocabulary[left],
                vocabulary[right],
            )
            if token in self._rank or not all(part in self._rank for part in pair):
                raise ValueError("each merge must make a new token out of earlier ones")
            if reachable.issuperset(pair) and self._stay_apart(*pair):
                reachable.add(token)
            self._merge_rank[pair], self._parts[token], self._rank[token] = (
                rank,
                pair,
                rank,
            )

        self._matches = _build_automaton(
            {
                self._symbols(text): id_
                for text, id_ in vocabulary.items()
                if id_ in reachable
            }
        )
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word. Words must already be mapped to the vocabulary's alphabet.

        DP table rows are reused for the prefix shared with the previous word, so sorted input is faster.
        """
        get_matches = self._matches.get
        is_compatible = self._compatible
        # DP table indexed by prefix length: (automaton state, last token, start offset of that token).
        table, cached_prefix = [("", -1, 0)], ""
        for word in words:
            word = self._symbols(word + self._word_end) if word else word
            while not word.startswith(cached_prefix):
                cached_prefix = cached_prefix[:-1]
            del table[len(cached_prefix) + 1 :]
            state = table[-1][0]
            for end, symbol in enumerate(word[len(cached_prefix) :], len(table)):
                state += symbol
                while (matches := get_matches(state)) is None:
                    state = state[1:]
                for token, length in matches:
                    if length == end or is_compatible(table[end - length][1], token):
                        table.append((state, token, end - length))
                        break

            ids = []
            end = len(word)
            cached_prefix = word[:_SHARED_ROWS]
            while end:
                _, token, end = table[end]
                ids.append(token)
            yield ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no cross-boundary merge takes priority, by undoing both tokens' merges in reverse rank order."""
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _symbols(self, text: str) -> str:
        stem = text.removesuffix(self._word_end)
        return (
            text
            if stem in (text, "")
            else stem[:-1] + chr(ord(stem[-1]) + _WORD_END_SHIFT)
        )


def _build_automaton(tokens: dict[str, int]) -> dict[str, tuple[tuple[int, int], ...]]:
    """Build an Aho-Corasick automaton that maps each state to the ids and lengths of the tokens ending there.

    States are keyed by token prefix, so following a failure link means dropping leading characters until another key
    matches. Matches are ordered longest first.
    """
    matches = {"": ()}
    for state in sorted(
        {text[:end] for text in tokens for end in range(1, len(text) + 1)}, key=len
    ):
        suffix = state[1:]
        while suffix not in matches:
            suffix = suffix[1:]
        matches[state] = (
            ((tokens[state], len(state)), *matches[suffix])
            if state in tokens
            else matches[suffix]
        )
    return matches


class _TextEncoder:
    """Splits text into special tokens and words per the tokenizer spec, delegating words to a ``PrefixEncoder``."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._words = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._special = {
            added["content"]: added["id"] for added in spec["added_tokens"]
        }
        special_token_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_token_pattern or '(?!)'})")
        # Unicode tables vary by library, so run the tokenizer's own normalizer and pre-tokenizer with an empty model.
        empty_model_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_model_spec))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self._around_special.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                ids += chain.from_iterable(
                    self._words.encode(
                        word for word, _ in self._split(self._normalize(part))
                    )
                )
        return ids

    def encode_plain(self, words: list[str]) -> pa.ListArray:
        """Encode plain words. Preprocessing can only lowercase or strip the leading space; one probe detects both."""
        ((probe, _),) = self._split(self._normalize(" A"))
        joined = "".join(words).lower() if probe.endswith("a") else "".join(words)
        byte_level_words = (
            joined.encode()
            .decode("latin-1")
            .translate(_ALPHABET)
            .split(_ALPHABET[ord(" ")])[1:]
        )
        return to_token_id_array(
            self._words.encode(map(probe[:-1].__add__, byte_level_words))
        )


class _Decoder:
    def __init__(self, spec: dict) -> None:
        tokens = spec["model"]["vocab"] | {
            added["content"]: added["id"] for added in spec["added_tokens"]
        }
        self._restores_bytes = spec["decoder"] is not None
        char_to_byte = {char: code for code, char in enumerate(_ALPHABET)}
        token_bytes: list[bytes | None] = [None] * (max(tokens.values()) + 2)
        for text, token in tokens.items():
            is_byte_level = self._restores_bytes and char_to_byte.keys() >= set(text)
            token_bytes[token] = (
                bytes(map(char_to_byte.get, text)) if is_byte_level else text.encode()
            )
        self._spelled = pa.array(token_bytes, pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spelled) - 1
        tokens = self._spelled.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        row_tokens = pa.ListArray.from_arrays(offsets, tokens)
        if self._restores_bytes:
            return pa.array(
                [
                    text.decode(errors="replace")
                    for text in pc.binary_join(row_tokens, b"").to_pylist()
                ]
            )
        return pc.binary_join(row_tokens, b" ").cast(pa.string())


def _read_validated_definition(path: str) -> str:
    definition = read_vocabulary(path)
    spec = json.loads(definition)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        spec["model"].get("type") != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    unsupported = [
        option for option in _UNSUPPORTED_OPTIONS if spec["model"].get(option)
    ]
    unsupported += [
        flag
        for flag in _UNSUPPORTED_FLAGS
        if any(added[flag] for added in spec["added_tokens"])
    ]
    unsupported += (
        ["decoder"]
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel"
        else []
    )
    suffixes = ("", spec["model"].get("end_of_word_suffix") or "")
    if not all(
        char + suffix in spec["model"]["vocab"]
        for char in _ALPHABET
        for suffix in suffixes
    ):
        unsupported.append("an incomplete alphabet")
    if unsupported:
        raise ValueError(
            f"{path} has settings that are not supported: {', '.join(unsupported)}"
        )
    return definition


@lru_cache(1)
def _get_encoder(definition: str) -> CachedWordEncoder:
    spec = json.loads(definition)
    encoder = _TextEncoder(spec)
    return CachedWordEncoder(
        encoder.encode,
        encoder.encode_plain if supports_wordwise_encoding(spec) else None,
    )


@lru_cache(1)
def _get_decoder(definition: str) -> _Decoder:
    return _Decoder(json.loads(definition))


def _encode_slice(definition: str, docs: pa.RecordBatch) -> pa.RecordBatch:
    ids, offsets = _get_encoder(definition).encode(docs["text"])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "ids": pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
        }
    )
