"""Tests that CachedWordEncoder returns correct token IDs despite hash collisions and cache eviction."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from meteospark.llm.vocabularies import CachedWordEncoder, to_token_id_array
from tests.llm.helpers import EDGE_CASE_TEXTS


def code_points(text: str) -> list[int]:
    return list(map(ord, text))


def plain_code_points(words: list[str]) -> pa.ListArray:
    assert words == sorted(words)
    return to_token_id_array(map(code_points, words))


@pytest.mark.parametrize("encode_plain", [plain_code_points, None])
@pytest.mark.parametrize(
    "limits",
    [{}, {"slot_bits": 1}, {"max_bytes": 0}, {"slot_bits": 6, "max_bytes": 30_000}],
)
def test_collisions_and_eviction_do_not_change_token_ids(encode_plain, limits):
    rng = random.Random(1)
    encoder = CachedWordEncoder(code_points, encode_plain, **limits)
    random_batches = [
        ["".join(rng.choices("abcAé  .\0", k=400)) for _ in range(30)] for _ in range(5)
    ]
    for texts in ([], [""], EDGE_CASE_TEXTS[1:], *random_batches, EDGE_CASE_TEXTS[1:]):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == list(map(code_points, texts))


def test_repeated_word_is_encoded_once():
    cache_misses = []

    def encode_plain(words: list[str]) -> pa.ListArray:
        cache_misses.extend(words)
        return plain_code_points(words)

    encoder = CachedWordEncoder(code_points, encode_plain)
    for text in (" rain and rain", " and snow", " rain"):
        encoder.encode(pa.array([text]))
    assert cache_misses == [" and", " rain", " snow"]
