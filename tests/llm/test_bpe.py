"""Test the prefix-table encoder and the decoder against the tokenizers library and a naive BPE reference."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meteospark.llm import bpe, packing, queries
from meteospark.llm.vocabularies import (
    read_vocabulary,
    vocabulary_path,
    supports_wordwise_encoding,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    write_data_dir,
    read_sample_texts,
    table,
)

TOKENIZER_FILES = (queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER)


def reference_bpe_merge(word: str, merges: list[list[str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index([*pair]), i)
        for i, pair in enumerate(pairwise(tokens))
        if [*pair] in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_on_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        pair = rng.choices([token for token in tokens if len(token) < 4], k=2)
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    encoder = bpe.PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    words = ["".join(rng.choices("aaabbc", k=length)) for length in range(40)]
    words += sorted(words * 2)
    for word, ids in zip(words, encoder.encode(words), strict=True):
        assert [tokens[token_id] for token_id in ids] == reference_bpe_merge(
            word, merges
        )


def test_encodes_very_long_word_in_linear_time():
    tokenizer_json = read_vocabulary(vocabulary_path(queries.WORD_TOKENIZER))
    text = "thequick" * 50_000 + "1"
    ids, _ = bpe._get_encoder(tokenizer_json).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(tokenizer_json).encode(text).ids


def test_digests_match_tokenizers_library(spark, small_dir, tmp_path):
    rows = read_sample_texts(small_dir) + [(-1, "long, long text. " * 150_000)]
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        repeats = 150_000 if doc_id == -1 else 1
        ids = (
            tokenizer.encode(
                (text or "")[: len(text or "") // repeats], add_special_tokens=False
            ).ids
            * repeats
        )
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
    result = queries.bpe_round_trip(
        spark, write_data_dir(tmp_path, documents=documents(spark, rows))
    )
    assert sorted(result.collect()) == sorted(expected)


def test_byte_level_round_trip_preserves_text(spark):
    path = vocabulary_path(queries.PACKING_TOKENIZER)
    rows = [*enumerate(EDGE_CASE_TEXTS), (5, EDGE_CASE_TEXTS[5]), (None, "no id")]
    tokenizer = Tokenizer.from_file(path)
    decoded = bpe.decode(bpe.encode(documents(spark, rows), path), path).collect()
    assert decoded == [
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_decoding_skips_null_and_unknown_ids(spark):
    df = table(
        spark,
        [([512, None, -3, 10**6, 513],), (None,), ([],)],
        ids=pa.list_(pa.int32()),
    )
    decoded = bpe.decode(df, vocabulary_path(queries.WORD_TOKENIZER))
    assert [row.text for row in decoded.collect()] == ["in th", "", ""]


@pytest.mark.parametrize("memo_of", [bpe._get_encoder, packing._get_tokenizer])
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_wordwise_encoding_preserves_token_ids(name, memo_of):
    tokenizer_json = read_vocabulary(vocabulary_path(name))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert supports_wordwise_encoding(json.loads(tokenizer_json))
    encoder = memo_of(tokenizer_json)
    fragments = st.sampled_from(
        [*"asZ1É×ß  .,!'\n\t\u00a0\u0085\u2028\u3000\u0301漢😀", "<|endoftext|>", "'ll"]
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4)
    )
    @example(
        [f"a {chr(code_point)}b{chr(code_point)} c" for code_point in range(0x250)]
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            tokenizer.encode(t).ids for t in texts
        ]

    assert_ids_match()


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    spec = json.loads(read_vocabulary(vocabulary_path(queries.PACKING_TOKENIZER)))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), str(tmp_path / "dropout.json"))
