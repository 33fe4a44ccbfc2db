"""Tests for the array helpers shared by all operators."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meteospark.llm.arrays import pack_binary, unpack_binary
from meteospark.llm.tasks import SLICE_BYTES, map_groups, slices
from meteospark.llm.words import find_words


def test_slices_preserve_all_rows_and_have_bounded_size():
    texts = [
        "x" * size
        for size in (0, SLICE_BYTES // 2, 3 * SLICE_BYTES, 5, SLICE_BYTES, 0, 7)
    ] + [None]
    batches = [
        batch["text"].to_pylist()
        for batch in slices([pa.record_batch({"text": texts})])
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(sum(map(len, batch[:-1])) < SLICE_BYTES for batch in batches)


def test_groups_are_not_split_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})

    def compute_group_sizes(batch, offsets):
        return pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}
        )

    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    assert dict(
        map_groups(df, ["key"], compute_group_sizes, "key long, size long").collect()
    ) == {n: 2 * n + 1 for n in range(20)}


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB1é .\n", max_size=40), min_size=1, max_size=6))
def test_hashes_match_iff_lowercased_words_match(texts):
    data, offsets = unpack_binary(pa.array(["skipped", *texts]).slice(1))
    assert pack_binary(data, offsets).to_pylist() == [text.encode() for text in texts]
    words = find_words(data, offsets)
    expected = [
        (text_index, word.lower())
        for text_index, text in enumerate(texts)
        for word in re.findall(r"\w+", text)
    ]
    assert words.owners(offsets).tolist() == [text_index for text_index, _ in expected]
    hash_word_pairs = sorted(
        set(zip(words.hashes.tolist(), (word for _, word in expected)))
    )
    assert len(hash_word_pairs) == len({word for _, word in expected})
    assert all(
        previous[0] != current[0] for previous, current in pairwise(hash_word_pairs)
    )
