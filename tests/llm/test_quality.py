"""Tests for the quality model's gradients, held-out accuracy and attention weights."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from meteospark.llm import queries
from meteospark.llm.attention import GatedAttention, train
from meteospark.llm.passages import extract_passage_features
from meteospark.llm.quality import fit_quality, filter_by_quality, score_quality
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    write_data_dir,
    read_sample_rows,
    table,
)

WORDS = "the river rose over night and two of its bridges were closed by noon.".split()
# Synthetic, deliberately corrupted text.
JUNK = "BUY$$$ NOW### " * 40


def generate_prose(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words)) + " "


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.random((9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 0.5])
    untrained_model = train(instances[:0], offsets[:1], labels[:0])
    model = GatedAttention(
        *(rng.normal(0, 0.4, weight.shape) for weight in untrained_model)
    )

    def compute_loss(param_index: int, delta: np.ndarray) -> float:
        scores, _ = model._replace(
            **{model._fields[param_index]: model[param_index] + delta}
        ).predict(instances, offsets)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for param_index, gradient in enumerate(
        model.gradients(instances, offsets, labels), start=1
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert compute_loss(param_index, delta) - compute_loss(
            param_index, -delta
        ) == pytest.approx(2 * (gradient * delta).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    unbatched_features = np.vstack(
        [extract_passage_features(pa.array([text]))[0] for text in texts]
    )
    assert np.array_equal(
        extract_passage_features(pa.array(texts))[0], unbatched_features
    )


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    predictions = {
        row.doc_id: row
        for row in queries.compute_quality_scores(spark, medium_dir).collect()
    }
    assert {doc_id for doc_id in labels if predictions[doc_id].held_out} == held_out_ids
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id].predicted == label
                    for doc_id in held_out_ids
                    if labels[doc_id] == label
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    texts_df = documents(
        spark, reversed(read_sample_rows(medium_dir, "documents", "doc_id", "text"))
    )
    flipped_labels_df = table(
        spark, flipped_labels, doc_id=pa.int64(), quality=pa.int32()
    )
    flipped_dir = write_data_dir(tmp_path, documents=texts_df, labels=flipped_labels_df)
    for row in queries.compute_quality_scores(spark, flipped_dir).collect():
        assert row.score == pytest.approx(predictions[row.doc_id].score, abs=1e-9)


def test_attention_detects_corrupted_passage_at_end_of_long_text(spark):
    rng = random.Random(9)
    texts = [
        generate_prose(rng, rng.randint(50, 700))
        + JUNK * (i % 2)
        + generate_prose(rng, 200)
        for i in range(120)
    ]
    labels_df = table(
        spark, [(i, 1 - i % 2) for i in range(120)], doc_id=pa.int64(), label=pa.int32()
    )
    model = fit_quality(
        documents(spark, enumerate(texts)),
        labels_df,
        max_documents=100,
        max_passages=450,
    )
    clean_text = generate_prose(rng, 3000)
    docs_df = documents(spark, [(1, clean_text), (2, clean_text + JUNK)])
    clean_row, corrupted_row = score_quality(docs_df, model).collect()
    assert clean_row.score > 0.5 > corrupted_row.score
    assert sum(corrupted_row.attention[-2:]) > 0.5
    assert filter_by_quality(docs_df, model).collect() == docs_df.limit(1).collect()


def test_handles_nulls_duplicates_and_empty_input(spark):
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "no id")])
    column_types = {"doc_id": pa.int64(), "label": pa.int32()}
    invalid_labels = [(1, None), (None, 1), (2, 7), (999, 0)]
    untrained_model = fit_quality(docs_df, table(spark, invalid_labels, **column_types))
    assert [row.score for row in score_quality(docs_df, untrained_model).collect()] == [
        0.5
    ] * docs_df.count()
    model = fit_quality(
        docs_df, table(spark, [*invalid_labels, (0, 0), (4, 1), (4, 1)], **column_types)
    )
    null_row, empty_row, _, _, positive_row, *_ = score_quality(
        docs_df, model
    ).collect()
    assert (
        null_row.score == pytest.approx(empty_row.score)
        and null_row.score < 0.5 < positive_row.score
    )
    assert (
        score_quality(docs_df.limit(0), model).collect()
        == filter_by_quality(docs_df.limit(0), model).collect()
        == []
    )
