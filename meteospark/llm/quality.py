"""Document quality classifier with learned attention over all passages of a document.

A document is a bag of passages with one label. The model is fitted on a bounded sample of labelled documents, with
features computed on the executors. Scoring is a map-only pass over all rows, with a model of roughly 10,000 parameters.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.llm.arrays import pack_binary, unpack_binary
from meteospark.llm.attention import GatedAttention, train
from meteospark.llm.passages import NUM_FEATURES, extract_passage_features
from meteospark.llm.tasks import map_slices, select_texts
from meteospark.session import materialize


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
) -> GatedAttention:
    """Fit the classifier on ``(doc_id, text)`` rows and ``(doc_id, label)`` rows with labels of 0 or 1.

    Documents are sampled by a hash of their id. The sample has at most ``max_documents`` whole documents and at most
    ``max_passages`` passages in total, about half a kilobyte each. Only this sample is collected to the driver.

    Null or non-binary labels, null ids, labels without a matching document and other columns are ignored. Multiple
    labels for one id are averaged, and documents are deduplicated by id. With no training data, every score is 0.5.
    """
    texts = select_texts(docs)
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        F.col("label").isin(0, 1)
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    featurized = map_slices(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        _featurize_slice,
        "doc_id long, label double, bag binary",
    )
    bags = materialize(
        featurized.groupBy("doc_id", "label").agg(F.min("bag").alias("bag"))
    )

    remaining_bytes = max_passages * NUM_FEATURES * np.float16().itemsize
    excluded_ids = []
    for _, doc_id, bag_bytes in sorted(
        bags.select(F.xxhash64("doc_id"), "doc_id", F.length("bag")).collect()
    ):
        if bag_bytes > remaining_bytes:
            excluded_ids.append(doc_id)
        else:
            remaining_bytes -= bag_bytes
    sample = (
        bags.filter(~F.col("doc_id").isin(excluded_ids)).toArrow().sort_by("doc_id")
    )
    values, offsets = unpack_binary(sample["bag"].combine_chunks(), np.float16)
    return train(
        values.reshape(-1, NUM_FEATURES),
        offsets // NUM_FEATURES,
        sample["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and per-passage ``attention`` weights for each ``(doc_id, text)`` row.

    The score depends only on the document's full text. A null or empty text is scored as one empty passage.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    return map_slices(
        select_texts(docs),
        partial(_score_slice, model),
        "doc_id long, score double, attention array<double>",
    )


def filter_by_quality(
    docs: DataFrame, model: GatedAttention, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``, preserving all columns."""

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, _ = model.predict(
            *extract_passage_features(batch["text"].fill_null(""))
        )
        return batch.filter(scores >= threshold)

    return map_slices(docs, filter_batch, docs.schema)


def _featurize_slice(docs: pa.RecordBatch) -> pa.RecordBatch:
    features, offsets = extract_passage_features(docs["text"])
    bag = pack_binary(features.astype(np.float16).ravel(), offsets * NUM_FEATURES)
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "label": docs["label"], "bag": bag}
    )


def _score_slice(model: GatedAttention, docs: pa.RecordBatch) -> pa.RecordBatch:
    features, offsets = extract_passage_features(docs["text"])
    scores, attention = model.predict(features, offsets)
    attention_by_doc = pa.ListArray.from_arrays(offsets, attention)
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "score": scores, "attention": attention_by_doc}
    )
