"""Training corpus pipeline: quality filtering, deduplication, secret redaction and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.llm.packing import pack_documents
from meteospark.llm.quality import filter_by_quality
from meteospark.llm.queries import (
    PACKING_TOKENIZER,
    SECRET_RANKS,
    train_quality_model,
    read_table,
    with_checksum,
)
from meteospark.llm.secret_scan import redact_secrets
from meteospark.llm.simhash import drop_near_duplicates
from meteospark.llm.vocabularies import vocabulary_path
from meteospark.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and drop documents scoring below 0.5.

    Null text is scored as empty, and duplicate rows get the same score. All rows are kept if no labels are usable.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (SimHash of 4-word shingles, Hamming distance <= 4).

    Null and blank texts form one cluster. Duplicate rows are kept once, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted_df = redact_secrets(docs, vocabulary_path(SECRET_RANKS))
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 1,024-token sequences: one row per chunk, with its token ids and their checksum.

    Null or empty text produces only the end-of-document token.
    """
    return with_checksum(pack_documents(docs, vocabulary_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory.

    Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
