"""Queries that apply each operator to a full table in an extracts directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.llm import bpe, embedding_dedup, simhash
from meteospark.llm.attention import GatedAttention
from meteospark.llm.block_search import top_k
from meteospark.llm.html_extraction import extract_main_text
from meteospark.llm.license_scan import scan_licenses
from meteospark.llm.packing import pack_documents
from meteospark.llm.quality import fit_quality, score_quality
from meteospark.llm.secret_scan import PATTERN_KINDS, find_secrets
from meteospark.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from meteospark.llm.vocabularies import vocabulary_path
from meteospark.scaling.partitions import spread
from meteospark.sources.extracts import extract_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SECRET_RANKS = "byte_bpe_50k.tiktoken"

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Vectors whose id is a multiple of this stride are used as nearest-neighbour queries.
QUERY_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, repartitioning single-file text tables across cores because text processing is expensive."""
    df = spark.read.parquet(extract_path(data_dir, table))
    return (
        spread(df)
        if table in ("documents", "pages") and len(df.inputFiles()) == 1
        else df
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and compute its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary_path(PACKING_TOKENIZER)
    )
    return with_checksum(pieces).drop("ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 checksum of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rule_structs = (F.struct(*(F.lit(value) for value in rule)) for rule in URL_RULES)
    rules = spark.tvf.inline(F.array(*rule_structs)).toDF("host", "path", "action")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop("url")


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the five other vectors with the highest inner product after quantisation."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k(embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings)


def label_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, highest detection confidence and match positions of the three anchor phrases."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    anchored_detections = F.filter(
        "detections", lambda detection: detection["anchored"]
    )

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(anchored_detections).cast("long").alias("n_base"),
        F.array_min(anchored_detections["start"]).alias("first_word"),
        F.array_max(anchored_detections["start"]).alias("last_word"),
        format_labels(anchored_detections).alias("base_labels"),
        format_labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the spans matched by the fixed patterns."""
    scanned = find_secrets(
        read_table(spark, data_dir, "documents"), vocabulary_path(SECRET_RANKS)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> GatedAttention:
    """Fit the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return fit_quality(
        docs,
        labels.filter(~_is_held_out()).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def find_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count (cosine similarity >= 0.9), duplicate group and keep flag."""
    return embedding_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    decoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary_path(WORD_TOKENIZER)
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def find_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
