"""Near-duplicate document detection using SimHash fingerprints, a trie self-join and connected components."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meteospark.llm.tasks import map_slices, select_texts
from meteospark.llm.trie_join import find_spanning_links
from meteospark.scaling.components import with_component
from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_MAX_ID = 2**63 - 1


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for each ``(doc_id, text)`` row.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the XXH64 hash of more
    than half of the shingles, counting duplicates. A text with fewer than ``shingle_words`` words is a single shingle;
    a null or blank text has fingerprint 0.
    """
    return _with_fingerprint(select_texts(docs), shingle_words)


def duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the lowest id
    in the connected component. The search is exact. Fingerprints are deduplicated first, so any number of exact
    duplicates takes up a single trie leaf.

    Null and blank texts are duplicates of each other. Duplicate rows are preserved. A row with a null id can connect
    other rows but never supplies the ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = materialize(
        _assign_components(fingerprints, F.col("doc_id"), max_distance)
    )
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    component_lookup = lookup_join(components, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    Exactly one row per group is kept. Rows are keyed by both id and text, so unrelated texts that share an id are all
    kept, and duplicate rows are kept once. Null ids sort last, and ties between equal ids are broken by a hash of the
    text. Null and blank texts form one group, and empty input returns no rows.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc_id")
    digest = F.xxhash64("text").alias("digest")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    fingerprints = materialize(
        _with_fingerprint(docs.select(doc_id, digest, text), shingle_words)
    )
    components = _assign_components(
        fingerprints, F.struct("doc_id", "digest"), max_distance
    )
    canonical_keys = materialize(
        components.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    canonical_rows = docs.select(doc_id, digest, F.struct("*").alias("row")).join(
        canonical_keys, canonical_keys.columns, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*canonical_keys.columns).orderBy("row.text")
    )
    return (
        canonical_rows.withColumn("turn", row_number).filter("turn = 1").select("row.*")
    )


def _assign_components(
    fingerprints: DataFrame, row_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component`` and its minimum ``row_key`` as ``first``."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(row_key).alias("first"))
    )
    return with_component(
        distinct_fingerprints,
        "fingerprint",
        find_spanning_links(distinct_fingerprints, max_distance),
    )


def _with_fingerprint(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with its SimHash ``fingerprint``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    schema = f"{texts.drop('text').schema.toDDL()}, fingerprint long"
    return map_slices(texts, partial(_fingerprint_slice, shingle_words), schema)


def _fingerprint_slice(shingle_words: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    fingerprints = b"".join(
        _compute_fingerprint(text, shingle_words)
        for text in docs["text"].cast(pa.large_binary()).to_pylist()
    )
    return docs.drop_columns("text").append_column(
        "fingerprint", pa.array(np.frombuffer(fingerprints, np.int64))
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = len(words) - shingle_size + 1
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
