"""Pack documents into training sequences, grouping related documents by BM25 similarity.

The first pass computes corpus-wide term statistics. The second tokenizes each document and assigns it to a shard by
its highest-weighted shared term, which co-locates related documents. Each shard builds a BM25 inverted index with the
corpus-wide statistics. Each window starts with a seed document and is filled with the unused documents that rank
highest against all terms of the seed. The document that overflows is split and seeds the next window, so only a
shard's last sequence can be partially filled. The corpus is shuffled once, as token ids and term counts.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteospark.llm.arrays import pack_binary, unpack_binary
from meteospark.llm.bm25 import (
    CorpusStats,
    InvertedIndex,
    TermCounts,
    count_terms,
    compute_corpus_stats,
)
from meteospark.llm.tasks import map_slices, select_texts
from meteospark.llm.vocabularies import (
    TOKEN_ID,
    CachedWordEncoder,
    read_vocabulary,
    supports_wordwise_encoding,
)
from meteospark.llm.words import mix64

# Salting limits the documents routed by a single term to roughly 1 / _PARTS_PER_SHARD of a shard.
_PARTS_PER_SHARD = 8

_WORDS_PER_TEXT = 8

# Byte-to-Unicode mapping of byte-level vocabularies: unprintable bytes map, in order, to code points from 256 up.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(code) if code in _UNPRINTABLE_BYTES else code
    for code in range(256)
]

# Under that mapping, matches a space after what may be the last byte of an ASCII or Latin-1 letter.
_CROSS_WORD_PATTERN = re.compile("(?:[A-Za-z]|Ã.|^[^Ġ])Ġ")

_ROUTED_SCHEMA = "shard long, doc_id long, ids binary, terms binary, counts binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class _PackingConfig:
    corpus: Broadcast[CorpusStats]
    window: int
    end_id: int
    shard_bytes: int
    shuffled_id: str


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = 4 << 20,
    term_bits: int = 20,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id`` to each, and split them into pieces of packed sequences.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, a
    ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian uint32 values. Every token
    belongs to exactly one piece.

    ``shard_bytes`` is the mean text size per shard: larger shards offer more candidate neighbours but cost more to
    search. Terms are hashed to ``term_bits`` bits, which bounds the size of the collected and broadcast statistics.

    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Score ties go to the lower
    ``doc_id``. Duplicate rows and rows with a null id are packed normally; other columns are ignored. The result is
    independent of input partitioning, and empty input returns no rows.
    """
    if window < 1 or shard_bytes < _PARTS_PER_SHARD:
        raise ValueError("window and shard_bytes are too small")
    definition = read_vocabulary(tokenizer_path)
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    texts = select_texts(docs)
    corpus = docs.sparkSession.sparkContext.broadcast(
        compute_corpus_stats(texts, term_bits)
    )
    job = _PackingConfig(
        corpus, window, end_id, shard_bytes, "<u2" if max_token_id < 2**16 else "<u4"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(job, shard)

    routed = map_slices(
        texts, partial(_route_documents, job, definition), _ROUTED_SCHEMA
    )
    return routed.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def to_sequences(pieces: DataFrame, window: int = 1024, pad_id: int = 0) -> DataFrame:
    """Aggregate pieces into ``(sequence_id, n_tokens, doc_ids, ids)`` rows, ready for a data loader.

    ``ids`` is padded to the window, unless ``n_tokens`` is a power of two and so fits a batch of shorter sequences.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(window)
        * TOKEN_ID.itemsize
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.call_function(
        "rpad",
        ids,
        padded_bytes.cast("int"),
        F.lit(pad_id.to_bytes(TOKEN_ID.itemsize, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        padded_ids.alias("ids"),
    )


@lru_cache(1)
def _get_tokenizer(definition: str) -> CachedWordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)

    def encode_and_split(words: list[str]) -> pa.ListArray:
        encoding = encode("".join(words))
        return pa.ListArray.from_arrays(
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)), encoding.ids
        )

    config = json.loads(definition)
    encode_words = (
        _build_word_encoder(tokenizer)
        if _stops_at_spaces(config["model"])
        else encode_and_split
    )
    return CachedWordEncoder(
        lambda text: encode(text).ids,
        encode_words if supports_wordwise_encoding(config) else None,
    )


def _stops_at_spaces(model: dict) -> bool:
    """Return whether the model is plain byte-level BPE with no token spanning a Latin letter and a following space."""
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        "merges" in model
        and not any(map(model.get, unsupported_options))
        and all(
            chr(code).translate(_BYTE_TO_CODE_POINT) in model["vocab"]
            for code in range(256)
        )
        and not any(map(_CROSS_WORD_PATTERN.search, model["vocab"]))
    )


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.ListArray]:
    """Build an encoder for plain words that calls the model directly, skipping pre-tokenization and offset tracking."""
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab()
    space = " ".translate(_BYTE_TO_CODE_POINT)
    is_word_start = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_start[
        [token_id for token, token_id in vocabulary.items() if token.startswith(space)]
    ] = True

    def encode(words: list[str]) -> pa.ListArray:
        texts = (
            "".join(words[i : i + _WORDS_PER_TEXT])
            for i in range(0, len(words), _WORDS_PER_TEXT)
        )
        byte_level_texts = (
            text.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            for text in texts
        )
        ids = np.array(
            [token.id for text in byte_level_texts for token in tokenize(text)],
            TOKEN_ID,
        )
        return pa.ListArray.from_arrays(
            np.append(np.flatnonzero(is_word_start[ids]), len(ids)), ids
        )

    return encode


def _route_documents(
    job: _PackingConfig, definition: str, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute the token ids, term counts and shard of each document."""
    ids, offsets = _get_tokenizer(definition).encode(docs["text"])
    terminated_ids = np.insert(ids.astype(job.shuffled_id), offsets[1:], job.end_id)
    term_counts = count_terms(docs["text"], job.corpus.value.term_bits)
    columns = {
        "shard": _assign_shards(
            job, term_counts, docs["doc_id"].fill_null(0).to_numpy().astype(np.uint64)
        ),
        "doc_id": docs["doc_id"],
        "ids": pack_binary(terminated_ids, offsets + np.arange(len(offsets))),
        "terms": pack_binary(term_counts.terms, term_counts.offsets),
        "counts": pack_binary(term_counts.counts, term_counts.offsets),
    }
    return pa.record_batch(columns)


def _assign_shards(
    job: _PackingConfig, term_counts: TermCounts, doc_ids: np.ndarray
) -> np.ndarray:
    """Assign each document to a shard by the highest-weighted term it shares with another document.

    Terms that occur in a large volume of text are salted across shards, so even mass duplicates do not cause skew.
    Documents without a shared term are assigned by a hash of their id.
    """
    corpus = job.corpus.value
    weights = np.where(
        corpus.doc_counts[term_counts.terms] > 1, corpus.weights(term_counts), 0
    ).astype(np.float32)
    # Positive floats sort like their bit patterns, so one max over packed keys finds both the top weight and its term.
    packed_keys = (
        weights.view(np.uint32).astype(np.uint64) << np.uint64(32) | term_counts.terms
    )
    max_keys = np.zeros(len(doc_ids), np.uint64)
    np.maximum.at(max_keys, term_counts.owners(), packed_keys)
    top_terms = max_keys & np.uint64(2**32 - 1)
    doc_hashes = mix64(doc_ids + max_keys)
    num_salts = (
        1 + corpus.text_bytes[top_terms] // (job.shard_bytes // _PARTS_PER_SHARD)
    ).astype(np.uint64)
    shard_keys = np.where(
        max_keys > top_terms, mix64(top_terms) + doc_hashes % num_salts, doc_hashes
    )
    return (
        shard_keys % np.uint64(max(1, math.ceil(corpus.total_bytes / job.shard_bytes)))
    ).astype(np.int64)


def _pack_shard(job: _PackingConfig, shard: pa.Table) -> pa.Table:
    docs = (
        shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    terms, term_offsets = unpack_binary(docs["terms"], "<u4")
    index = InvertedIndex(
        TermCounts(term_offsets, terms, unpack_binary(docs["counts"], "<u4")[0]),
        job.corpus.value,
    )
    order = _compute_packing_order(
        index,
        np.diff(unpack_binary(docs["ids"], job.shuffled_id)[1]).tolist(),
        job.window,
    )

    ids, doc_offsets = unpack_binary(docs["ids"].take(order), job.shuffled_id)
    piece_offsets = np.union1d(doc_offsets, np.arange(0, len(ids), job.window))
    starts = piece_offsets[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
    columns = {
        "doc_id": docs["doc_id"].take(order[doc_idx]),
        "start": starts - doc_offsets[doc_idx],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_idx],
        "sequence_id": (docs["shard"][0].as_py() << 32) + starts // job.window,
        "offset": starts % job.window,
        "ids": pack_binary(ids.astype(TOKEN_ID), piece_offsets),
    }
    return pa.table(columns)


def _compute_packing_order(
    index: InvertedIndex, lengths: list[int], window: int
) -> np.ndarray:
    """Return the indices of a shard's documents in the order they are packed into windows."""
    order = np.empty(len(lengths), np.int64)
    used_mask = np.zeros(len(lengths))
    scores, remaining_capacity = used_mask, 0
    for position in range(len(lengths)):
        doc_idx = order[position] = scores.argmax()
        used_mask[doc_idx] = scores[doc_idx] = -np.inf
        remaining_capacity -= lengths[doc_idx]
        if remaining_capacity <= 0:
            remaining_capacity %= window
            # Seed the next window with this document's overflow, or with the first unused document if there is none.
            scores = (
                index.scores(doc_idx) + used_mask if remaining_capacity else used_mask
            )
    return order
