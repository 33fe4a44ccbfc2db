"""BM25 over hashed words: corpus-level statistics and a per-shard inverted index."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.llm.arrays import lengths_to_offsets, concat_ranges, unpack_binary
from meteospark.llm.tasks import Batches, map_batches, slices
from meteospark.llm.words import find_words

# Standard BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

MAX_TERM_BITS = 24

# Fixed overhead added to each document's size, so that a byte limit also bounds the row count.
_ROW_BYTES = 256

_TOTALS_TERM_ID = -1


class TermCounts(NamedTuple):
    """Distinct terms and their frequencies per document; ``offsets`` marks where each document starts."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the document index of each entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@dataclass(frozen=True)
class CorpusStats:
    """Corpus totals, plus each term's document frequency and the total size of the documents containing it."""

    term_bits: int
    documents: int
    words: int
    total_bytes: int
    doc_counts: np.ndarray
    text_bytes: np.ndarray

    def weights(self, term_counts: TermCounts) -> np.ndarray:
        """Return the BM25 weight of each (document, term) entry."""
        doc_freqs = self.doc_counts[term_counts.terms]
        idf = np.log((self.documents + 1) / (doc_freqs + 0.5))
        relative_length = np.diff(
            lengths_to_offsets(term_counts.counts)[term_counts.offsets]
        ) * (self.documents / max(self.words, 1))
        length_norm = np.repeat(
            K1 * (1 - B + B * relative_length), np.diff(term_counts.offsets)
        )
        return idf * term_counts.counts * (K1 + 1) / (term_counts.counts + length_norm)


class InvertedIndex:
    """Posting lists with precomputed BM25 weights for the documents in one shard."""

    def __init__(self, term_counts: TermCounts, corpus: CorpusStats) -> None:
        # Sorting packed (term, position) keys is several times faster than argsort.
        packed = np.sort(
            term_counts.terms.astype(np.int64) << 32 | np.arange(len(term_counts.terms))
        )
        term_order = packed & (2**32 - 1)
        self._docs = term_counts.owners()[term_order]
        self._weights = corpus.weights(term_counts)[term_order]
        self._starts = np.flatnonzero(np.diff(packed >> 32, prepend=-1))
        self._lengths = np.diff(self._starts, append=len(packed))
        self._offsets = term_counts.offsets
        self._lists = np.empty(len(packed), np.int64)
        self._lists[term_order] = np.repeat(np.arange(len(self._starts)), self._lengths)

    def scores(self, seed_index: int) -> np.ndarray:
        """Score every document, using the seed document's distinct terms as the query."""
        list_ids = self._lists[
            self._offsets[seed_index] : self._offsets[seed_index + 1]
        ]
        postings = concat_ranges(self._starts[list_ids], self._lengths[list_ids])
        return np.bincount(
            self._docs[postings], self._weights[postings], len(self._offsets) - 1
        )


def count_terms(texts: pa.Array, term_bits: int) -> TermCounts:
    """Count term frequencies for each text. A term id is the top ``term_bits`` bits of a word's hash."""
    data, offsets = unpack_binary(texts)
    words = find_words(data, offsets)
    terms = (words.hashes >> np.uint64(64 - term_bits)).view(np.int64)
    doc_term_keys, counts = np.unique(
        words.owners(offsets) << 32 | terms, return_counts=True
    )
    doc_offsets = np.searchsorted(doc_term_keys, np.arange(len(offsets)) << 32)
    return TermCounts(doc_offsets, doc_term_keys.astype("<u4"), counts.astype("<u4"))


def compute_corpus_stats(texts: DataFrame, term_bits: int) -> CorpusStats:
    """Compute statistics over all texts. Tasks pre-aggregate, and the driver collects at most one row per term."""
    if not 1 <= term_bits <= MAX_TERM_BITS:
        raise ValueError(f"term_bits must be from 1 to {MAX_TERM_BITS}")
    schema = "term long, documents long, bytes long, words long"
    partial_sums = map_batches(
        texts.select("text"), partial(_aggregate_term_stats, term_bits), schema
    )
    sums = (
        partial_sums.groupBy("term")
        .agg(F.sum("documents"), F.sum("bytes"), F.sum("words"))
        .toArrow()
    )
    term_ids, *aggregates = (column.to_numpy() for column in sums.columns)
    stats = np.zeros((3, 2**term_bits + 1), np.int64)
    stats[:, term_ids] = aggregates
    total_docs, total_bytes, total_words = stats[:, _TOTALS_TERM_ID].tolist()
    return CorpusStats(
        term_bits, total_docs, total_words, total_bytes, *stats[:2, :_TOTALS_TERM_ID]
    )


def _aggregate_term_stats(term_bits: int, batches: Batches) -> Batches:
    doc_counts, byte_counts, word_counts = np.zeros((3, 2**term_bits + 1), np.int64)
    for docs in slices(batches):
        term_counts = count_terms(docs["text"], term_bits)
        doc_bytes = (
            pc.binary_length(docs["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        np.add.at(doc_counts, term_counts.terms, 1)
        np.add.at(
            byte_counts,
            term_counts.terms,
            np.repeat(doc_bytes, np.diff(term_counts.offsets)),
        )
        doc_counts[_TOTALS_TERM_ID] += len(docs)
        byte_counts[_TOTALS_TERM_ID] += doc_bytes.sum()
        word_counts[_TOTALS_TERM_ID] += term_counts.counts.sum(dtype=np.int64)
    seen = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {
            "term": seen,
            "documents": doc_counts[seen],
            "bytes": byte_counts[seen],
            "words": word_counts[seen],
        }
    )
