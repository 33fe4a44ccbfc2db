"""Tests that sequence packing preserves every token ID, minimizes padding and groups related documents."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meteospark.llm import bm25, queries
from meteospark.llm.packing import pack_documents, to_sequences
from meteospark.llm.tasks import select_texts
from meteospark.llm.vocabularies import vocabulary_path
from tests.llm.helpers import documents, write_data_dir, read_sample_texts


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_path(queries.PACKING_TOKENIZER)


def group_contiguous_pieces(
    pieces: list, group_col: str, offset_col: str
) -> dict[int, list]:
    """Group pieces by document or sequence, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return groups


def test_pieces_cover_every_token_once_and_fill_sequences(
    spark, small_dir, tmp_path, path
):
    rows = read_sample_texts(small_dir) + [(-1, "long text " * 30_000)]
    tokenizer = Tokenizer.from_file(path)
    pieces = queries.pack_sequences(
        spark, write_data_dir(tmp_path, documents=documents(spark, rows))
    ).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(token_ids)
        for piece in pieces_by_doc[doc_id]:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(token_ids),
                zlib.crc32(token_ids[piece.start :][: piece.length]),
            )
    lengths = sorted(
        sum(piece.length for piece in sequence)
        for sequence in group_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).values()
    )
    assert set(lengths[1:]) == {1024}


def test_scores_match_bm25_formula(spark):
    texts = ["red red fox", "Red hen", "blue hen, blue sky and blue sea", "", "fox"]
    corpus_stats = bm25.compute_corpus_stats(
        select_texts(documents(spark, enumerate(texts))), 20
    )
    index = bm25.InvertedIndex(bm25.count_terms(pa.array(texts[:4]), 20), corpus_stats)
    term_counts = [Counter(text.lower().replace(",", "").split()) for text in texts]

    def score_term(term: str, counts: Counter) -> float:
        doc_freq = sum(term in doc_counts for doc_counts in term_counts)
        idf = math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * counts[term]
            * 2.2
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / (13 / 5)))
        )

    for query_doc in range(4):
        assert index.scores(query_doc) == pytest.approx(
            [
                sum(score_term(term, counts) for term in term_counts[query_doc])
                for counts in term_counts[:4]
            ]
        )


def test_sharded_packing_groups_by_topic_regardless_of_partitioning(spark, path):
    rng = random.Random(1)
    topics = [[f"w{topic}x{word}" for word in range(12)] for topic in range(10)]
    docs_df = documents(
        spark, [(i, " ".join(rng.choices(topics[i % 10], k=8))) for i in range(600)]
    )
    pieces, repartitioned_pieces = (
        pack_documents(df, path, window=128, shard_bytes=50_000).collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 4
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    same_topic = [
        piece.doc_id % 10 == sequence[0].doc_id % 10
        for sequence in sequences
        for piece in sequence[1:]
    ]
    assert np.mean(same_topic) > 0.8


def test_duplicate_texts_do_not_skew_shards(spark, path):
    rows = [
        (i, "one and the same text" if i % 3 else f"text number {i}")
        for i in range(3000)
    ]
    pieces = (
        pack_documents(documents(spark, rows), path, shard_bytes=80_000)
        .filter("start = 0")
        .collect()
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 750


def test_sequences_are_padded_unless_length_is_power_of_two(spark, path):
    for num_docs, expected_length in ((2, 4), (3, 16)):
        docs_df = documents(spark, [(7, "a"), (7, "a"), (None, "a")][:num_docs])
        (sequence,) = to_sequences(
            pack_documents(docs_df, path, window=16), window=16, pad_id=70_000
        ).collect()
        assert np.frombuffer(sequence.ids, "<u4").tolist() == [64, 0] * num_docs + [
            70_000
        ] * (expected_length - 2 * num_docs)


def test_handles_empty_input_and_empty_texts(spark, path):
    assert pack_documents(documents(spark, []), path).collect() == []
    pieces_df = pack_documents(documents(spark, [(2, None), (1, "")]), path)
    assert pieces_df.select("doc_id", "length", "offset").collect() == [
        (1, 1, 0),
        (2, 1, 1),
    ]
