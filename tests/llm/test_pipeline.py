"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from meteospark.llm import queries
from meteospark.llm.vocabularies import vocabulary_path
from meteospark.session import materialize
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    write_data_dir,
    read_sample_rows,
    table,
)


def decode_packed_texts(pieces_df) -> dict[int, str]:
    token_ids_by_doc = {}
    for piece in pieces_df.orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.PACKING_TOKENIZER))
    return {
        doc_id: tokenizer.decode(token_ids[:-1], skip_special_tokens=False)
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_applies_every_stage_and_preserves_clean_documents(spark, medium_dir):
    stage_dfs = [spark.read.parquet(f"{medium_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[:-1]
    )

    labels = read_sample_rows(medium_dir, "labels", "doc_id", "quality")
    assert np.mean([(doc_id in filtered) == label for doc_id, label in labels]) > 0.97
    assert deduplicated.items() < filtered.items() < raw.items()
    assert (
        0.9 * len(set(filtered.values()))
        < len(set(deduplicated.values()))
        == len(deduplicated)
    )
    changed_ids = {
        doc_id for doc_id, text in deduplicated.items() if redacted[doc_id] != text
    }
    assert (
        changed_ids
        == {doc_id for doc_id, text in deduplicated.items() if 'token = "' in text}
        != set()
    )
    assert stage_dfs[3].filter("n_chars <> length(text)").isEmpty()
    assert decode_packed_texts(stage_dfs[4]) == redacted


def test_handles_edge_cases_and_empty_input(spark, tmp_path_factory):
    labels_df = table(spark, [], doc_id=pa.int64(), quality=pa.int32())
    # The password is a dummy test value.
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "x"),
        (None, "no id"),
        (50, "word " * 50_000 + "password: letmein"),
    ]
    edge_case_dir = write_data_dir(
        tmp_path_factory.mktemp("odd"),
        documents=documents(spark, rows),
        labels=labels_df,
    )
    expected = {
        0: "",
        **dict(rows[4 : len(EDGE_CASE_TEXTS)]),
        None: "no id",
        50: "word " * 50_000 + "password: <SECRET>",
    }
    # The long runs of "a" and "b" in this text are valid hex strings, so they are redacted.
    expected[10] = "<SECRET> <SECRET>" + "!" * 257
    assert decode_packed_texts(corpus_pipeline.run(spark, edge_case_dir)) == expected
    empty_dir = write_data_dir(
        tmp_path_factory.mktemp("empty"),
        documents=documents(spark, []),
        labels=labels_df,
    )
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
