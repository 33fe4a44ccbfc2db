"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from meteospark.llm import queries, simhash
from meteospark.llm.trie_join import compute_error_budgets, find_spanning_links
from tests.llm.helpers import (
    documents,
    write_data_dir,
    reference_connected_components,
    read_sample_texts,
    table,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_hamming_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def test_groups_match_brute_force(spark, small_dir, tmp_path):
    rows = read_sample_texts(small_dir) + [(-1, " ".join(map(str, range(70_000))))]
    rows += [(-1 - i, f"{rows[i][1]} and a tail") for i in range(1, 40)]
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    component_ids = reference_connected_components(
        np.array(doc_ids)[
            brute_force_hamming_pairs(np.array(fingerprints, np.uint64), 4)
        ].tolist()
    )
    result = queries.find_simhash_groups(
        spark, write_data_dir(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert sorted(result) == sorted(
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in zip(doc_ids, fingerprints)
    )
    assert len({row.component_id for row in result}) < len(set(fingerprints))


@pytest.mark.parametrize(
    ("max_distance", "task_leaves"),
    [(0, 5000), (1, 5000), (4, 5000), (9, 5000), (4, 250)],
)
def test_trie_join_components_match_brute_force_regardless_of_task_size(
    spark, max_distance, task_leaves
):
    rng = random.Random(max_distance)
    values = {0, 1, 2**63, 2**64 - 1}
    for i in range(400):
        # Every other base fingerprint has the same 14-bit prefix, which skews the data toward one trie branch.
        base = rng.getrandbits(50 if i % 2 else 64)
        flipped_bits = rng.sample(range(64), max_distance + i % 3 // 2)
        values |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = np.array(sorted(values), np.uint64)
    fingerprints_df = table(
        spark, zip(fingerprints.view(np.int64)), fingerprint=pa.int64()
    )
    expected = [
        (a, b)
        for a, b in fingerprints.view(np.int64)[
            brute_force_hamming_pairs(fingerprints, max_distance)
        ].tolist()
        if a != b
    ]
    assert reference_connected_components(
        find_spanning_links(fingerprints_df, max_distance, task_leaves).collect()
    ) == reference_connected_components(expected)


@pytest.mark.parametrize("max_distance", [1, 2, 3, 4])
def test_every_bit_flip_pattern_fits_error_budget_of_at_least_one_trie(max_distance):
    budgets = compute_error_budgets(max_distance)
    patterns = np.array(list(combinations(range(64), max_distance)))
    rotated_patterns = (
        np.sort((patterns - budgets.index(block)) % 64)
        for block in range(max_distance + 1)
    )
    assert np.any(
        [
            (np.take(budgets, levels) > np.arange(max_distance)).all(axis=1)
            for levels in rotated_patterns
        ],
        axis=0,
    ).all()


def test_dense_cluster_yields_spanning_links_instead_of_all_pairs(spark):
    links = find_spanning_links(
        spark.range(2048).selectExpr("id AS fingerprint"), 4
    ).collect()
    assert len(links) <= 5 * 2048
    assert reference_connected_components(links) == dict.fromkeys(range(2048), 0)


def test_keeps_one_row_per_group_when_different_texts_share_doc_id(spark):
    docs_df = documents(
        spark,
        [
            (1, "Fog"),
            (2, "fog"),
            (2, "hail"),
            (3, "Hail"),
            (4, "rain"),
            (4, "RAIN"),
            (4, "snow"),
        ],
    )
    deduplicated_rows = simhash.drop_near_duplicates(docs_df).collect()
    assert sorted((row.doc_id, row.text.lower()) for row in deduplicated_rows) == [
        (1, "fog"),
        (2, "hail"),
        (4, "rain"),
        (4, "snow"),
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    docs_df = documents(
        spark,
        [
            (3, None),
            (4, " "),
            (2, "A b"),
            (2, "A b"),
            (5, "a  B"),
            (None, "a b"),
            (None, "alone"),
        ],
    )
    groups = defaultdict(list)
    for row in simhash.duplicate_groups(docs_df).orderBy("doc_id").collect():
        groups[row.component_id].append(row.doc_id)
    assert groups == {3: [3, 4], 2: [None, 2, 2, 5], None: [None]}
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, "alone", "extra"), (2, "A b", "extra"), (3, None, "extra")]
    assert (
        deduplicated_df.orderBy("doc_id").select("doc_id", "text", "row").collect()
        == expected
    )
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
