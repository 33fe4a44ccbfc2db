"""Tests for the license scan against SQL, a reference implementation and synthetic license notices."""

from __future__ import annotations

import random
import re
from re import _parser as regex_parser

from meteospark.llm import queries, queries_sql
from meteospark.llm.license_scan import scan_licenses
from meteospark.llm.license_signatures import SIGNATURES, Signature
from tests.comparison import assert_same_rows
from tests.llm.helpers import documents, write_data_dir, run_sql, read_sample_texts

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public Licence v2.1": "lgpl-2.1",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "CC BY-NC-SA 4.0; photos: ALL RIGHTS\nRESERVED": "all-rights-reserved,cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa",
    "Er kam mit Lizenz, to submit license forms in general, by cc.": "",
    "MİT license, mit licenseé, mit\u00a0license": "",
}


def generate_matching_text(parsed_pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""
    generators = {
        "LITERAL": chr,
        "NOT_LITERAL": lambda _: "x",
        "RANGE": lambda bounds: chr(rng.randint(*bounds)),
        "IN": lambda members: generate_matching_text([rng.choice(members)], rng),
        "BRANCH": lambda value: generate_matching_text(rng.choice(value[1]), rng),
        "MAX_REPEAT": lambda value: generate_matching_text(value[2], rng)
        * rng.randint(value[0], 1),
    }
    return "".join(generators[opcode.name](value) for opcode, value in parsed_pattern)


def reference_scan(text: str, signatures) -> list[tuple]:
    """Match every signature against normalized text without a prefilter and resolve overlaps pairwise."""
    spans = [
        (
            text.count(" ", 0, match.start()),
            text.count(" ", 0, match.end()) + 1,
            signature_index,
        )
        for signature_index, signature in enumerate(signatures)
        for match in re.finditer(f"(?<![^ ])(?:{signature.pattern})(?![^ ])", text)
    ]
    unanchored = [span for span in spans if not signatures[span[2]].anchored]
    outermost = [
        a
        for a in unanchored
        if not any(
            b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b < a)
            for b in unanchored
        )
    ]
    highest_priority = [
        a
        for a in outermost
        if not any(b[2] < a[2] and a[0] < b[1] and b[0] < a[1] for b in outermost)
    ]
    return sorted(highest_priority + [span for span in spans if span not in unanchored])


def assert_matches_reference(spark, texts: list[str], signatures) -> None:
    rows = sorted(
        scan_licenses(documents(spark, enumerate(texts)), signatures).collect()
    )
    assert [[detection[:3] for detection in row.detections] for row in rows] == [
        reference_scan(text, signatures) for text in texts
    ]


def test_anchor_columns_match_sql_and_notices_are_labeled(spark, medium_dir, tmp_path):
    rows = [
        *read_sample_texts(medium_dir),
        *enumerate(NOTICES, start=-100),
        (-1, "an MIT_License; " * 20_000),
    ]
    data_dir = write_data_dir(tmp_path, documents=documents(spark, rows))
    labeled_df = queries.label_licenses(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas",
        labeled_df._jdf.queryExecution().executedPlan().toString(),
    )
    result = labeled_df.toArrow().sort_by("doc_id")
    expected = run_sql(queries_sql.LICENSE_ANCHORS_SQL, data_dir, "documents")
    assert_same_rows(result.select(expected.column_names), expected)
    assert result["labels"].to_pylist()[: len(NOTICES)] == list(NOTICES.values())
    assert all(
        (0 < row["score"] <= 1) if row["labels"] else row["score"] == 0
        for row in result.to_pylist()
    )


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(5)
    examples = [
        (signature, generate_matching_text(regex_parser.parse(signature.pattern), rng))
        for signature in SIGNATURES
        for _ in range(12)
    ]
    assert len(SIGNATURES) > 200
    assert [
        (signature, text)
        for signature, text in examples
        if signature.keyword not in text.split()
    ] == []
    assert_matches_reference(
        spark,
        [f"{text} {rng.choice(examples)[1]}" for _, text in examples[::6]],
        SIGNATURES,
    )


def test_resolves_dense_overlaps_by_containment_and_priority(spark):
    rng = random.Random(6)
    patterns = ["a b", "b c", "a(?: a)+", "c a b", "b", "c(?: [ab])? c", "a b"]
    signatures = [
        Signature(pattern, pattern[0], pattern, 0.5, anchored=pattern == "b")
        for pattern in patterns
    ]
    assert_matches_reference(
        spark, [" ".join(rng.choices("abc", k=25)) for _ in range(150)], signatures
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(1, "mit license"), (1, "mit license"), (None, None), (None, "")]
    result_df = (
        scan_licenses(documents(spark, rows))
        .orderBy("doc_id")
        .select("doc_id", "n_words", "detections.start")
    )
    assert result_df.collect() == [(None, 0, [])] * 2 + [(1, 2, [0, 0])] * 2
    assert scan_licenses(documents(spark, [])).collect() == []
