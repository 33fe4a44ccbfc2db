"""Tests for secret detection and redaction. All keys and passwords here are dummy test values."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import pytest

from meteospark.llm import queries
from meteospark.llm.secret_scan import find_secrets, redact_secrets
from meteospark.llm.vocabularies import vocabulary_path
from tests.llm.helpers import documents, write_data_dir, read_sample_texts

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q8ZrT1xWv0KpL7yNc3HdJ5uB"

NON_SECRETS = [
    "123e4567-e89b-12d3-a456-426614174000",
    "D41D8CD98F00B204E9800998ECF8427E",
    f"sha256-{RANDOM_KEY}",
    f"checksum: {RANDOM_KEY}",
    f"data:image/png;base64,{RANDOM_KEY}",
    "01ARZ3NDEKTSV4RRFFQ69G5FAV",
    "AbstractSingletonProxyFactoryBean2Impl",
    "MAX_UPLOAD_SIZE_IN_MEGABYTES",
    "https://example.com/en/2024/01/15/flood-closes-2-bridges",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "12345678901234567890123",
    "xyxyxyxyxyxyxyxyxyxyxyxyxyxy",
    "-" * 80,
]


@pytest.fixture(scope="module")
def ranks() -> str:
    return vocabulary_path(queries.SECRET_RANKS)


def find_pattern_spans(text: str) -> list[str]:
    rules = (
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_pattern_spans_match_reference_without_false_positives_in_prose(
    spark, medium_dir, tmp_path
):
    rng = random.Random(7)
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "to\u212aen",
        *":= '\"😀\n",
        " = ",
        "abc",
        "AKIA",
        "A1" * 8,
        "0f" * 6,
    ]
    fuzzed_rows = [(-i, "".join(rng.choices(fragments, k=30))) for i in range(2, 500)]
    texts_by_id = dict(
        [
            *read_sample_texts(medium_dir),
            *fuzzed_rows,
            (-1, "é words " * 300_000 + "secret=hunter2"),
        ]
    )
    for row in queries.find_secret_spans(
        spark, write_data_dir(tmp_path, documents=documents(spark, texts_by_id.items()))
    ).collect():
        expected_spans = find_pattern_spans(texts_by_id.pop(row.doc_id) or "")
        expected_counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *expected_counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans
        assert row.doc_id < 0 or row.spans == ",".join(expected_spans)
    assert not texts_by_id


def test_detects_random_keys_and_ignores_non_secrets(spark, ranks):
    rng = random.Random(8)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (24, 32, 40, 64) * 10
    ]
    docs_df = documents(
        spark,
        [(i, f"ü {candidate} end") for i, candidate in enumerate(NON_SECRETS + keys)],
    )
    detected_spans = [row.spans for row in find_secrets(docs_df, ranks).collect()]
    assert [
        candidate for candidate, spans in zip(NON_SECRETS, detected_spans) if spans
    ] == []
    hits = [
        spans == [("random", 2, 2 + len(key), 2)]
        for key, spans in zip(keys, detected_spans[len(NON_SECRETS) :])
    ]
    assert sum(hits) >= 0.95 * len(keys)


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(spark, ranks):
    texts = [None, "", "plain", f'é token = "{"0f" * 20}" and {RANDOM_KEY}', "plain"]
    docs_df = documents(spark, zip([1, 2, 3, None, 3], texts))
    redacted_df = redact_secrets(docs_df, ranks, mask="#")
    assert [row.text for row in redacted_df.collect()] == [
        None,
        "",
        "plain",
        'é token = "#" and #',
        "plain",
    ]
    assert redacted_df.drop("text").collect() == docs_df.drop("text").collect()
    assert (
        redact_secrets(docs_df.limit(0), ranks).collect()
        == find_secrets(docs_df.limit(0), ranks).collect()
        == []
    )
