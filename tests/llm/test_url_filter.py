"""Tests for URL filter verdicts against SQL and brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from meteospark.llm import queries, queries_sql
from meteospark.llm.url_filter import apply_url_rules
from meteospark.scaling.partitions import requires_shuffle
from tests.comparison import assert_same_rows
from tests.llm.helpers import write_data_dir, run_sql, read_sample_rows, table

PAGE_COLUMN_TYPES = {"page_id": pa.int64(), "url": pa.string()}
RULE_COLUMN_TYPES = dict.fromkeys(("host", "path", "action"), pa.string())

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com/",
    "http://a.com",
    "HTTP://WWW.Example.COM/en/X?q=/fr/#/es/",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/\n",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://İ.NET/es/?u=http://b.com/",
    "http://a.net?/es/",
    "x?y://.net/fr/",
    f"http://{'a.' * 20_000}net/es{'/b' * 20_000}",
]


def test_verdicts_match_sql(spark, medium_dir, tmp_path):
    rows = read_sample_rows(medium_dir, "pages", "page_id", "url") + list(
        enumerate(EDGE_CASE_URLS, start=10**6)
    )
    data_dir = write_data_dir(tmp_path, pages=table(spark, rows, **PAGE_COLUMN_TYPES))
    assert_same_rows(
        queries.classify_page_urls(spark, data_dir),
        run_sql(queries_sql.URL_VERDICTS_SQL, data_dir, "pages"),
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hash_prefix_collisions_do_not_change_verdicts(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(3)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(300)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (longest_match[0] + longest_match[1], longest_match[2])
            if longest_match
            else (None, "block")
        )
    pages_df = table(
        spark,
        [(i, f"http://{host}{path}") for i, (host, path) in enumerate(url_parts)],
        **PAGE_COLUMN_TYPES,
    )
    result_df = apply_url_rules(
        pages_df,
        table(spark, rules, **RULE_COLUMN_TYPES),
        default="block",
        prefix_digits=1,
    )
    assert result_df.orderBy("page_id").select("rule", "verdict").collect() == expected


def test_classifies_skewed_input_without_shuffle(spark):
    pages_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "1L AS page_id", "'http://a.org/x' AS url"
    )
    result_df = apply_url_rules(
        pages_df, table(spark, [("org", "/", "block")], **RULE_COLUMN_TYPES)
    )
    assert not requires_shuffle(result_df)
    assert result_df.groupBy("rule", "verdict").count().collect() == [
        ("org/", "block", 30_000)
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    pages_df = table(
        spark,
        [
            (1, "http://a.org/x"),
            (1, "http://a.org/x"),
            (None, "http://b.org"),
            (None, None),
        ],
        **PAGE_COLUMN_TYPES,
    )
    invalid_rules = [
        (None, "/", "block"),
        ("org", None, "block"),
        ("", "", "block"),
        ("or", "g/", "block"),
        ("org", "/", "?"),
    ]
    rules_df = table(
        spark,
        [*invalid_rules, ("B.org", "", "block"), ("B.org", "", "block")],
        **RULE_COLUMN_TYPES,
    )
    verdict_counts = Counter(
        apply_url_rules(pages_df, rules_df)
        .select("page_id", "rule", "verdict")
        .collect()
    )
    assert verdict_counts == {
        (1, None, "allow"): 2,
        (None, "b.org", "block"): 1,
        (None, None, "allow"): 1,
    }
    assert (
        apply_url_rules(pages_df, rules_df.limit(0)).filter("verdict = 'allow'").count()
        == 4
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
