"""Find licence statements with ordered signature rules, in built-in functions only.

1. A text's words are intersected with the rules' keywords, and only the rules whose keyword occurs are run.
2. Their matches become intervals of word numbers.
3. An interval inside another is suppressed, so "general public license" does not count within "lesser general
   public license". Of equal intervals, the one of the earlier rule stays.
4. Of the remaining intervals, one that overlaps that of an earlier rule is suppressed too.

Texts stay in the scan stage. The only shuffle carries a few numbers per document and per match.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.llm.license_signatures import SIGNATURES, Signature
from meteospark.llm.tasks import select_texts

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The last of these tells repeated rows apart. It differs between attempts of a task, so it never picks a partition.
_DOCUMENT_COLUMNS = ("doc_id", "n_words", "row")


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """``doc_id``, ``n_words`` and the surviving ``detections`` for each row of ``(doc_id, text)``.

    A detection has its ``start`` and ``end`` in words (from 0, without the end), its ``rule``'s place among the
    signatures, and that rule's ``label``, ``confidence`` and ``anchored``. Detections are sorted by place. Words are
    runs of letters, digits and non-ASCII characters, with A-Z lower-cased.

    The whole of each text is scanned; a null or empty one has no words and no detections. Repeated rows and null ids
    each get their row, other columns are ignored, and an empty table gives no rows.
    """
    rules = _nested_literal(
        [
            rule._asdict() | {"pattern": f" (?:{rule.pattern})(?![^ ])"}
            for rule in signatures
        ],
        "array<struct<label string, pattern string, confidence double, anchored boolean>>",
    )
    rule = rules[F.col("rule")]
    matches = _find_match_intervals(
        _prefilter_rules(select_texts(docs), signatures), rule["pattern"]
    )
    judged = _resolve_overlaps(matches.withColumn("anchored", rule["anchored"]))
    described = (rule[name].alias(name) for name in ("label", "confidence"))
    detection = F.when(
        F.col("survives"), F.struct("start", "end", "rule", *described, "anchored")
    )
    return (
        judged.groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sort_array(F.collect_list(detection)).alias("detections"))
        .drop("row")
    )


def _nested_literal(value: list | dict, schema: str) -> Column:
    """A nested literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _prefilter_rules(texts: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """One row per document and rule worth running, with the words as one ``line``; or one row without a rule."""
    by_keyword = defaultdict(list)
    for number, signature in enumerate(signatures):
        by_keyword[signature.keyword].append(number)
    gates = _nested_literal(by_keyword, "map<string, array<int>>")

    words = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )
    split = texts.select(
        "doc_id", words.alias("words"), F.monotonically_increasing_id().alias("row")
    )
    present = F.array_intersect(F.map_keys(gates), "words")
    gated = split.withColumn(
        "rules", F.flatten(F.transform(present, lambda keyword: gates[keyword]))
    )
    line = F.when(F.size("rules") > 0, F.concat(F.lit(" "), F.array_join("words", " ")))
    lines = gated.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "row",
        "rules",
        line.alias("line"),
    )
    return lines.select(
        *_DOCUMENT_COLUMNS, "line", F.explode_outer("rules").alias("rule")
    )


def _find_match_intervals(gated: DataFrame, pattern: Column) -> DataFrame:
    """One row per match. Every word of a line follows one space, so spaces count the words in and between matches."""

    def words_in(part: Column) -> Column:
        return F.octet_length(part) - F.octet_length(F.replace(part, F.lit(" ")))

    def step(gap: Column, match: Column) -> Column:
        return F.struct(words_in(gap).alias("skipped"), words_in(match).alias("length"))

    steps = F.zip_with(
        F.split("line", pattern), F.regexp_extract_all("line", pattern, 0), step
    )
    found = gated.select(
        *_DOCUMENT_COLUMNS,
        "rule",
        F.posexplode_outer(F.filter(steps, lambda it: it["length"].isNotNull())),
    )
    end = F.expr("sum(col.skipped + col.length)").over(
        Window.partitionBy(*_DOCUMENT_COLUMNS, "rule").orderBy("pos")
    )
    ends = found.repartition("doc_id", "n_words").withColumn("end", end)
    return ends.select(
        *_DOCUMENT_COLUMNS,
        "rule",
        (F.col("end") - F.col("col.length")).alias("start"),
        "end",
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Add ``survives``. Overlaps are settled word by word, so no two matches are ever paired."""
    before = Window.partitionBy(*_DOCUMENT_COLUMNS, "anchored").orderBy(
        "start", F.desc("end"), "rule"
    )
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    competes = ~F.col("anchored") & (F.coalesce(reach, F.lit(0)) < F.col("end"))
    claimed = F.when(F.col("competes"), F.sequence("start", F.col("end") - 1))
    claims = matches.withColumn("competes", competes).withColumn(
        "word", F.explode_outer(claimed)
    )
    claims = claims.withColumn(
        "winner", F.min("rule").over(Window.partitionBy(*_DOCUMENT_COLUMNS, "word"))
    )
    holds = F.col("start").isNotNull() & (
        F.col("anchored") | F.col("competes") & (F.col("winner") == F.col("rule"))
    )
    return claims.groupBy(*matches.columns).agg(F.every(holds).alias("survives"))
