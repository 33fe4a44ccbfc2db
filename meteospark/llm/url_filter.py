"""Judge URLs by allow and block rules, looking their host suffixes and path prefixes up by hash.

Each URL expands into the expressions (a host suffix followed by a path prefix) that a rule could equal. They meet the
rules in an equi-join on a short prefix of their SHA-256. The full digest then confirms a hit, and the longest
confirmed rule wins. The rule table may be of any size: it is broadcast only if it is small enough, and otherwise a
hot expression such as ``com/`` is split over many tasks. All of it runs in built-in functions.

URLs that agree as far as the longest rules reach have the same expressions, so they are merged on the map side and
looked up once. A busy site or a flood of repeated rows thus costs one lookup, and its rows are never gathered.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize

ALLOW, BLOCK = "allow", "block"

# The most labels that a domain name can have, and the longest URL that browsers commonly take.
MAX_RULE_LABELS, MAX_RULE_PATH = 127, 2048

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_digits: int = 8
) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, the winning ``rule`` and the ``verdict`` for each ``(page_id, url)``.

    A rule ``(host, path, action)`` fits its host and all subdomains if the URL's path starts with its own. The rule
    with the longest host and path together wins; on a tie the longer host does, and then a block. Without a rule,
    ``rule`` is null and the verdict is ``default``. ``prefix_digits`` hexadecimal digits make the join key.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased. A null URL, or one without
    ``://``, has an empty host and path. Repeated rows and null ids each get their row, other columns are ignored, and
    either table may be empty. Rules with a null, an empty host, a path that does not start with a slash or another
    action than allow and block are ignored; an empty path fits every path.
    """
    rules = _filter_valid_rules(rules)
    # Only the lengths that some rule has are tried, so a URL with thousands of labels or slashes costs no more.
    shapes = rules.select(
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")
    ).distinct()
    shapes = shapes.head(MAX_RULE_LABELS * (MAX_RULE_PATH + 1) + 1)
    if any(
        labels > MAX_RULE_LABELS or length > MAX_RULE_PATH for labels, length in shapes
    ):
        raise ValueError(
            f"a rule may have at most {MAX_RULE_LABELS} labels and a path of {MAX_RULE_PATH} characters"
        )

    rule = F.concat("host", "path")
    entry = F.struct(
        F.length(rule),
        F.length("host"),
        "action",
        rule.alias("rule"),
        F.sha2(rule, 256).alias("digest"),
    )
    buckets = rules.groupBy(_hash_prefix(entry["digest"], prefix_digits)).agg(
        F.collect_set(entry).alias("rules")
    )

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    labels, lengths = map(list, zip(*sorted(shapes) or [(1, 0)]))
    stem = {
        "site": _host_suffix(F.col("host"), F.lit(max(labels))),
        "section": F.left("path", F.lit(max(lengths))),
    }
    stemmed = urls.withColumns(stem)
    expanded = (
        stemmed.select(*stem)
        .distinct()
        .withColumn("expression", F.explode(_build_lookup_expressions(labels, lengths)))
    )
    hashed = expanded.withColumn("digest", F.sha2("expression", 256))
    hits = lookup_join(
        hashed.select("*", _hash_prefix(F.col("digest"), prefix_digits)),
        materialize(buckets),
        "prefix",
    )

    confirmed = F.array_max(
        F.filter("rules", lambda candidate: candidate["digest"] == F.col("digest"))
    )
    winners = (
        hits.groupBy(*stem)
        .agg(F.max(confirmed).alias("winner"))
        .filter("winner IS NOT NULL")
    )
    judged = lookup_join(
        stemmed,
        materialize(winners.select(*stem, "winner.rule", "winner.action")),
        *stem,
        how="left",
    )
    return judged.select(
        *urls.columns, "rule", F.coalesce("action", F.lit(default)).alias("verdict")
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(_lower_ascii(F.col("host")).alias("host"), "path", "action")
    has_host = (F.col("host") != "") & ~F.col("host").contains("/")
    return rules.filter(
        has_host
        & F.substring("path", 1, 1).isin("", "/")
        & F.col("action").isin(ALLOW, BLOCK)
    )


def _build_lookup_expressions(labels: list[int], lengths: list[int]) -> Column:
    def expression(count: Column, length: Column) -> Column:
        return F.concat(_host_suffix(F.col("site"), count), F.left("section", length))

    return F.array_distinct(F.zip_with(F.lit(labels), F.lit(lengths), expression))


def _host_suffix(host: Column, labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -labels)


def _hash_prefix(digest: Column, digits: int) -> Column:
    return F.substring(digest, 1, digits).alias("prefix")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
