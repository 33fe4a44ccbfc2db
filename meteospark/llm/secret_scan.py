"""Detect secrets in text using three fixed patterns and a token efficiency heuristic.

A BPE tokenizer averages several characters per token on human-written text, but little more than one on random
strings. A long run of key-like characters with few characters per token is therefore flagged as a secret, unless it
matches a known digest or identifier format, which is random but harmless.

Scanning and redaction are map-only operations and require no shuffle.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from meteospark.llm.tasks import map_slices, select_texts
from meteospark.llm.vocabularies import read_vocabulary

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Maps each kind to a pattern whose capture group is the secret, and the minimum length of that group.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}

_CANDIDATE = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")

# Every kind of secret contains a match. Arrow evaluates this in linear time, so clean texts never reach Python.
_PREFILTER_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]|[a-z0-9+/_-]{20}"""
)

_HEX_DIGEST = "|".join(f"[0-9a-f]{{{digits}}}" for digits in (32, 40, 56, 64, 96, 128))
_ALLOWLIST_PATTERN = re.compile(
    rf"""
      (?i: (?<![a-z0-9]) (?:0x)? (?:{_HEX_DIGEST}) (?![a-z0-9]) )   # MD5, SHA-1 and SHA-2
    | (?i: [0-9a-f]{{8}} (?:-[0-9a-f]{{4}}){{3}} -[0-9a-f]{{12}} )  # UUID
    | ^(?:md5|sha(?:1|256|384|512))-                                # subresource integrity
    | ^[0-7][0-9A-HJKMNP-TV-Z]{{25}}$                               # ULID
    | ^(?:Qm[1-9A-HJ-NP-Za-km-z]{{44}}|bafy[a-z2-7]{{55}})$         # IPFS content id
    | ^[0-9+/_TZ-]+$                                                # numbers, dates and times
    """,
    re.VERBOSE,
)
_ALLOWLIST_PREFIX_PATTERN = re.compile(
    r"(?ai)\b(?:base64,|(?:checksum|commit|digest|etag|fingerprint|hash|md5|revision|sha-?\d+|uuid)(?:sum)?\W{1,4})\Z"
)
_LOOKBEHIND_CHARS = 24

_PARTS = re.compile("[A-Za-z0-9]+")
_CLASS_RUNS = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

# These thresholds rule out codes made of short fields, plain words, and padding that repeats a few tokens.
_MIN_RANDOM_PART_LENGTH = 10
_MIN_CLASS_CHANGES = 2
_MIN_DISTINCT_TOKENS = 8

_MIN_VOWEL_RATIO = 0.25
_CHUNK_CHARS = 512

# Pre-tokenization regex used by the public 50k vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)


class Span(NamedTuple):
    """A finding's code point range ``[start, end)`` in a text, and the offset where the secret value starts."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(docs: DataFrame, ranks_path: str, max_ratio: float = 1.9) -> DataFrame:
    """Return ``doc_id`` and ``spans`` of ``(kind, start, end, value_start)`` for each ``(doc_id, text)`` row.

    ``ranks_path`` is a tiktoken rank file. The kinds are ``assign`` (a password, secret, token or API key with its
    assigned value), ``access`` (an access key id), ``hex`` (24 or more lowercase hex digits) and ``random`` (at most
    ``max_ratio`` characters per token, and not inside another span). Spans are sorted by start, then by kind.

    Each text is scanned in full; null or empty texts have no spans. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    ranks = read_vocabulary(ranks_path)

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans_by_row = {
            row_idx: spans
            for row_idx, _, spans in _scan(batch["text"], ranks, max_ratio)
        }
        spans = pa.array(
            [spans_by_row.get(row_idx, []) for row_idx in range(len(batch))],
            _SPANS_TYPE,
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    schema = "doc_id long, spans array<struct<kind string, start long, end long, value_start long>>"
    return map_slices(select_texts(docs), scan_batch, schema)


def redact_secrets(
    docs: DataFrame, ranks_path: str, max_ratio: float = 1.9, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each value that ``find_secrets`` detects in ``text`` with ``mask``, preserving all other columns.

    Overlapping values are replaced by a single mask. Texts without secrets, including nulls, are unchanged.
    """
    ranks = read_vocabulary(ranks_path)

    def redact_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"]
        masked = {
            row_idx: _mask_spans(text, spans, mask)
            for row_idx, text, spans in _scan(texts, ranks, max_ratio)
        }
        is_masked = pa.array(np.isin(np.arange(len(batch)), list(masked)))
        texts = pc.replace_with_mask(
            texts, is_masked, pa.array(masked.values(), texts.type)
        )
        return batch.set_column(
            batch.schema.get_field_index("text"), batch.field("text"), texts
        )

    return map_slices(docs, redact_batch, docs.schema)


def _scan(
    texts: pa.Array, ranks: str, max_ratio: float
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans of each text that contains a secret."""
    passes_prefilter = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
        False
    )
    for row_idx in pc.indices_nonzero(passes_prefilter).to_pylist():
        text = texts[row_idx].as_py()
        if spans := _find_spans(text, _get_encoding(ranks), max_ratio):
            yield row_idx, text, spans


def _find_spans(text: str, encoding: tiktoken.Encoding, max_ratio: float) -> list[Span]:
    spans = [
        Span(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.start : span.end] = True
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        should_skip = covered[start:end].all() or _ALLOWLIST_PREFIX_PATTERN.search(
            text, max(start - _LOOKBEHIND_CHARS, 0), start
        )
        if not should_skip and _is_random(match[0], encoding, max_ratio):
            spans.append(Span("random", start, end, start))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _is_random(candidate: str, encoding: tiktoken.Encoding, max_ratio: float) -> bool:
    """Check for low token efficiency. Separators are excluded because they cost a token each even in paths and names."""
    parts = _PARTS.findall(candidate)
    if (
        _ALLOWLIST_PATTERN.search(candidate)
        or max(map(len, parts), default=0) < _MIN_RANDOM_PART_LENGTH
    ):
        return False
    if sum(len(_CLASS_RUNS.findall(part)) - 1 for part in parts) < _MIN_CLASS_CHANGES:
        # Rare and all-caps words also tokenize poorly, but have a higher vowel ratio than random letters.
        if sum(map(candidate.lower().count, "aeiou")) >= _MIN_VOWEL_RATIO * len(
            candidate
        ):
            return False
        parts = [part.lower() for part in parts]
    # BPE merging is quadratic in word length, so tokenize very long words in chunks.
    chunks = [
        part[i : i + _CHUNK_CHARS]
        for part in parts
        for i in range(0, len(part), _CHUNK_CHARS)
    ]
    tokens = [token for chunk in chunks for token in encoding.encode_ordinary(chunk)]
    return len(set(tokens)) >= _MIN_DISTINCT_TOKENS and sum(
        map(len, parts)
    ) <= max_ratio * len(tokens)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_segments, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            unmasked_segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_segments, text[cursor:]])


@lru_cache(1)
def _get_encoding(ranks: str) -> tiktoken.Encoding:
    token_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, ranks.strip().splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )
