"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

An article's paragraphs share a few root-to-leaf tag paths, which contain long, well-punctuated text. For each page:

1. Sum text length and punctuation per path and normalize by the path's block count. A thread of posts with bylines
   is down-weighted to less than a single post, so that a large number of comments cannot outweigh the article.
2. Smooth both ratios over the path tree, so that headings and lists benefit from adjacent paragraphs.
3. Multiply the smoothed ratios to get a single score.
4. Select the paths that reach a given fraction of the top score, along with the blocks that they enclose.

Pages are processed independently, so this is a map-only transformation with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from meteospark.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks
from meteospark.llm.tasks import map_slices

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")

# Smoothing kernel: ratios in a path's own region get full weight, and those in parent or child regions get this one.
_NEIGHBOUR_WEIGHT = 0.25

# Weight multiplier, applied once each for text inside an article element, a main element and a headline's region.
_ARTICLE_WEIGHT = 4

# Posts in a thread repeat one of these tags, and each has a byline: a short line that is not a sentence or title.
_POST_TAGS = frozenset({"div", "li", "section"})
_TITLE_TAGS = frozenset({"h1", "h2", "h3"})
_BYLINE = re.compile(r".{0,59}[^.!?…。！？]")
_POST_WEIGHT = 0.5

# Comment section headings in English, German, French or Spanish, with or without a count.
_COMMENT_HEADING = re.compile(
    r"(?i)(\d+ )?(reader'?s?'? |user |leser)?(comments|replies|kommentare|commentaires|comentarios)( ?\(\d+\))?:?"
    r"|\d+ (responses|thoughts|comments|replies)( (to|on) [\"“].*)?"
)

# Paths above this link density are treated as navigation menus.
_MENU_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted ``text`` for each ``(page_id, url, html)`` row.

    The text consists of the article's blocks in document order, joined by single spaces, with character references
    decoded. A lower ``threshold`` includes paths that score further below the top score.

    Each page is parsed in full, even if it is long, deeply nested or malformed. Null or empty HTML and boilerplate-only
    pages produce an empty string. Paths with tied scores are treated equally. Null ids, null URLs and duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    input_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    )
    return map_slices(
        input_df,
        partial(_extract_slice, threshold),
        "page_id long, url string, text string",
        "html",
    )


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page."""
    blocks, paths = parse_blocks(html)
    blocks = _remove_comment_sections(blocks, paths)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    blocks_by_path = {
        path: group
        for path, group in blocks_by_path.items()
        if path.tag == "h1" or not _is_menu(group)
    }
    if not blocks_by_path:
        return ""

    regions = _assign_regions(paths)
    weights = _weights(
        paths,
        {regions[path] for path in blocks_by_path if path.tag == "h1"},
        _find_post_paths(paths, blocks_by_path),
    )
    text_ratios, punct_ratios = {}, {}
    for path, group in blocks_by_path.items():
        # Dividing by the square root of the count gives the geometric mean of a path's total and its per-block mean.
        scale = weights[path] / math.sqrt(len(group))
        text_ratios[path] = scale * sum(
            len(block.text) * (1 - block.link_share) for block in group
        )
        punct_ratios[path] = scale * (
            1 + sum(len(_PUNCTUATION.findall(block.text)) for block in group)
        )
    text_ratios, punct_ratios = _smooth_ratios(text_ratios, regions), _smooth_ratios(
        punct_ratios, regions
    )

    scores = {path: text_ratios[path] * punct_ratios[path] for path in blocks_by_path}
    min_score = threshold * max(scores.values())
    content_paths = {path for path, score in scores.items() if score >= min_score}
    content_blocks = _expand_content_blocks(
        [block for block in blocks if block.path in scores],
        content_paths,
        paths,
        regions,
    )
    return " ".join(block.text for block in content_blocks)


def _extract_slice(threshold: float, pages: pa.RecordBatch) -> pa.RecordBatch:
    texts = pa.array(
        [extract_page_text(html, threshold) for html in pages["html"].to_pylist()],
        pa.string(),
    )
    return pa.record_batch(
        {"page_id": pages["page_id"], "url": pages["url"], "text": texts}
    )


def _remove_comment_sections(blocks: list[Block], paths: list[TagPath]) -> list[Block]:
    """Remove each comment section heading and the repeated containers that follow it.

    A matching heading is kept as an article topic if it is followed by plain paragraphs or by previously seen paths.
    """
    subheading_indices = (
        i
        for i, block in enumerate(blocks)
        if block.path.tag in HEADING_TAGS and block.path.tag != "h1"
    )
    comment_starts = [
        i for i in subheading_indices if _COMMENT_HEADING.fullmatch(blocks[i].text)
    ]
    if not comment_starts:
        return blocks
    containers = _find_repeated_containers(paths)
    first_seen = {}
    drop_indices = set()
    for i, block in enumerate(blocks):
        first_seen.setdefault(block.path, i)

    def is_in_thread(heading_idx: int, block_idx: int) -> bool:
        heading = blocks[heading_idx].path
        path = blocks[block_idx].path
        ends_section = path.tag in HEADING_TAGS and path.tag <= heading.tag
        return (
            containers[path] not in (None, containers[heading])
            and first_seen[path] > heading_idx
            and not ends_section
        )

    for heading_idx, next_heading_idx in pairwise([*comment_starts, len(blocks)]):
        if thread_indices := list(
            takewhile(
                partial(is_in_thread, heading_idx),
                range(heading_idx + 1, next_heading_idx),
            )
        ):
            drop_indices.update([heading_idx, *thread_indices])
    return [block for i, block in enumerate(blocks) if i not in drop_indices]


def _find_repeated_containers(paths: list[TagPath]) -> dict[TagPath, TagPath | None]:
    """Map each path to the innermost candidate post container that has siblings with the same tag, if any."""
    sibling_counts, containers = Counter(), {}
    for path in paths:
        if path.tag in _POST_TAGS or path.is_article:
            sibling_counts[path.parent, path.tag] += path.elements
    for path in paths:
        is_repeated = path.parent and sibling_counts[path.parent, path.tag] > max(
            path.parent.elements, 1
        )
        containers[path] = path if is_repeated else containers.get(path.parent)
    return containers


def _is_menu(blocks: list[Block]) -> bool:
    return (
        sum(
            len(block.text) * (block.link_share - _MENU_LINK_DENSITY)
            for block in blocks
        )
        > 0
    )


def _assign_regions(paths: list[TagPath]) -> dict[TagPath, TagPath]:
    """Map each path to its enclosing article, falling back to its innermost container."""
    regions = {}
    for path in paths:
        parent_region = regions.get(path.parent)
        regions[path] = (
            path
            if parent_region is None or (path.is_box and not parent_region.is_article)
            else parent_region
        )
    return regions


def _find_subtree_paths(paths: list[TagPath], roots: set[TagPath]) -> set[TagPath]:
    """Return ``roots`` and all of their descendant paths."""
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _find_post_paths(
    paths: list[TagPath], blocks_by_path: dict[TagPath, list[Block]]
) -> set[TagPath]:
    """Return the paths of repeated sibling elements that each have one byline."""
    repeat_roots = {}
    for path in paths:
        repeat_roots[path] = (
            repeat_roots[path.parent]
            if path.parent and path.parent.elements == path.elements
            else path
        )
    candidates = (
        path
        for path, group in blocks_by_path.items()
        if len(group) == path.elements > 1 and path.tag not in _TITLE_TAGS
    )
    with_byline = (
        repeat_roots[path]
        for path in candidates
        if all(_BYLINE.fullmatch(block.text) for block in blocks_by_path[path])
    )
    return {path for path in with_byline if path.tag in _POST_TAGS}


def _weights(
    paths: list[TagPath], headline_regions: set[TagPath], post_paths: set[TagPath]
) -> dict[TagPath, float]:
    article_paths = {path for path in paths if path.is_article}
    content_signals = [
        article_paths,
        {path for path in paths if path.is_main},
        headline_regions,
    ]
    signal_counts = Counter(
        path for roots in content_signals for path in _find_subtree_paths(paths, roots)
    )
    weights = {path: _ARTICLE_WEIGHT ** signal_counts[path] for path in paths}
    # Don't penalize thread-like structures inside an article: they may be steps or captioned images.
    for path in _find_subtree_paths(paths, post_paths) - _find_subtree_paths(
        paths, article_paths | headline_regions
    ):
        weights[path] *= _POST_WEIGHT / math.sqrt(path.elements)
    return weights


def _smooth_ratios(
    ratios: dict[TagPath, float], regions: dict[TagPath, TagPath]
) -> dict[TagPath, float]:
    region_totals, child_totals = Counter(), Counter()
    for path, ratio in ratios.items():
        region_totals[regions[path]] += ratio
        child_totals[regions.get(regions[path].parent)] += ratio
    neighbour_totals = {
        region: region_totals[regions.get(region.parent)] + child_totals[region]
        for region in region_totals
    }
    return {
        path: region_totals[regions[path]]
        + _NEIGHBOUR_WEIGHT * neighbour_totals[regions[path]]
        for path in ratios
    }


def _expand_content_blocks(
    blocks: list[Block],
    content_paths: set[TagPath],
    paths: list[TagPath],
    regions: dict[TagPath, TagPath],
) -> list[Block]:
    """Return the content blocks plus the preceding headline and any containers nested among them, such as tables."""
    content_indices = [
        i for i, block in enumerate(blocks) if block.path in content_paths
    ]
    first, last = content_indices[0], content_indices[-1]
    roots = {regions[path] for path in content_paths}
    region = regions[blocks[first].path]
    parent_region = regions.get(region.parent)
    if parent_region and not any(path.tag == "h1" for path in content_paths):
        title_tags = (
            {"h1"}
            if parent_region.parent is None or region.is_article
            else HEADING_TAGS
        )
        outer_indices = [
            i
            for i in range(first)
            if blocks[i].path.tag in title_tags
            and regions[blocks[i].path] is parent_region
        ]
        if (
            not outer_indices
            and parent_region.parent
            and blocks[first].path.tag not in HEADING_TAGS
        ):
            # The headline may be in its own container. Skip linked headlines, which hold the site name.
            unlinked_indices = (
                i
                for i in range(first)
                if blocks[i].path.tag == "h1" and not blocks[i].link_share
            )
            outer_indices = [
                i
                for i in unlinked_indices
                if regions.get(regions[blocks[i].path].parent) is parent_region
            ]
        headline_indices = (i for i in range(first) if blocks[i].path.tag == "h1")
        if inner_indices := [
            i
            for i in headline_indices
            if regions.get(regions[blocks[i].path].parent) is region
        ]:
            first = inner_indices[-1]
        elif outer_indices:
            first = outer_indices[-1]
            roots.add(parent_region if parent_region.parent else blocks[first].path)
    subtree_paths = _find_subtree_paths(paths, roots)

    def is_trailing_content(block: Block) -> bool:
        block_region = regions[block.path]
        is_next_section = (
            block_region.tag == region.tag == "section"
            and block_region.parent is region.parent
        )
        return block.path in subtree_paths and (
            block.path.tag in ("td", "pre") or block_region in roots or is_next_section
        )

    enclosed_blocks = (
        block for block in blocks[first : last + 1] if block.path in subtree_paths
    )
    return [*enclosed_blocks, *takewhile(is_trailing_content, blocks[last + 1 :])]
