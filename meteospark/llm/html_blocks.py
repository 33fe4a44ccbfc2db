"""Parse possibly malformed HTML into text blocks annotated with their root-to-leaf tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Container tags define the page layout, and prose tags structure the text within. Only these two kinds end a block.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup legend li ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    "tfoot": {"td", "th", "tr", "tbody"},
}

# Boilerplate is identified by tag, by ARIA role, or by a keyword in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog complementary contentinfo dialog form menu menubar navigation search status toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright crumbs disclaimer discussion disqus foot footer "
    "gdpr login menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar trending "
    "widget".split()
)
# Combinations of these keywords can also name article wrappers, such as "content-sidebar-wrap".
_LAYOUT_WORDS = frozenset("ads aside footer menu nav navbar navigation sidebar".split())
_WRAPPER_WORDS = frozenset("content layout page template".split())
_HEADER_WORDS = frozenset("header masthead topbar".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Names such as "has-sidebar" or "tag-cookies" describe an element's state or metadata, not its role.
_MODIFIER_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile("<[!/?A-Za-z]")
# Python's int() rejects thousands of digits. Truncating is safe because eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of block-level tags and their classes from the root, shared by one or more elements of a page."""

    tag: str = ""
    parent: TagPath | None = None
    is_article: bool = False
    is_main: bool = False
    elements: int = 0

    @property
    def is_box(self) -> bool:
        """Whether the path ends in a layout container or is the root."""
        return self.tag in _CONTAINER_TAGS or self.parent is None


class Block(NamedTuple):
    """Whitespace-normalized text between two block-level tags, with its link density."""

    path: TagPath
    text: str
    link_share: float


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    classes: str = ""
    inner_blocks: int = 0
    chars: int = 0
    unmarked_chars: int = 0
    is_article: bool = False
    is_main: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    is_doubtful: bool = False
    in_link: bool = False
    in_article: bool = False
    holds_headline: bool = False
    holds_article: bool = False
    holds_unmarked_article: bool = False


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return a page's visible, non-boilerplate blocks in document order, and all its tag paths, parents first."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    # Drop truncated markup at the end of the page. close() would emit it as text and take quadratic time.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    _propagate_boilerplate(parser.elements)
    paths = _build_tag_paths(parser.elements)
    blocks = []
    for _, group in groupby(
        (run for run in parser.runs if not run[1].is_furniture), key=lambda run: run[0]
    ):
        _, elements, texts = zip(*group)
        if text := " ".join("".join(texts).split()):
            link_chars = sum(
                len(part.strip())
                for element, part in zip(elements, texts)
                if element.in_link
            )
            blocks.append(
                Block(paths[elements[0].block], text, min(link_chars / len(text), 1))
            )
    return blocks, list(dict.fromkeys(paths.values()))


def _build_tag_paths(elements: list[_Element]) -> dict[_Element, TagPath]:
    """Map block elements to tag paths. A classless ``div`` or ``td`` with several child blocks is keyed by position."""
    paths, path_cache = {elements[0]: TagPath()}, {}
    for index, element in enumerate(elements):
        if element.tag in _BLOCK_TAGS:
            is_column = (
                element.tag in ("div", "td")
                and not element.classes
                and element.inner_blocks > 1
            )
            parent = paths[element.parent.block]
            fields = (element.tag, parent, element.is_article, element.is_main)
            paths[element] = path_cache.setdefault(
                (*fields, index if is_column else element.classes), TagPath(*fields)
            )
            paths[element].elements += 1
    return paths


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants, clearing it on wrappers with the headline and most of the text.

    An ambiguous flag is also cleared if all of the page's articles and headlines are inside flagged elements, and this
    element contains at least one of them and more text than the unflagged part of the page.
    """
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.holds_headline |= element.holds_headline
        parent.holds_article |= element.holds_article
        if not element.is_furniture:
            parent.unmarked_chars += element.unmarked_chars
            parent.holds_unmarked_article |= element.holds_unmarked_article
    root = elements[0]
    lacks_article = not root.holds_unmarked_article
    for element in elements[1:]:
        if element.parent.is_furniture:
            element.is_furniture = True
        elif element.is_furniture:
            wraps_article = (
                lacks_article
                and element.holds_article
                and element.chars > root.unmarked_chars
            )
            if (element.holds_headline and 2 * element.chars > root.chars) or (
                element.is_doubtful and wraps_article
            ):
                element.is_furniture = False
                lacks_article &= not element.holds_unmarked_article


class _BlockParser(HTMLParser):
    """Maintains a browser-style stack of open elements and records each text run with its block number."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = _Element("")
        self._current.block = self._current
        self.elements = [self._current]
        self.runs: list[tuple[int, _Element, str]] = []
        self._open: Counter[str] = Counter()
        self._block_number = 0

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._current.chars += len(data.strip())
            self._current.unmarked_chars = self._current.chars
            self.runs.append((self._block_number, self._current, data))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            self.handle_endtag(tag)
            return
        if tag in _BLOCK_TAGS:
            while (
                (open_tag := self._current.block.tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                if self._current.is_unseen and not self._current.block.is_unseen:
                    break
                self._close(open_tag)
            self._block_number += 1
        elif tag == "a":
            self.handle_endtag(tag)
        self._current = self._element(tag, {name: value or "" for name, value in attrs})
        self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "hr") or (tag == "p" and not self._open[tag]):
            self.handle_data(" ")
        elif tag in _DOCUMENT_TAGS and self._open["title"]:
            self._close("title")
        elif self._open[tag]:
            self._close(tag)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do, instead of failing on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
            self._block_number += closed_tag in _BLOCK_TAGS

    def _element(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self._current
        role = attrs.get("role", "").lower()
        words = _extract_attribute_words(tag, attrs)
        is_header = (
            tag == "header"
            or role == "banner"
            or (tag in _CONTAINER_TAGS and not _HEADER_WORDS.isdisjoint(words))
        )
        is_page_header = (
            is_header and not parent.in_article and _ARTICLE_WORDS.isdisjoint(words)
        )
        is_hidden = (
            "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
        )

        is_article = "article" in (tag, role) or attrs.get("itemprop") == "articleBody"

        element = _Element(tag, parent, parent.block, attrs.get("class", ""))
        # Treat a nested article as a comment on the enclosing article.
        element.is_article, element.is_main = is_article and not self._open[
            "article"
        ], "main" in (tag, role)
        element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        is_named_article = tag in _CONTAINER_TAGS and not _ARTICLE_WORDS.isdisjoint(
            words
        )
        element.in_article = (
            parent.in_article or is_article or is_named_article or element.is_main
        )
        element.is_unseen = (
            parent.is_unseen or is_hidden or is_page_header or tag in _NON_TEXT_TAGS
        )
        is_explicit_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        matched_words = _BOILERPLATE_WORDS & words
        is_comment = tag == "article" and not element.is_article
        element.is_furniture = (
            (is_explicit_boilerplate or bool(matched_words)) and not element.is_main
        ) or is_comment
        has_wrapper_name = (
            matched_words <= _LAYOUT_WORDS and not _WRAPPER_WORDS.isdisjoint(words)
        )
        element.is_doubtful = (
            not matched_words
            if tag == "form"
            else has_wrapper_name and not (is_explicit_boilerplate or is_comment)
        )
        if not element.is_unseen:
            element.holds_headline = element.is_main or tag == "h1"
            element.holds_article = element.holds_headline or element.is_article
            element.holds_unmarked_article = element.holds_article or tag == "h2"
        if tag in _BLOCK_TAGS:
            parent.block.inner_blocks += 1
            element.block = element
        return element


def _extract_attribute_words(tag: str, attrs: dict[str, str]) -> set[str]:
    """Extract words from an element's classes and id, and from a container's one-word ``itemprop`` or ``aria-label``.

    Heading ids are ignored because they only repeat the heading text. Syntax-highlighted elements yield no words
    because their classes only control colouring.
    """
    names = attrs.get("class", "").split() + (
        [] if tag in HEADING_TAGS else attrs.get("id", "").split()
    )
    if tag in _CONTAINER_TAGS:
        names += filter(
            str.isalpha, (attrs.get("itemprop", ""), attrs.get("aria-label", ""))
        )
    word_sets = [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    ]
    words = set().union(
        *(word_set for word_set in word_sets if _MODIFIER_WORDS.isdisjoint(word_set))
    )
    return set() if words & {"hljs", "token"} else words
