"""Parse HTML pages into flattened trees of block elements, with visible text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Block-level tags, grouped into the families that the model uses as features.
TAG_FAMILIES = {
    "root": "",
    "box": "div center details summary address hgroup fieldset",
    "section": "section",
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 legend",
    "list": "ul ol dl",
    "item": "li dt dd",
    "quote": "blockquote pre",
    "figure": "figure figcaption",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
}
# Keywords in class, id and role attributes, grouped by cue. Only the first cue indicates main text.
CUE_KEYWORDS = {
    "content": "content article post entry story main text body prose",
    "navigation": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip toc",
    "header": "header masthead topbar logo",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "sidebar side aside widget widgets rail complementary",
    "notice": "cookie cookies consent gdpr notice alert popup modal banner disclaimer dialog overlay paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "comment": "comment comments reply replies respond responses discussion disqus",
    "related": "related recommended popular trending teaser share sharing social tags byline meta author",
    "form": "newsletter subscribe subscription signup login search",
}
SKIPPED_TAGS = frozenset(
    "script style title template noscript noframes iframe object svg canvas video audio select textarea button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_BOILERPLATE_TAGS = frozenset({"label", "time", "small"})
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Training label ("1" or "0") marking whether an element's text is main text. Never used as a feature.
LABEL_ATTRIBUTE = "data-main-text"

TAG_TO_FAMILY = {
    tag: index
    for index, tags in enumerate(TAG_FAMILIES.values())
    for tag in tags.split()
}
WORD_TO_CUE_BIT = {
    word: 1 << index
    for index, words in enumerate(CUE_KEYWORDS.values())
    for word in words.split()
}
ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Nodes(NamedTuple):
    """Nodes of a batch of pages, in document order. The subtree of node ``i`` spans indices ``[i, end[i])``."""

    page: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    family: np.ndarray
    cues: np.ndarray
    is_main: np.ndarray
    characters: np.ndarray
    linked: np.ndarray
    furniture: np.ndarray
    stops: np.ndarray
    inline_tags: np.ndarray
    end: np.ndarray
    texts: list[str]


class Element(NamedTuple):
    """An open element and the flags its text inherits. For inline elements, ``node`` is the enclosing block's index."""

    tag: str
    node: int
    is_block: bool = True
    hidden: bool = False
    linked: bool = False
    furniture: bool = False
    is_main: bool = False


def parse_pages(pages: Iterable[str]) -> Nodes:
    """Parse pages, tolerating malformed HTML. Each text block is a child of its element and inherits its family."""
    rows, ends, texts = [], [], []
    for page_index, html in enumerate(pages):
        builder = _TreeBuilder(page_index, rows, ends, texts)
        builder.feed(html)
        builder.close()
    return Nodes(*np.array(rows, np.int32).T.copy(), np.array(ends, np.int32), texts)


class _TreeBuilder(HTMLParser):
    """HTML parser that appends the nodes of one page to shared lists."""

    def __init__(self, page: int, rows: list[tuple], ends: list[int], texts: list[str]):
        super().__init__()
        self._page = page
        self._rows = rows
        self._ends = ends
        self._texts = texts
        self._open = [
            Element(
                "", self._add_node((page, len(rows), 0, 0, 0, 0, 0, 0, 0, 0, 0), "")
            )
        ]
        self._blocks, self._open_tags = [0], Counter()
        self._pending = []
        self._linked = 0
        self._furniture = 0
        self._inline_tags = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open[-1].hidden:
                self._end_text()
            return
        family = TAG_TO_FAMILY.get(tag, 1 if "-" in tag else 0)
        if family:
            self._end_text()
            self._end_implied(tag)
        _, node, _, is_hidden, is_link, is_boilerplate, is_main = self._open[-1]
        cues = 0
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                for word in ATTRIBUTE_WORD.findall(value):
                    cues |= WORD_TO_CUE_BIT.get(word.lower(), 0)
            elif name == LABEL_ATTRIBUTE:
                is_main = value == "1"
            elif (
                name == "hidden"
                or name == "style"
                and INVISIBLE_STYLE.search(value or "")
            ):
                is_hidden = True
        if family:
            node = self._add_node(
                (self._page, node, len(self._blocks), family, cues, 0, 0, 0, 0, 0, 0),
                "",
            )
            self._blocks.append(len(self._open))
        else:
            self._inline_tags += 1
            is_boilerplate = (
                is_boilerplate or cues > 1 or tag in INLINE_BOILERPLATE_TAGS
            )
        is_hidden = is_hidden or tag in SKIPPED_TAGS
        is_link = is_link or tag == "a"
        self._open.append(
            Element(tag, node, family > 0, is_hidden, is_link, is_boilerplate, is_main)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        # The end tag of a formatting element must not close the block it appears in.
        stop_level = (
            0
            if tag in TAG_TO_FAMILY or tag in SKIPPED_TAGS or tag == "a" or "-" in tag
            else self._blocks[-1]
        )
        for level in range(len(self._open) - 1, stop_level, -1):
            if self._open[level].tag == tag:
                self._end_from(level)
                return

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.hidden:
            self._pending.append(data)
            self._linked += len(data) * current.linked
            self._furniture += len(data) * current.furniture

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. Some versions of the base class reject it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_from(0)

    def _add_node(self, row: tuple, text: str) -> int:
        self._rows.append(row)
        self._ends.append(len(self._rows))
        self._texts.append(text)
        return len(self._rows) - 1

    def _end_text(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            current, length = self._open[-1], len(text)
            family = TAG_TO_FAMILY.get(self._open[self._blocks[-1]].tag, 1)
            punct_count = (
                text.count(".") + text.count(",") + text.count("。") + text.count("，")
            )
            counts = (
                length,
                min(self._linked, length),
                min(self._furniture, length),
                punct_count,
                self._inline_tags,
            )
            self._add_node(
                (
                    self._page,
                    current.node,
                    len(self._blocks),
                    family,
                    0,
                    current.is_main,
                    *counts,
                ),
                text,
            )
        self._pending, self._linked, self._furniture, self._inline_tags = [], 0, 0, 0

    def _end_implied(self, tag: str) -> None:
        if self._open[self._blocks[-1]].tag == "p":
            self._end_from(self._blocks[-1])
        if tag in IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = IMPLIED_END_TAGS[tag]
            for level in (
                reversed(self._blocks)
                if any(self._open_tags[name] for name in tags_to_close)
                else ()
            ):
                if self._open[level].tag in boundary_tags:
                    return
                if self._open[level].tag in tags_to_close:
                    self._end_from(level)
                    return

    def _end_from(self, level: int) -> None:
        while len(self._open) > level:
            if self._open[-1].is_block:
                self._end_text()
                self._ends[self._open[-1].node] = len(self._rows)
                self._blocks.pop()
            self._open_tags[self._open.pop().tag] -= 1
