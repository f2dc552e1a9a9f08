"""Extract an HTML page's visible text as lines annotated with their markup context."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block tags start a new line, void tags have no end tag, and optional-end tags implicitly close an
# open element of the same type.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())

# Elements whose content is never rendered as text.
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe "
    "widget".split()
)

# Markers of layout or topic classes that are not boilerplate, such as has-sidebar or tag-social.
LAYOUT_WORDS = frozenset("has no with".split())
TOPIC_PREFIXES = ("category-", "tag-")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Content levels: how explicitly the markup declares an element to be the page's content.
UNDECLARED, MAIN, ARTICLE = range(3)

_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    """A line of visible text. ``path`` is a hash of the enclosing blocks' tags and classes."""

    text: str
    path: int
    declared: int
    is_furniture: bool
    mostly_links: bool


class _Element(NamedTuple):
    tag: str
    path: int = 0
    declared: int = UNDECLARED
    invisible: bool = False
    furniture: frozenset[str] = frozenset()
    link: bool = False
    code: bool = False


def extract_text_lines(html: str) -> list[Line]:
    """Return a page's text blocks in document order, excluding hidden ones.

    Character references are decoded and whitespace is collapsed to single spaces. Unclosed and
    unmatched tags are tolerated.
    """
    parser = _LineParser()
    # The standard parser may raise on unknown marked sections; browsers skip them.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._stack = [_Element("")]
        self._open: Counter[str] = Counter()
        # Keyed by whether the text is boilerplate, since an inline ad can appear in a paragraph.
        self._texts: dict[bool, list[str]] = {}
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._close("p")
        if tag in OPTIONAL_END_TAGS and self._stack[-1].tag == tag:
            self._close(tag)
        if tag not in VOID_TAGS:
            self._stack.append(_build_child_element(self._stack[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.invisible:
            self._texts.setdefault(bool(element.furniture), []).append(data)
            if element.link and not element.furniture:
                self._link_chars += len(data.strip())

    def end_line(self) -> None:
        path = self._stack[-1].path
        content_level = self._stack[-1].declared
        for is_boilerplate, fragments in self._texts.items():
            if text := " ".join("".join(fragments).split()):
                mostly_links = 2 * self._link_chars > len(text)
                self.lines.append(
                    Line(text, path, content_level, is_boilerplate, mostly_links)
                )
        self._texts, self._link_chars = {}, 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_line()
            self._open[self._stack.pop().tag] -= 1


def _build_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    """Build a child element's state. ``furniture`` holds the boilerplate markers that apply."""
    role, classes, style = (
        attributes.get(name) or "" for name in ("role", "class", "style")
    )
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    content_level = (
        ARTICLE if is_article else MAIN if "main" in (tag, role) else UNDECLARED
    )

    marker = (
        tag if tag in BOILERPLATE_TAGS else role if role in BOILERPLATE_ROLES else ""
    )
    # Skip classes inside code (syntax highlighting) and article heading ids (they repeat the text).
    if attributes and not (
        marker or parent.code or tag in ("html", "body") or content_level == MAIN
    ):
        is_article_heading = tag in HEADING_TAGS and parent.declared == ARTICLE
        marker = _find_boilerplate_word(
            classes if is_article_heading else f"{classes} {attributes.get('id') or ''}"
        )
    inherited_markers = _inherited_boilerplate(parent, tag, content_level)

    is_hidden = (
        "hidden" in attributes or "display:none" in style.replace(" ", "").lower()
    )
    path_segment = f"{tag}.{classes}".encode(errors="replace")
    return _Element(
        tag,
        zlib.crc32(path_segment, parent.path) if tag in BLOCK_TAGS else parent.path,
        max(parent.declared, content_level),
        parent.invisible or is_hidden or tag in INVISIBLE_TAGS,
        inherited_markers | {marker} if marker else inherited_markers,
        parent.link or tag == "a",
        parent.code or tag in ("code", "pre"),
    )


def _inherited_boilerplate(
    parent: _Element, tag: str, content_level: int
) -> frozenset[str]:
    """Return the boilerplate markers an element inherits from ``parent``.

    Main content inherits none, an article ignores an enclosing form, and an article's headline
    ignores an enclosing header.
    """
    if content_level == MAIN:
        return frozenset()
    if content_level == ARTICLE:
        return parent.furniture - {"form"}
    if tag == "h1" and parent.declared:
        return parent.furniture - {"header"}
    return parent.furniture


def _find_boilerplate_word(names: str) -> str:
    """Return a boilerplate keyword from the class names, if any; ``has-sidebar`` doesn't match."""
    for name in names.split():
        words = [word.lower() for word in _WORD_PATTERN.findall(name)]
        matches = BOILERPLATE_WORDS.intersection(words)
        if (
            matches
            and LAYOUT_WORDS.isdisjoint(words)
            and not name.startswith(TOPIC_PREFIXES)
        ):
            return min(matches)
    return ""
