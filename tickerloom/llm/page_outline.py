"""Parse an HTML page into text blocks and the hashed element subtrees that span them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Element categories, as defined by the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header hr "
    "main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_GROUPING_TAGS = set(
    "blockquote dd dl figure li ol table tbody tfoot thead tr ul".split()
)
# Tags and class, id or role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related replies reply responses share sidebar social sponsor "
    "sponsored subscribe".split()
)
# Keywords that only describe the position or layout of a boilerplate element.
_LAYOUT_WORDS = set(
    "area articles bar block bottom box buttons container inline item left links list main page "
    "posts reader right section site slot stories top unit user widget wrap wrapper".split()
)
_LETTERS = re.compile("[a-z]+")
# Fast path: most tags are this simple, and matching them here avoids most of HTMLParser's overhead.
_SIMPLE_TAG_PATTERN = re.compile(r'</?([a-z][a-z0-9]*)(?: href="[^"<>]*")?>')
_SIMPLE_TAGS = _BLOCK_TAGS | set("a b br em i span strong".split())


class Subtree(NamedTuple):
    """The structure and content hashes of an element that spans `blocks`.

    `shape` hashes the tags and classes of its ancestors and subtree, so it is stable when ads
    rotate or a menu grows. `wording` also hashes its text.
    """

    shape: int
    wording: int
    blocks: range


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element that spans the text blocks from `first` to `end` (exclusive).

    Attributes:
        path: Hash of the tags and classes from the root to this element.
        holder: Nearest ancestor that is not a grouping element, such as a list or table.
        declared: Nearest enclosing article or main element, including this one.
        furniture: Nearest enclosing element marked as boilerplate, including this one.
        is_marked: Whether the markup identifies this element as boilerplate.
        is_hinted: Whether a class, id or role has a boilerplate keyword, even in a longer name.
    """

    tag: str
    parent: Element | None
    path: int
    first: int
    end: int = 0
    holder: Element | None = None
    declared: Element | None = None
    furniture: Element | None = None
    is_marked: bool = False
    is_hinted: bool = False
    contents: list[bytes] = field(default_factory=list)
    shapes: set[int] = field(default_factory=set)


class TextBlock(NamedTuple):
    """A contiguous run of text. `unmarked` excludes inline elements marked as boilerplate."""

    text: str
    unmarked: str
    element: Element
    link_chars: int


class Outline(NamedTuple):
    """A page's ordered text blocks, non-empty subtrees and boilerplate candidates (`suspects`)."""

    blocks: list[TextBlock]
    subtrees: list[Subtree]
    suspects: list[Element]


def parse_outline(html: str | None) -> Outline:
    """Parse any string as HTML, closing unclosed tags and ignoring unmatched end tags."""
    parser = _OutlineParser()
    parser.feed(html or "")
    parser.close()
    return Outline(parser.blocks, parser.subtrees, parser.suspects)


def uncovered_indices(count: int, spans: list[range]) -> list[int]:
    """Return the indices in `range(count)` that are not covered by any span."""
    indices: list[int] = []
    covered_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        indices.extend(range(covered_end, span.start))
        covered_end = max(covered_end, span.stop)
    return [*indices, *range(covered_end, count)]


def _tokenize_attributes(attributes: dict[str, str | None]) -> list[list[str]]:
    """Split each class, id and role name into lowercase words."""
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return [_LETTERS.findall(name) for name in names.lower().split()]


def _has_boilerplate_name(names: list[list[str]]) -> bool:
    """Check whether any name consists of boilerplate keywords plus optional layout keywords.

    For example, `cookie-bar` matches, but `related-work` and `with-sidebar` do not.
    """
    return any(
        set() < set(words) - _LAYOUT_WORDS <= _BOILERPLATE_WORDS for words in names
    )


class _OutlineParser(HTMLParser):
    """Streaming parser that keeps a stack of open elements, so deep or long pages never recurse."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.subtrees: list[Subtree] = []
        self.suspects: list[Element] = []
        self._block = Element("", None, 0, 0)
        self._stack: list[str] = []
        self._open: dict[str, int] = defaultdict(int)
        self._unseen_levels = self._marked_levels = 0
        self._text: list[str] = []
        self._unmarked: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(self._block.tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        self._stack.append(tag)
        self._open[tag] += 1
        if self._unseen_levels or tag in _IGNORED_TAGS or "hidden" in attributes:
            self._unseen_levels += 1
        if self._marked_levels or (
            attributes and self._is_marked_inline(tag, attributes)
        ):
            self._marked_levels += 1
        if tag in _BLOCK_TAGS:
            self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_levels:
            self._text.append(data)
            self._unmarked.append(" " if self._marked_levels else data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def parse_starttag(self, i: int) -> int:
        if (match := _SIMPLE_TAG_PATTERN.match(self.rawdata, i)) and match[
            1
        ] in _SIMPLE_TAGS:
            self.handle_starttag(match[1], [])
            return match.end()
        return super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        if (match := _SIMPLE_TAG_PATTERN.match(self.rawdata, i)) and match[
            1
        ] in _SIMPLE_TAGS:
            self.handle_endtag(match[1])
            return match.end()
        return super().parse_endtag(i)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which this parser does not need."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._stack:
            self._pop()
        self._end_block()
        self._block.end = len(self.blocks)

    def _pop(self) -> str:
        tag = self._stack.pop()
        self._open[tag] -= 1
        if self._unseen_levels:
            self._unseen_levels -= 1
        if self._marked_levels:
            self._marked_levels -= 1
        if tag in _BLOCK_TAGS:
            self._leave()
        return tag

    def _is_marked_inline(self, tag: str, attributes: dict[str, str | None]) -> bool:
        """Check whether an inline element is marked as boilerplate.

        Code listings are exempt because their `comment` class is used for syntax highlighting.
        """
        if (
            tag in _BLOCK_TAGS
            or "class" not in attributes
            or self._open["pre"]
            or self._open["code"]
        ):
            return False
        return tag != "html" and _has_boilerplate_name(_tokenize_attributes(attributes))

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._block
        is_main = tag == "main" or attributes.get("role") == "main"
        names = (
            _tokenize_attributes(attributes)
            if attributes and not is_main and tag != "body"
            else []
        )
        # Per the HTML standard, a nested article represents a comment on the outer article.
        is_comment = tag == "article" and self._open[tag] > 1
        is_marked = (
            tag in _BOILERPLATE_TAGS
            or is_comment
            or bool(names and _has_boilerplate_name(names))
        )
        # Omit secondary classes and article or section names, which vary between pages.
        primary_name = names[:1] if tag not in ("article", "section") else ()
        path_hash = xxhash.xxh64_intdigest(
            f"{tag}{primary_name}{is_marked}", parent.path
        )
        element = self._block = Element(
            tag, parent, path_hash, len(self.blocks), is_marked=is_marked
        )
        element.holder = parent.holder if parent.tag in _GROUPING_TAGS else parent
        element.declared = element if is_main or tag == "article" else parent.declared
        element.furniture = (
            element if is_marked else None if is_main else parent.furniture
        )
        if names:
            element.is_hinted = any(map(_BOILERPLATE_WORDS.intersection, names))

    def _leave(self) -> None:
        self._end_block()
        element = self._block
        self._block, element.end = element.parent, len(self.blocks)
        if span := range(element.first, element.end):
            content_hash = xxhash.xxh64_digest(
                b"\n".join(element.contents), element.path
            )
            structure_hash = (
                xxhash.xxh64_intdigest(f"{element.path}<{sum(element.shapes)}") >> 1
            )
            self._block.contents.append(content_hash)
            self._block.shapes.add(structure_hash)
            self.subtrees.append(
                Subtree(structure_hash, int.from_bytes(content_hash, signed=True), span)
            )
            if element.is_marked or element.is_hinted:
                self.suspects.append(element)

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := _collapse_whitespace(self._text):
            unmarked = (
                text
                if self._unmarked == self._text
                else _collapse_whitespace(self._unmarked)
            )
            self._block.contents.append(xxhash.xxh64_digest(text.encode()))
            self.blocks.append(TextBlock(text, unmarked, self._block, self._link_chars))
        self._text, self._unmarked, self._link_chars = [], [], 0


def _collapse_whitespace(parts: list[str]) -> str:
    text = "".join(parts)
    # Space is the only printable whitespace character, so isprintable() rules out all others.
    return (
        text.strip()
        if "  " not in text and text.isprintable()
        else " ".join(text.split())
    )
