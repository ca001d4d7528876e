"""Headline extraction from stored quote pages."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import suppress
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, when

NEWS_ELEMENT_ID = "news-table"
HTTP_OK = 200

# The HTML elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")


def extract_page_headlines(element_id: str = NEWS_ELEMENT_ID) -> Column:
    """Return the lowercase link texts in each row's news element; empty if the fetch failed."""

    @arrow_udf("array<string>")
    def page_links(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_link_texts(page.as_py(), element_id) for page in pages],
            pa.list_(pa.string()),
        )

    return page_links(when(col("status") == HTTP_OK, col("html")))


def extract_link_texts(
    html: str | None, element_id: str = NEWS_ELEMENT_ID
) -> list[str]:
    """Return the lowercase link texts in the first element with `element_id`, in page order."""
    collector = _LinkCollector(element_id)
    try:
        with suppress(_TargetElementClosed):
            collector.feed(html or "")
            # If the page is truncated in a tag or comment, `close` would emit the fragment as text.
            if not _MARKUP_START.match(collector.rawdata):
                collector.close()
    except (AssertionError, ValueError):
        return []
    return ["".join(text_parts).lower() for text_parts in collector.links]


class _TargetElementClosed(Exception):
    """Raised to stop parsing early once the target element is closed."""


class _LinkCollector(HTMLParser):
    """Collect the link texts in the target element.

    Open tags are tracked on a stack because an end tag also closes any unclosed nested elements.
    """

    def __init__(self, element_id: str) -> None:
        super().__init__()
        self.links: list[list[str]] = []
        self._element_id = element_id
        self._element_depth: int | None = None
        self._open_tags: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._open_links: list[list[str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._element_depth is None:
            if (
                next((value for name, value in attrs if name == "id"), None)
                == self._element_id
            ):
                self._element_depth = len(self._open_tags)
        elif tag == "a":
            self.links.append([])
            self._open_links.append(self.links[-1])
        self._open_tags.append(tag)
        self._open_counts[tag] += 1
        if tag in _VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag = self._open_tags.pop()
            self._open_counts[closed_tag] -= 1
            if len(self._open_tags) == self._element_depth:
                raise _TargetElementClosed
            if closed_tag == "a" and self._open_links:
                self._open_links.pop()

    def handle_data(self, data: str) -> None:
        if self._open_links and self._open_tags[-1] not in ("script", "style"):
            for text_parts in self._open_links:
                text_parts.append(data)
