"""Locate the main content of a page. Blocks are identified by their index in the page outline."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from tickerloom.llm.page_outline import (
    PROSE_TAGS,
    TextBlock,
    Element,
    Outline,
    uncovered_indices,
)

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LINK_DENSITY_THRESHOLD = 0.8
# Per-character weights relative to paragraph text, and the bonus for a title alongside paragraphs.
_IN_HEADING, _LOOSE, _TITLE_CHARS = 0.1, 0.25, 200
# Markup-based score multipliers. Forms are penalised less because they often wrap a whole page.
_DECLARED, _IN_FORM, _IN_FURNITURE = 4, 0.25, 0.02


class Article(NamedTuple):
    """The block indices of a page's article.

    `running` is the largest body of text, and `core` is the range spanned by its containers.
    `prose` adds headings, paragraphs and similar blocks from the title to the end of the article.
    """

    running: list[int]
    core: range
    prose: list[int]


def find_article(
    blocks: Sequence[TextBlock], candidate_indices: Sequence[int], use_markup: bool
) -> Article:
    """Locate the article by scoring each container on the text it directly holds.

    The body text comes from the top-scoring container and all containers with the same path.
    """

    def markup_multiplier(container: Element) -> float:
        if not use_markup:
            return 1
        factor = _DECLARED if container.declared else 1
        if container.furniture:
            factor *= _IN_FORM if container.furniture.tag == "form" else _IN_FURNITURE
        return factor

    containers = {
        i: _find_container(blocks[i].element)
        for i in candidate_indices
        if not _is_link_dense(blocks[i])
    }
    if not containers:
        return Article([], range(0), [])
    scores: Counter[tuple[Element, bool]] = Counter()
    for i, key in containers.items():
        weight = (
            _IN_HEADING
            if blocks[i].element.tag in _HEADINGS
            else 1 if key[1] else _LOOSE
        )
        scores[key] += weight * len(blocks[i].text)
    titles = [i for i in containers if blocks[i].element.tag == "h1"]
    with_paragraphs = {
        key for i, key in containers.items() if blocks[i].element.tag == "p"
    }
    scores.update(
        dict.fromkeys(with_paragraphs & {containers[i] for i in titles}, _TITLE_CHARS)
    )

    best, is_prose = max(
        scores, key=lambda key: scores[key] * markup_multiplier(key[0])
    )
    body = [
        i
        for i, (container, kind) in containers.items()
        if (container.path, kind) == (best.path, is_prose)
    ]
    core = _expand_span(
        range(body[0], body[-1] + 1), *(containers[body[i]][0] for i in (0, -1))
    )
    in_article = best.declared and best.declared.tag == "article"
    full_span = _expand_span(core, best.declared) if in_article else core
    start = min(
        full_span.start,
        max((i for i in titles if i < full_span.stop), default=full_span.start),
    )
    prose = [
        i for i, key in containers.items() if start <= i < full_span.stop and key[1]
    ]
    return Article(body, core, sorted({*body, *prose}))


def select_content_by_markup(
    page: Outline, candidate_indices: Sequence[int]
) -> list[int]:
    """Return the candidate block indices that remain after markup-based boilerplate removal.

    Body paragraphs are never removed, regardless of how their enclosing elements are named.
    """
    blocks = page.blocks
    body, core, _ = find_article(blocks, candidate_indices, use_markup=True)
    content_root = blocks[body[0]].element.declared if body else None
    core = _expand_span(core, content_root)
    anchor = body[0] if body and blocks[body[0]].element.tag in PROSE_TAGS else -1

    def is_boilerplate(element: Element) -> bool:
        if element.first <= anchor < element.end or _is_ancestor_or_self(
            element, content_root
        ):
            return False
        if element.first not in core:
            return True
        is_heading = element.tag == "header" and any(
            block.element.tag in _HEADINGS
            for block in blocks[element.first : element.end]
        )
        return element.is_marked and not is_heading

    boilerplate_spans = [
        range(el.first, el.end) for el in page.suspects if is_boilerplate(el)
    ]
    remaining = sorted(
        {*candidate_indices}.intersection(
            uncovered_indices(len(blocks), boilerplate_spans)
        )
    )
    if not content_root:
        return [i for i in remaining if not _is_link_dense(blocks[i])]
    title = max(
        (i for i in remaining if i < core.stop and blocks[i].element.tag == "h1"),
        default=-1,
    )
    return [i for i in remaining if i in core or i == title]


def _find_container(element: Element) -> tuple[Element, bool]:
    """Return a block's container element and whether the block has a prose tag."""
    return (element.holder, True) if element.tag in PROSE_TAGS else (element, False)


def _expand_span(span: range, *elements: Element | None) -> range:
    """Expand `span` to cover `elements`, ignoring the document root and `<body>`."""
    included = [el for el in elements if el and el.tag not in ("", "body")]
    bounds = [
        span.start,
        span.stop,
        *(i for el in included for i in (el.first, el.end)),
    ]
    return range(min(bounds), max(bounds))


def _is_ancestor_or_self(ancestor: Element, element: Element | None) -> bool:
    while element and element is not ancestor:
        element = element.parent
    return element is ancestor


def _is_link_dense(block: TextBlock) -> bool:
    return block.link_chars >= _LINK_DENSITY_THRESHOLD * len(block.text)
