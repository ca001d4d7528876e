"""Extract the main text of web pages by removing boilerplate subtrees repeated across a host.

A subtree can match by content (`wording`), like a copyright line, or only by structure (`shape`),
like a rotating ad slot. Articles share structure too, so a structural match counts as template
only if it rarely contains a page's body text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    when,
)

from tickerloom.llm.batches import map_texts
from tickerloom.llm.joins import look_up
from tickerloom.llm.page_article import find_article, select_content_by_markup
from tickerloom.llm.page_outline import parse_outline, uncovered_indices
from tickerloom.storage.scratch import keeping_result_only, stage

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_HASH_COLUMNS = ("frame_wordings", "article_wordings", "frame_shapes", "article_shapes")
_SUBTREES_SCHEMA = "host string, article binary, " + ", ".join(
    f"{name} array<long>" for name in _HASH_COLUMNS
)
_TEXTS_SCHEMA = "page_id long, url string, text string, n_template_blocks long"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a host's template.

    A subtree must appear on at least `min_pages` pages and `min_share` of the host's pages.
    `min_share` is low because menus and ads rotate. Articles can quote each other, so a content
    match containing body text must reach `min_prose_share`. A structural match may be part of the
    article on at most `max_article_share` of its pages. Pages with the same article count once.
    """

    min_pages: int = 5
    min_share: float = 0.005
    min_prose_share: float = 0.8
    max_article_share: float = 0.25


@keeping_result_only
def find_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return the template hashes (`subtrees`) and page count (`load`) per `host` with a template.

    The hash list stays small regardless of page count: its length is bounded by the mean number
    of subtrees per page divided by the minimum share.
    """
    articles = stage(
        map_texts(
            _with_hosts(pages).dropna(subset="host"),
            _extract_page_subtrees,
            _SUBTREES_SCHEMA,
        )
        .groupBy("host", "article")
        .agg(F.min(struct(*_HASH_COLUMNS)).alias("page"), count("*").alias("copies"))
        .select("host", "page.*", "copies"),
        "page-subtrees",
    )
    hosts = articles.groupBy("host").agg(
        count("*").alias("n_articles"), F.sum("copies").alias("n_pages")
    )
    hosts = stage(hosts.withColumn("load", col("n_articles")), "hosts")
    stack_args = ", ".join(
        f"{'shapes' in name}, {'article' in name}, {name}" for name in _HASH_COLUMNS
    )
    candidates = (
        articles.selectExpr(
            "host", f"stack(4, {stack_args}) AS (is_shape, in_article, hashes)"
        )
        .withColumn("subtree", explode("hashes"))
        .groupBy("host", "subtree", "is_shape")
        .agg(count("*").alias("n"), expr("avg(int(in_article)) AS article_share"))
        .filter(col("n") >= rule.min_pages)
        .filter(f"NOT is_shape OR article_share <= {rule.max_article_share}")
    )
    cutoff = when(col("article_share") >= 0.5, rule.min_prose_share).otherwise(
        rule.min_share
    )
    return (
        look_up(candidates, hosts, ["host"], ["subtree"])
        .filter(col("n") / col("n_articles") >= cutoff)
        .groupBy("host")
        .agg(collect_list("subtree").alias("subtrees"), F.max("n_pages").alias("load"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, use_markup: bool = True
) -> DataFrame:
    """Extract `text` and `n_template_blocks` from each page's `html`, keeping `page_id` and `url`.

    Subtrees in `templates` (default: `find_templates(pages)`) are removed, but article content is
    never removed on a structural match alone. Frequency counts miss boilerplate on hosts with few
    pages, so `use_markup` also removes anything the markup places outside the article. Remaining
    blocks are joined with newlines, with HTML entities decoded and whitespace collapsed.

    Pages are parsed in full regardless of length or depth, and null or empty HTML yields empty
    text. A page with a null `url` has no host and therefore no template. Every input row produces
    an output row, including duplicates and rows with null IDs. Other columns are ignored, and
    empty input returns no rows.
    """

    def extract_page(html: str | None, template: set[int]) -> tuple[str, int]:
        page = parse_outline(html)
        blocks = page.blocks
        _, core, prose = find_article(blocks, range(len(blocks)), use_markup)
        template_spans = [
            span
            for structure, content, span in page.subtrees
            if content in template
            or (structure in template and not _has_any(span, core, prose))
        ]
        remaining = uncovered_indices(len(blocks), template_spans)
        if use_markup:
            texts = [
                blocks[i].unmarked for i in select_content_by_markup(page, remaining)
            ]
        else:
            texts = [blocks[i].text for i in remaining]
        return "\n".join(filter(None, texts)), len(blocks) - len(remaining)

    def extract_batch(batch: pa.RecordBatch) -> list:
        hosts = batch["host"].to_pylist()
        rows = {host: row for row, host in enumerate(hosts)}
        host_templates = {
            host: set(batch["subtrees"][i].as_py() or ()) for host, i in rows.items()
        }
        results = map(
            extract_page, batch["text"].to_pylist(), map(host_templates.get, hosts)
        )
        return [batch["page_id"], batch["url"], *map(list, zip(*results))]

    templates = find_templates(pages) if templates is None else templates
    joined = look_up(
        _with_hosts(pages), templates, ["host"], ["page_id"], size("subtrees")
    )
    return map_texts(joined, extract_batch, _TEXTS_SCHEMA)


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    host = nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))
    html = col("html").cast("string")
    return pages.select(
        col("page_id").cast("long"), url, host.alias("host"), html.alias("text")
    )


def _extract_page_subtrees(batch: pa.RecordBatch) -> list:
    page_hashes = map(_compute_page_hashes, batch["text"].to_pylist())
    return [batch["host"], *map(list, zip(*page_hashes))]


def _compute_page_hashes(html: str | None) -> tuple:
    """Return a digest of the page's body text, followed by its `_HASH_COLUMNS` values."""
    blocks, subtrees, _ = parse_outline(html)
    body_indices, core, prose = find_article(
        blocks, range(len(blocks)), use_markup=False
    )
    content_hashes = {node.wording for node in subtrees if _has_any(node.blocks, prose)}
    structure_hashes = {
        node.shape for node in subtrees if _has_any(node.blocks, core, prose)
    }
    return (
        xxhash.xxh3_128_digest(
            "\n".join(blocks[i].text for i in body_indices).encode()
        ),
        sorted({node.wording for node in subtrees} - content_hashes),
        sorted(content_hashes),
        sorted({node.shape for node in subtrees} - structure_hashes),
        sorted(structure_hashes),
    )


def _has_any(span: range, *sorted_index_lists: Sequence[int]) -> bool:
    for indices in sorted_index_lists:
        pos = bisect_left(indices, span.start)
        if pos < len(indices) and indices[pos] < span.stop:
            return True
    return False
