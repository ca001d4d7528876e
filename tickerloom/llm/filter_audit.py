"""Measure filter overlap: what each filter removes at each step of every possible filter order.

The texts are scanned once. Each document is reduced to a bitmask of the filters it fails, so each
part of the corpus aggregates to one row per mask. Higher-order SQL functions evaluate each mask
against all orders, and the resulting arrays are summed element-wise per part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    transform,
    unhex,
)

from tickerloom.frames import derive, aggregate_by
from tickerloom.llm.joins import look_up
from tickerloom.storage.scratch import keeping_result_only, stage

# Failure condition for each filter, as a SQL predicate over `text` and `words`.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
COPY_FILTER = "E"
# Six filters have 720 permutations, and the output grows factorially.
MAX_FILTERS = 6

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A mask's contribution to a step. `own` is the current filter's bit; `earlier` holds the prior ones.
_REMOVED_CONDITION = "mask & earlier = 0 AND mask & own != 0"
_COUNT_EXPRESSIONS = {
    "kept": "IF(mask & (earlier | own) = 0, n, 0L)",
    "removed": f"IF({_REMOVED_CONDITION}, n, 0L)",
    "redundant": "IF(mask & earlier != 0 AND mask & own != 0, n, 0L)",
    "unique_fails": "IF(mask = own, n, 0L)",
    "good_lost": f"IF({_REMOVED_CONDITION}, n_good, 0L)",
    "toxic_lost": f"IF({_REMOVED_CONDITION}, n_toxic, 0L)",
}


@keeping_result_only
def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    text_filters: Mapping[str, str] = TEXT_FILTERS,
    copy_filter: str = COPY_FILTER,
    part: str = "source",
) -> DataFrame:
    """Run `audit_filter_orders` on `text_filters` plus an exact-duplicate filter, grouped by `part`.

    A document is a duplicate if a smaller `doc_id` in any part has the same text, even if that
    document is filtered out. `labels` has `doc_id`, `quality` and `toxic`; a label applies if any
    of the document's rows has the value 1.

    A null text or part is treated as an empty string, and texts are never truncated. Every row is
    counted. Rows tied on a text's minimum id are not duplicates. Rows with a null id are never
    duplicates and have no labels. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    ).withColumn("words", regexp_extract_all("text", lit(_WORD_PATTERN), 0))
    fail_flags = (
        array(*map(expr, text_filters.values())).cast("array<boolean>").alias("fails")
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    evaluated_df = stage(
        texts.select("doc_id", "part", fail_flags, digest), "filter-verdicts"
    )

    duplicates = aggregate_by(
        evaluated_df, ["digest"], {"first_id": "min(doc_id)", "load": "count(*)"}
    )
    duplicates = stage(duplicates.filter("load > 1"), "copied-texts")
    label_aggs = {
        "good": "bool_or(int(quality) = 1)",
        "toxic": "bool_or(int(toxic) = 1)",
    }
    filter_results = (
        look_up(evaluated_df, duplicates, ["digest"], ["doc_id"])
        .withColumn("fails", expr("array_append(fails, doc_id > first_id)"))
        .join(aggregate_by(labels, ["doc_id"], label_aggs), "doc_id", "left")
    )
    return audit_filter_orders(filter_results, [*text_filters, copy_filter])


def audit_filter_orders(filter_results: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return document counts per `part`, `filter_order` and `step`, including zero counts.

    `filter_results` has one row per document: `part`, `good`, `toxic` and a `fails` array with one
    flag per filter in `names`. Null flags are treated as false. The output counts the documents
    `kept` after the step, `removed` by it, `redundant` (failing it but already removed) and
    `unique_fails` (failing only this filter), plus `good_lost` and `toxic_lost` among those removed.
    `shapley` is the filter's total removals across all orders; divide it by the number of orders to
    get the Shapley value.
    """
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    filter_ids = range(len(names))
    mask_sql = " + ".join(f"IF(fails[{i}], {1 << i}, 0)" for i in filter_ids)
    count_aggs = {
        "n": "count(*)",
        "n_good": "count_if(good)",
        "n_toxic": "count_if(toxic)",
    }
    doc_masks = filter_results.selectExpr(
        "part", "good", "toxic", f"{mask_sql} AS mask"
    )
    mask_counts = aggregate_by(doc_masks, ["part", "mask"], count_aggs)

    # The permutations are a literal in the query plan, which Spark broadcasts to the tasks.
    orders_sql = _array_sql([_array_sql(order) for order in permutations(filter_ids)])
    mask_steps = derive(
        mask_counts,
        {
            "steps": f"flatten(transform({orders_sql}, each -> {_step_counts_sql('each')}))"
        },
    )
    # Each part has at most one row per mask, so the collected list stays small.
    part_steps = aggregate_by(mask_steps, ["part"], {"cells": "collect_list(steps)"})
    sum_sql = _struct_sql({name: f"a.{name} + b.{name}" for name in _COUNT_EXPRESSIONS})
    totals = part_steps.selectExpr(
        "part",
        f"{orders_sql} AS orders",
        "aggregate(slice(cells, 2, size(cells)), cells[0], "
        f"(total, cell) -> zip_with(total, cell, (a, b) -> {sum_sql})) AS steps",
    )

    removals_sql = "zip_with(steps, flatten(orders), (step, used) -> IF(used = f, step.removed, 0))"
    shapley_sql = f"transform({_array_sql(filter_ids)}, f -> aggregate({removals_sql}, 0L, (a, b) -> a + b))"
    steps_df = derive(totals, {"shares": shapley_sql}).selectExpr(
        "part", "shares", "posexplode(steps) AS (place, counts)"
    )
    order = expr(f"{orders_sql}[place DIV {len(names)}]")
    step = col("place") % len(names)
    separator = "" if all(len(name) == 1 for name in names) else ","
    order_label = array_join(transform(order, lambda i: lit(list(names))[i]), separator)
    return steps_df.select(
        "part",
        order_label.alias("filter_order"),
        (step + 1).alias("step"),
        "counts.*",
        col("shares")[order[step]].alias("shapley"),
    )


def _step_counts_sql(order_sql: str) -> str:
    """Build SQL for a mask's counts at each step of one permutation of filter indices."""
    fields = ", ".join(f"{name}: bigint" for name in _COUNT_EXPRESSIONS)
    initial_state = _struct_sql(
        {"earlier": "0", "steps": f"CAST(array() AS array<struct<{fields}>>)"}
    )
    counts = _struct_sql(_COUNT_EXPRESSIONS).replace("earlier", "so_far.earlier")
    steps = f"concat(so_far.steps, array({counts}))"
    next_state = _struct_sql({"earlier": "so_far.earlier | own", "steps": steps})
    bits = f"transform({order_sql}, number -> shiftleft(1, number))"
    return f"aggregate({bits}, {initial_state}, (so_far, own) -> {next_state}, done -> done.steps)"


def _struct_sql(fields: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _array_sql(items: Sequence[object]) -> str:
    return f"array({', '.join(map(str, items))})"
