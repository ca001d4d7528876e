"""Training labels: the cross-sectional quintile of each bar's forward return on its date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, percentile_approx

from tickerloom.columns import N_CLASSES
from tickerloom.operators.ranking import exact_quantiles
from tickerloom.storage.scratch import stage

# Computed as multiples of one step, so the fourth is 0.6000000000000001. This floating-point
# rounding determines whether two edges coincide when many returns are equal.
_EDGES = [k * (1 / N_CLASSES) for k in range(N_CLASSES + 1)]


def quintile_edges(returns: DataFrame, n_tickers: int | None = None) -> DataFrame:
    """Compute and stage the exact, distinct quintile bin `edges` of `forward_return` per date.

    Dates with only one distinct value are omitted.
    """
    quantiles = exact_quantiles(returns, "forward_return", ["date"], _EDGES, n_tickers)
    edges = quantiles.selectExpr("date", "array_distinct(quantiles) AS edges")
    return stage(edges.filter("size(edges) > 1"), "edges")


def with_quintile(
    df: DataFrame,
    edges: DataFrame,
    value_col: str = "forward_return",
    output_col: str = "quintile",
) -> DataFrame:
    """Add the quintile (0 to 4) of `value_col`, using the bins from `quintile_edges`.

    Bins are right-closed, so equal returns share a label, which `ntile` does not guarantee.
    Duplicate edges merge their bins, and the labels are renumbered consecutively.
    """
    label_expr = f"greatest({_count_edges_below(len(_EDGES), value_col)} - 1, 0)"
    return _assign_labels(df, edges, label_expr, value_col, output_col)


def with_approximate_quintile(
    returns: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Add `quintile` using one mergeable sketch per date, without shuffling or sorting the rows.

    Each edge is off by at most `rank_error` of the date's rows. Duplicate edges are not merged.
    """
    sketch = percentile_approx("forward_return", _EDGES[1:-1], round(1 / rank_error))
    edges = stage(returns.groupBy("date").agg(sketch.alias("edges")), "edges")
    label_expr = _count_edges_below(N_CLASSES - 1, "forward_return")
    return _assign_labels(returns, edges, label_expr, "forward_return", "quintile")


def _count_edges_below(n_edges: int, value_col: str) -> str:
    return " + ".join(
        f"IF(get(edges, {k}) < {value_col}, 1, 0)" for k in range(n_edges)
    )


def _assign_labels(
    df: DataFrame, edges: DataFrame, label_expr: str, value_col: str, output_col: str
) -> DataFrame:
    # The edges table has one small row per trading day, so it is safe to broadcast.
    joined = df.join(broadcast(edges), "date", "left")
    quintile_expr = (
        f"IF({value_col} IS NULL OR edges IS NULL, NULL, {label_expr}) AS {output_col}"
    )
    return joined.selectExpr(*df.columns, quintile_expr)
