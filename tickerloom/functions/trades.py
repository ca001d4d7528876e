"""Row-level expressions for the buy and short rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from tickerloom.columns import N_CLASSES
from tickerloom.config import TradeRules

BUY = "buy"
SHORT = "short"


def trade_side(rules: TradeRules = TradeRules()) -> Column:
    """Return `buy`, `short` or null for a ranked stock."""
    buy = is_buy(lit(rules.buy_rank), lit(rules.buy_score), rules)
    short = is_short(lit(rules.short_rank), lit(rules.short_score), rules)
    return when(buy, BUY).when(short, SHORT)


def is_buy(
    rank_threshold: Column, score_threshold: Column, rules: TradeRules
) -> Column:
    """Check for a high rank combined with a high score or a likely bounce."""
    return (col("cross_rank") >= rank_threshold) & _is_promising(score_threshold, rules)


def is_short(
    rank_threshold: Column, score_threshold: Column, rules: TradeRules
) -> Column:
    """Check for a low rank and score, with no steep drawdown or likely bounce."""
    return (col("cross_rank") <= rank_threshold) & _is_weak(score_threshold, rules)


def could_trade(rules: TradeRules) -> Column:
    """Check whether a stock meets the buy or short criteria, ignoring rank."""
    return _is_promising(lit(rules.buy_score), rules) | _is_weak(
        lit(rules.short_score), rules
    )


def confidence() -> Column:
    """Return a confidence level for how strongly `score` supports `side`."""
    return expr(f"""
        CASE side
          WHEN '{BUY}' THEN IF(score > 0.65, 'HIGH', IF(score > 0.55, 'MED', 'LOW'))
          WHEN '{SHORT}' THEN IF(score < 0.35, 'HIGH', IF(score < 0.45, 'MED', 'LOW'))
        END
        """)


def candidate_sort_order() -> list[Column]:
    """Return the sort keys: score (descending for buys, ascending for shorts), then ticker."""
    return [expr(f"IF(side = '{BUY}', -score, score)"), col("ticker")]


def in_top_quintiles(column: str) -> Column:
    """Check whether an actual or predicted quintile is in the top two."""
    return col(column) >= N_CLASSES - 2


def in_bottom_quintiles(column: str) -> Column:
    """Check whether an actual or predicted quintile is in the bottom two."""
    return col(column) <= 1


def _is_promising(score_threshold: Column, rules: TradeRules) -> Column:
    return (col("score") > score_threshold) | (col("bounce_score") > rules.buy_bounce)


def _is_weak(score_threshold: Column, rules: TradeRules) -> Column:
    return (
        (col("score") < score_threshold)
        & (col("ret_20d") > rules.short_drawdown)
        & (col("bounce_score") <= rules.short_bounce)
    )
