"""Guards that exclude a stock from ranking after a news-driven move or shortly before earnings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, format_string, min_by, struct, when

from tickerloom.config import GuardRules
from tickerloom.frames import derive, top_n_per_group
from tickerloom.functions.clock import whole_days_until
from tickerloom.functions.parsing import parse_clock_time
from tickerloom.functions.series import lag_expressions, lag_names
from tickerloom.operators.rolling import LONGEST_LOOKBACK, with_rolling_indicators

MOVE_FIELDS = ("date", "ret_1d", "vol_spike")


def is_abnormal_move(rules: GuardRules = GuardRules()) -> Column:
    """Return a predicate for a large price move on heavy volume. Nulls do not match."""
    return (F.abs("ret_1d") > rules.move_return) & (
        col("vol_spike") > rules.move_volume_spike
    )


def describe_move(ret_1d: Column, vol_spike: Column) -> Column:
    """Format a move as text, such as `-7.0% on 4.6x volume`."""
    return format_string("%.1f%% on %.1fx volume", ret_1d * 100, vol_spike)


def bars_for_move_guard(rules: GuardRules = GuardRules()) -> int:
    """Return the number of trailing bars needed for `recent_move` and the rolling indicators."""
    return max(rules.move_min_bars, LONGEST_LOOKBACK + rules.move_lookback_bars)


def with_recent_move(
    indicators: DataFrame, rules: GuardRules = GuardRules(), condition: str = "true"
) -> DataFrame:
    """Add `recent_move`: the earliest abnormal move in each bar's lookback window, or null.

    `indicators` is the output of `with_rolling_indicators`. Short histories are never flagged, nor
    are moves on bars that fail the SQL predicate `condition`.
    """
    is_move = is_abnormal_move(rules) & expr(condition)
    lookback = range(rules.move_lookback_bars)
    moves = indicators.withColumn("move", when(is_move, struct(*MOVE_FIELDS)))
    earliest = f"coalesce({', '.join(lag_names('move', reversed(lookback)))})"
    return derive(moves, lag_expressions("move", lookback)).selectExpr(
        *indicators.columns,
        f"IF(bar_no >= {rules.move_min_bars}, {earliest}, NULL) AS recent_move",
    )


def latest_bar_indicators(
    recent_bars: DataFrame, rules: GuardRules = GuardRules()
) -> DataFrame:
    """Return each ticker's latest bar with its rolling indicators and `recent_move`.

    `recent_bars` needs only each ticker's last `bars_for_move_guard` bars. Spikes relative to a
    non-positive mean volume can only come from bad data, so they do not block a stock.
    """
    flagged = with_recent_move(
        with_rolling_indicators(recent_bars), rules, "mean_volume_20 > 0"
    )
    return flagged.filter("bars_after = 0")


def latest_moves(bars: DataFrame, rules: GuardRules = GuardRules()) -> DataFrame:
    """Return the move details for each ticker whose latest bar has a `recent_move`."""
    recent_bars = top_n_per_group(
        bars, ["ticker"], [desc("date")], bars_for_move_guard(rules)
    )
    flagged = latest_bar_indicators(recent_bars, rules).filter(
        "recent_move IS NOT NULL"
    )
    moves = flagged.select("ticker", "recent_move.*")
    return _with_move_reason(moves)


def describe_abnormal_moves(
    indicators: DataFrame, rules: GuardRules = GuardRules()
) -> DataFrame:
    """Return each abnormal move with its `reason`, given bars with rolling indicators."""
    return _with_move_reason(
        indicators.filter(is_abnormal_move(rules)).select("ticker", *MOVE_FIELDS)
    )


def first_listed_earnings(calendar: DataFrame) -> DataFrame:
    """Parse each ticker's first calendar entry as `earnings_at`, with no fallback to later ones."""
    first = calendar.groupBy("ticker").agg(
        F.min("pos").alias("pos"), min_by("earnings_date", "pos").alias("written")
    )
    return first.select(
        "ticker", "pos", parse_clock_time(col("written")).alias("earnings_at")
    )


def near_earnings(
    calendar: DataFrame, run_at: datetime, rules: GuardRules = GuardRules()
) -> DataFrame:
    """Return the tickers that report earnings within `rules.earnings_days` days after the run."""
    days_to = whole_days_until(col("earnings_at"), run_at).alias("days_to")
    return (
        first_listed_earnings(calendar)
        .select("ticker", days_to)
        .filter(col("days_to").between(0, rules.earnings_days))
        .withColumn("reason", format_string("Earnings in %d days", "days_to"))
    )


def with_guard(snapshot: DataFrame, earnings: DataFrame) -> DataFrame:
    """Replace `recent_move` with `guard` and `reason`, both null if the stock is not blocked.

    `earnings` is the output of `near_earnings`. The move guard takes precedence.
    """
    has_move = col("recent_move").isNotNull()
    move_reason = describe_move(col("recent_move.ret_1d"), col("recent_move.vol_spike"))
    guard_cols = {
        "guard": when(has_move, "move").when(col("reason").isNotNull(), "earnings"),
        "reason": when(has_move, move_reason).otherwise(col("reason")),
    }
    joined = snapshot.join(earnings.select("ticker", "reason"), "ticker", "left")
    return joined.withColumns(guard_cols).drop("recent_move")


def blocked_rows(guarded: DataFrame) -> DataFrame:
    """Return the stocks blocked by `with_guard`, with their position in the listing."""
    return guarded.filter("guard IS NOT NULL").select(
        "ticker", "ord", "guard", "reason"
    )


def _with_move_reason(moves: DataFrame) -> DataFrame:
    return moves.withColumn("reason", describe_move(col("ret_1d"), col("vol_spike")))
