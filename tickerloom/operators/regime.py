"""Classify the market regime from the trend and volatility of an index."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, max_by, when

from tickerloom.config import RegimeRules
from tickerloom.frames import derive
from tickerloom.functions.series import TICKER_WINDOW, BAR_NO, change, rolling_window

TREND_UP = "trend_up"
VOLATILE_DOWN = "volatile_down"
CHOPPY = "choppy"

_WINDOW = 20
_MIN_CLOSES = 22


def regimes_by_bar(
    index_bars: DataFrame, rules: RegimeRules = RegimeRules()
) -> DataFrame:
    """Compute the 20-bar return, volatility and regime for every bar of every index."""
    metrics_df = _with_regime_metrics(index_bars).select(
        "ticker", "date", "ret_20d", "vol_20d"
    )
    return _classify_regime(metrics_df, rules)


def regime_as_of(
    index_bars: DataFrame, day: date, rules: RegimeRules = RegimeRules()
) -> DataFrame:
    """Return exactly one row with the regime as of `day`; choppy if no recent index bars exist."""
    in_lookback = col("date").between(day - timedelta(days=rules.lookback_days), day)
    latest_df = _with_regime_metrics(
        _filter_market_index(index_bars, rules).filter(in_lookback)
    ).agg(
        count("*").alias("n_closes"),
        max_by("ret_20d", "date").alias("ret_20d"),
        max_by("vol_20d", "date").alias("vol_20d"),
    )
    return _classify_regime(latest_df, rules)


def with_regime_name(
    df: DataFrame,
    index_bars: DataFrame,
    last_date: date,
    rules: RegimeRules = RegimeRules(),
) -> DataFrame:
    """Add the regime of the latest index bar on or before each row's date, up to `last_date`.

    Each regime is forward-filled until the next bar, which turns an as-of join into an equi-join
    on date. The broadcast table is bounded by one row per calendar day.
    """
    regimes_df = regimes_by_bar(_filter_market_index(index_bars, rules), rules)
    history_df = regimes_df.filter(col("date") <= last_date)
    valid_to = f"coalesce(date_sub(lead(date) {TICKER_WINDOW}, 1), DATE '{last_date}')"
    daily_regimes_df = derive(history_df, {"until": valid_to}).selectExpr(
        "explode(sequence(date, until)) AS date", "regime_name"
    )
    return df.join(broadcast(daily_regimes_df), "date", "left").fillna(
        {"regime_name": CHOPPY}
    )


def _filter_market_index(index_bars: DataFrame, rules: RegimeRules) -> DataFrame:
    return index_bars.filter(col("ticker") == rules.index_ticker)


def _with_regime_metrics(index_bars: DataFrame) -> DataFrame:
    return_exprs = {
        "mature": f"{BAR_NO} >= {_MIN_CLOSES}",
        "daily": change("close", f"lag(close) {TICKER_WINDOW}"),
        "trend": change("close", f"lag(close, {_WINDOW}) {TICKER_WINDOW}"),
    }
    frame = rolling_window(_WINDOW)
    metric_exprs = {
        "ret_20d": "IF(mature, trend, NULL)",
        "vol_20d": f"IF(mature AND count(daily) {frame} = {_WINDOW}, stddev(daily) {frame}, NULL)",
    }
    return derive(derive(index_bars, return_exprs), metric_exprs)


def _classify_regime(metrics_df: DataFrame, rules: RegimeRules) -> DataFrame:
    trend = col("ret_20d")
    volatility = col("vol_20d")
    is_rising = (trend > rules.trend_return) & (volatility < rules.calm_volatility)
    is_falling = (trend < -rules.trend_return) & (volatility > rules.calm_volatility)
    return metrics_df.withColumns(
        {
            "regime_name": when(is_rising, TREND_UP)
            .when(is_falling, VOLATILE_DOWN)
            .otherwise(CHOPPY),
            "regime": when(is_rising, 1).when(is_falling, -1).otherwise(0),
        }
    )
