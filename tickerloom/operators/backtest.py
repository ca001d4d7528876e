"""Backtest historical picks with unit positions, opened at the close and held for a fixed period.

Transaction costs and reinvestment are not modelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.columns import BAR_KEY
from tickerloom.frames import derive, aggregate_by
from tickerloom.functions.series import TICKER_WINDOW, BAR_NO
from tickerloom.functions.trades import BUY, SHORT


def build_position_bars(
    picks: DataFrame, bars: DataFrame, holding_bars: int
) -> DataFrame:
    """Return one row per position and bar with its `profit`. The entry bar has `bars_held` 0.

    Picks with a zero close are skipped, and a position ends early if its ticker runs out of bars.
    Only picked tickers are shuffled. With a few picks per day, the size of the broadcast is bounded
    by the number of trading days.
    """
    picked_bars = bars.join(broadcast(picks.select("ticker")), "ticker", "left_semi")
    window_exprs = {"bar_no": BAR_NO, "move": f"close - lag(close) {TICKER_WINDOW}"}
    numbered = derive(picked_bars.select(*BAR_KEY, "close"), window_exprs)
    entries = numbered.join(picks.select(*BAR_KEY, "side"), list(BAR_KEY)).filter(
        "close != 0"
    )
    holding_schedule = entries.selectExpr(
        "ticker",
        "side",
        "date AS entry_date",
        f"IF(side = '{BUY}', close, -close) AS stake",
        f"posexplode(sequence(bar_no, bar_no + {holding_bars})) AS (bars_held, bar_no)",
    )
    profit_expr = "IF(bars_held = 0, 0D, move / stake) AS profit"
    position_bars = holding_schedule.join(numbered, ["ticker", "bar_no"])
    return position_bars.selectExpr(
        "ticker", "side", "entry_date", "date", "bars_held", profit_expr
    )


def position_results(position_bars: DataFrame) -> DataFrame:
    """Aggregate `build_position_bars` output by position. `last_held_date` is null if never held."""
    aggregations = {
        "last_held_date": "max(IF(bars_held > 0, date, NULL))",
        "bars_held": "max(bars_held)",
        "profit": "sum(profit)",
    }
    return aggregate_by(position_bars, ["ticker", "side", "entry_date"], aggregations)


def daily_results(position_bars: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute position counts, profit, cumulative profit and drawdown for each of `dates`."""
    aggregations = {
        "n_opened": "count_if(bars_held = 0)",
        "n_long": f"count_if(bars_held > 0 AND side = '{BUY}')",
        "n_short": f"count_if(bars_held > 0 AND side = '{SHORT}')",
        "long_profit": f"sum(IF(side = '{BUY}', profit, 0D))",
        "short_profit": f"sum(IF(side = '{SHORT}', profit, 0D))",
    }
    daily = aggregate_by(
        dates.join(position_bars, "date", "left"), ["date"], aggregations
    )
    # Unpartitioned windows are safe here because there is only one row per trading day.
    window = "OVER (ORDER BY date)"
    totals = derive(
        daily, {"total_profit": f"sum(long_profit + short_profit) {window}"}
    )
    return derive(
        totals, {"drawdown": f"greatest(max(total_profit) {window}, 0D) - total_profit"}
    )
