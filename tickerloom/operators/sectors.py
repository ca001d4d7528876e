"""Daily sector and market performance features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.frames import derive, aggregate_by
from tickerloom.operators.ranking import with_percentile

SECTOR_DAY_KEY = ["date", "sector"]
SECTOR_FEATURES = ("sector_ret_3d", "sector_breadth", "spy_ret_3d", "sector_vs_market")
SECTOR_INPUTS = ("bar_no", "ret_3d")


def aggregate_market_days(returns: DataFrame) -> DataFrame:
    """Compute the equal-weight mean `ret_3d` per date. `spy_ret_3d` uses no index data."""
    return aggregate_by(
        returns, ["date"], {"n_returns": "count(ret_3d)", "spy_ret_3d": "avg(ret_3d)"}
    )


def aggregate_sector_days(returns: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Compute the member count, `SECTOR_FEATURES` and any `extra_aggregates` per date and sector.

    Breadth is the fraction of all sector members with a positive return, so members without a bar
    or a return still count in the denominator. The bars are aggregated only once: market totals
    are rolled up from sector totals, and members are counted by their first bars.
    """
    aggregates = {
        "total": "sum(ret_3d)",
        "n_returns": "count(ret_3d)",
        "n_rising": "count_if(ret_3d > 0)",
        "n_joining": "count_if(bar_no = 1)",
        **extra_aggregates,
    }
    market_window = "OVER (PARTITION BY date)"
    base_exprs = {
        "n_members": "sum(n_joining) OVER (PARTITION BY sector)",
        "sector_ret_3d": "try_divide(total, n_returns)",
        "spy_ret_3d": f"try_divide(sum(total) {market_window}, sum(n_returns) {market_window})",
    }
    relative_exprs = {
        "sector_breadth": "n_rising / n_members",
        "sector_vs_market": "sector_ret_3d - spy_ret_3d",
    }
    daily_df = derive(
        derive(aggregate_by(returns, SECTOR_DAY_KEY, aggregates), base_exprs),
        relative_exprs,
    )
    return daily_df.selectExpr(
        *SECTOR_DAY_KEY, "n_members", *SECTOR_FEATURES, *extra_aggregates
    )


def with_rank_in_sector(
    returns: DataFrame, n_tickers: int | None = None, histories: bool = False
) -> DataFrame:
    """Add each bar's `ret_5d` percentile within its date and sector."""
    return with_percentile(
        returns,
        "ret_5d",
        SECTOR_DAY_KEY,
        "rank_in_sector",
        n_tickers,
        histories=histories,
    )
