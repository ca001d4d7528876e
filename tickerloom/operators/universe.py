"""Build the ticker universe and determine which tickers are eligible for a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    translate,
    when,
)

from tickerloom.columns import BAR_KEY, PRICE_FIELDS
from tickerloom.config import EligibilityRules
from tickerloom.frames import derive
from tickerloom.functions.series import FULL_TICKER_WINDOW

ELIGIBLE = "eligible"
# Tickers with a null sector use one placeholder for grouping and another for display.
UNKNOWN_SECTOR_GROUP = "Unknown"
UNKNOWN_SECTOR_LABEL = "?"


def universe_from_listing(listing: DataFrame) -> DataFrame:
    """Deduplicate the listing by ticker, keeping the first position and the last listed sector.

    Share class symbols are converted from the listing's `AB.C` format to the price feed's `AB-C`.
    """
    return (
        listing.filter("symbol IS NOT NULL")
        .groupBy(translate("symbol", ".", "-").alias("ticker"))
        .agg(
            max_by("sector", "ord").alias("sector"),
            F.min("ord").alias("ord"),
            count("*").alias("listings"),
        )
    )


def universe_from_standby(fallback_tickers: DataFrame) -> DataFrame:
    """Build the universe from the fallback ticker list, with the same schema but null sectors."""
    return fallback_tickers.groupBy("ticker").agg(
        lit(None).cast("string").alias("sector"),
        F.min("ord").alias("ord"),
        count("*").alias("listings"),
    )


def sector_group() -> Column:
    """Return the non-null `sector` used to group tickers for peer comparison."""
    return coalesce("sector", lit(UNKNOWN_SECTOR_GROUP)).alias("sector")


def with_sector_group(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Add the sector group to each bar, dropping tickers that are not in the universe."""
    return bars.join(universe.select("ticker", sector_group()), "ticker")


def with_listing(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Join to the universe to add the listing position and set `sector` to its display label."""
    sector_label = coalesce("sector", lit(UNKNOWN_SECTOR_LABEL)).alias("sector")
    return df.drop("sector").join(
        universe.select("ticker", "ord", sector_label), "ticker"
    )


def eligibility_by_ticker(
    bars: DataFrame, universe: DataFrame, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Return history statistics and an eligibility status for every ticker in the universe."""
    history_stats = bars.groupBy("ticker").agg(
        count("*").alias("n_bars"),
        F.max("date").alias("last_date"),
        avg("volume").alias("mean_volume"),
    )
    universe_stats = (
        universe.select("ticker")
        .join(history_stats, "ticker", "left")
        .fillna({"n_bars": 0})
    )
    return universe_stats.withColumn("status", _eligibility_status(rules))


def filter_eligible(
    bars: DataFrame, universe: DataFrame, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Return the bars of eligible tickers, with their sector group.

    Uses a window instead of an aggregation and self-join, so the bars are scanned once and the
    output is already partitioned and sorted for the indicator calculations.
    """
    history_exprs = {
        "n_bars": f"count(*) {FULL_TICKER_WINDOW}",
        "mean_volume": f"avg(volume) {FULL_TICKER_WINDOW}",
    }
    return (
        derive(with_sector_group(bars, universe), history_exprs)
        .filter(_eligibility_status(rules) == ELIGIBLE)
        .select(*BAR_KEY, "sector", *PRICE_FIELDS)
    )


def _eligibility_status(rules: EligibilityRules) -> Column:
    return (
        when(col("n_bars") == 0, "no_data")
        .when(col("n_bars") < rules.min_bars, "short_history")
        .when(col("mean_volume") < rules.min_volume, "illiquid")
        .otherwise(ELIGIBLE)
    )
