"""Select daily trade candidates and picks from scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from tickerloom.columns import BAR_KEY
from tickerloom.config import Lexicon, TradeRules
from tickerloom.frames import top_n_per_group
from tickerloom.functions.trades import (
    SHORT,
    candidate_sort_order,
    confidence,
    could_trade,
    trade_side,
)
from tickerloom.operators.regime import VOLATILE_DOWN
from tickerloom.operators.sentiment import latest_page_sentiment


def candidates(rankings: DataFrame, rules: TradeRules = TradeRules()) -> DataFrame:
    """Return the ranked rows that pass the buy or short rules, with `side` and `confidence`."""
    candidates_df = rankings.withColumn("side", trade_side(rules)).filter(
        "side IS NOT NULL"
    )
    return candidates_df.withColumn("confidence", confidence())


def mask_non_candidates(
    scored_df: DataFrame, rules: TradeRules = TradeRules()
) -> DataFrame:
    """Null out all but the key and `score` on rows that cannot be candidates at any rank.

    These rows still count in the ranking, but their nulls add almost nothing to its shuffle size.
    """
    detail_cols = [
        name for name in scored_df.columns if name not in (*BAR_KEY, "score")
    ]
    return scored_df.withColumns(
        {name: when(could_trade(rules), col(name)) for name in detail_cols}
    )


def with_short_cap(
    candidates_df: DataFrame, regime_name: str, rules: TradeRules = TradeRules()
) -> DataFrame:
    """Flag all but the top shorts as `capped` in a volatile downtrend, to limit rebound risk."""
    if regime_name != VOLATILE_DOWN:
        return candidates_df.withColumn("capped", lit(False))
    is_short = col("side") == SHORT
    top_shorts_df = (
        candidates_df.filter(is_short)
        .orderBy(candidate_sort_order())
        .limit(rules.falling_market_shorts)
    )
    allowed_df = broadcast(top_shorts_df.select("ticker", lit(True).alias("kept")))
    joined_df = candidates_df.join(allowed_df, "ticker", "left")
    return joined_df.withColumn("capped", is_short & col("kept").isNull()).drop("kept")


def with_page_sentiment(
    candidates_df: DataFrame,
    pages: DataFrame,
    rules: TradeRules = TradeRules(),
    lexicon: Lexicon = Lexicon(),
) -> DataFrame:
    """Add `shortlisted` and set `sentiment_score`, which is informational and never affects picks.

    The shortlist is the top N candidates per side in listing order. Its fixed size bounds both
    broadcasts, and pages for other tickers are filtered out right after the scan.
    """
    shortlist_df = top_n_per_group(
        candidates_df, ["side"], ["ord"], rules.sentiment_shortlist
    ).select("ticker")
    sentiment_df = latest_page_sentiment(
        pages.join(broadcast(shortlist_df), "ticker", "left_semi"), lexicon
    )
    scored_df = shortlist_df.join(sentiment_df, "ticker", "left").selectExpr(
        "ticker", "true AS shortlisted", "sentiment_score"
    )
    joined_df = candidates_df.drop("sentiment_score").join(
        broadcast(scored_df), "ticker", "left"
    )
    return joined_df.fillna({"shortlisted": False, "sentiment_score": 0.0})


def top_picks(candidates_df: DataFrame, per_side: int) -> DataFrame:
    """Return the top candidates per side for a single run, with their `rank`."""
    return top_n_per_group(candidates_df, ["side"], candidate_sort_order(), per_side)


def picks_by_date(
    candidates_df: DataFrame, per_side: int, rules: TradeRules = TradeRules()
) -> DataFrame:
    """Return the top candidates per date and side, capping shorts by each row's `regime_name`."""
    is_capped = (
        (col("side") == SHORT)
        & (col("regime_name") == VOLATILE_DOWN)
        & (col("rank") > rules.falling_market_shorts)
    )
    return top_n_per_group(
        candidates_df, ["date", "side"], candidate_sort_order(), per_side
    ).filter(~is_capped)
