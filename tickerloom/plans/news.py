"""Jobs that process newswire headlines and stored quote pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.config import Lexicon, RunSettings
from tickerloom.operators.sentiment import (
    estimate_coverage,
    extract_headlines,
    headline_counts,
    latest_page_sentiment,
    sentiment_by_next_bar,
    aggregate_sentiment,
)
from tickerloom.plans.indicators import forward_returns
from tickerloom.plans.market import Market
from tickerloom.sources.tables import read_table


def page_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headlines from every stored quote page. Invalid pages yield no headlines."""
    return extract_headlines(read_table(spark, data_dir, "news_pages"))


def page_sentiment(
    spark: SparkSession, data_dir: str, lexicon: Lexicon = Lexicon()
) -> DataFrame:
    """Score each ticker's news sentiment from the keywords on its latest stored quote page."""
    return latest_page_sentiment(read_table(spark, data_dir, "news_pages"), lexicon)


def headline_sentiment(
    spark: SparkSession, data_dir: str, lexicon: Lexicon = Lexicon()
) -> DataFrame:
    """Score each ticker's news sentiment from the keywords in all its newswire headlines."""
    counts_df = headline_counts(
        read_table(spark, data_dir, "headlines"), ["ticker"], lexicon
    )
    return aggregate_sentiment(counts_df, ["ticker"])


def sentiment_forward_returns(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Join headlines to the first daily run that could use them and to its forward return.

    News from a weekend or skipped session, or that arrives late, maps to the ticker's next bar.
    """
    headlines_df = read_table(spark, data_dir, "headlines")
    returns_df = forward_returns(spark, data_dir, settings.horizon)
    return sentiment_by_next_bar(
        headlines_df, returns_df, settings.run_at.time(), settings.lexicon
    )


def approx_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment coverage as distinct ticker and story counts per sector and week."""
    market = Market(spark, data_dir)
    return estimate_coverage(market.table("headlines"), market.universe)


JOBS = (
    page_headlines,
    page_sentiment,
    headline_sentiment,
    sentiment_forward_returns,
    approx_news_coverage,
)
