"""Streaming sentiment jobs for news headlines and quote pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, struct

from tickerloom.columns import BAR_KEY
from tickerloom.config import Lexicon, StreamSettings
from tickerloom.operators.sentiment import (
    PAGE_RECENCY_COLUMNS,
    headline_counts,
    aggregate_sentiment,
    with_page_tone,
)
from tickerloom.sources.pages import HTTP_OK
from tickerloom.sources.tables import stream_table
from tickerloom.storage.layered import LayeredTable
from tickerloom.storage.scratch import stage
from tickerloom.streaming.runner import run_stream, stream_home

_DAILY_COUNTS_SCHEMA = (
    "ticker string, date date, n_headlines bigint, positive bigint, negative bigint"
)
_HEADLINE_COUNTS_SCHEMA = f"headline_id bigint, {_DAILY_COUNTS_SCHEMA}"
_DAILY_SCHEMA = f"{_DAILY_COUNTS_SCHEMA}, sentiment_score double"
_SENTIMENT_COLUMNS = ("n_headlines", "sentiment_score")
_PAGE_SCHEMA = (
    "ticker string, page_id bigint, n_headlines bigint, sentiment_score double, "
    "n_fetches bigint, n_failed bigint, fetched_at timestamp_ntz, batch_no bigint"
)


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
    lexicon: Lexicon = Lexicon(),
) -> DataFrame:
    """Maintain news sentiment per ticker and publication date, handling duplicates and late rows.

    Duplicates of a headline can arrive arbitrarily late and in any number. Stateful deduplication
    would have to retain every id indefinitely and would shuffle all copies to the same task.
    Instead, keyword counts are stored in a table, and the dates in each batch are reaggregated.
    """
    home = stream_home(spark, output_dir, "daily_sentiment")
    counts_table = LayeredTable(
        spark, f"{home}/counted_headlines", _HEADLINE_COUNTS_SCHEMA, by_month=True
    )
    sentiment_table = LayeredTable(
        spark, f"{home}/tone", _DAILY_SCHEMA, key=BAR_KEY, by_month=True
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_keys_df = stage(batch_df.select(*BAR_KEY).distinct(), "touched")
        # Safe to collect: at most one row per calendar day.
        dates = [date for (date,) in batch_keys_df.select("date").distinct().collect()]
        if dates:
            counts_table.append(headline_counts(batch_df, BAR_KEY, lexicon))
            affected_df = counts_table.read(min(dates), max(dates)).filter(
                col("date").isin(dates)
            )
            totals_df = aggregate_sentiment(affected_df.distinct(), BAR_KEY)
            sentiment_table.upsert(
                totals_df.join(batch_keys_df, list(BAR_KEY), "left_semi")
            )

    headlines_df = stream_table(spark, data_dir, "headlines", pace.files_per_batch)
    dated_df = headlines_df.withColumn("date", col("published_at").cast("date")).filter(
        "date IS NOT NULL"
    )
    run_stream(dated_df, f"{home}/checkpoint", process_batch, pace)
    return sentiment_table.read()


def stream_page_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
    lexicon: Lexicon = Lexicon(),
) -> DataFrame:
    """Maintain the sentiment of each ticker's latest quote page and count its failed fetches.

    Fetches are counted without reading their HTML, and a page is parsed only if it supersedes the
    stored one. Each row records the last batch that updated it, which makes replays idempotent.
    """
    home = stream_home(spark, output_dir, "page_sentiment")
    sentiment_table = LayeredTable(spark, f"{home}/tone", _PAGE_SCHEMA, key=["ticker"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = stage(
            _compute_page_totals(batch_df, sentiment_table.read(), batch_id),
            "page-totals",
        )
        new_pages_df = batch_df.join(totals_df.filter("is_new"), "page_id", "left_semi")
        sentiment_df = with_page_tone(new_pages_df, lexicon).select(
            "ticker", struct(*_SENTIMENT_COLUMNS).alias("tone")
        )
        merged_columns = {
            name: coalesce(f"tone.{name}", name) for name in _SENTIMENT_COLUMNS
        }
        sentiment_table.upsert(
            totals_df.join(sentiment_df, "ticker", "left").withColumns(merged_columns)
        )

    pages_df = stream_table(spark, data_dir, "news_pages", pace.files_per_batch)
    run_stream(pages_df, f"{home}/checkpoint", process_batch, pace)
    return sentiment_table.read().drop("fetched_at", "batch_no")


def _compute_page_totals(
    pages_df: DataFrame, stored_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated rows for a batch's tickers, keeping the stored sentiment even if `is_new`."""
    recency = struct(*PAGE_RECENCY_COLUMNS)
    batch_totals_df = pages_df.groupBy("ticker").agg(
        F.max(recency).alias("arrived"),
        count("*").alias("more_fetches"),
        count_if(~col("status").eqNullSafe(HTTP_OK)).alias("more_failed"),
    )
    return (
        batch_totals_df.join(stored_df, "ticker", "left")
        .filter(~col("batch_no").eqNullSafe(batch_id))
        .withColumn("latest", greatest("arrived", recency))
        .selectExpr(
            "ticker",
            "latest.*",
            "NOT latest.page_id <=> page_id AS is_new",
            *_SENTIMENT_COLUMNS,
            "coalesce(n_fetches, 0) + more_fetches AS n_fetches",
            "coalesce(n_failed, 0) + more_failed AS n_failed",
            f"{batch_id}L AS batch_no",
        )
    )


JOBS = (stream_daily_sentiment, stream_page_sentiment)
