"""News sentiment per ticker, from newswire headlines and stored quote pages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    size,
    struct,
)

from tickerloom.columns import BAR_KEY
from tickerloom.config import Lexicon
from tickerloom.functions.clock import first_run_date
from tickerloom.functions.keywords import count_keywords, sentiment_score
from tickerloom.operators.universe import sector_group
from tickerloom.sources.pages import extract_page_headlines
from tickerloom.storage.scratch import stage

SENTIMENT_COUNTS = ("n_headlines", "positive", "negative")
PAGE_RECENCY_COLUMNS = ("fetched_at", "page_id")

# 2**14 registers: a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14


def headline_counts(
    headlines: DataFrame, passthrough_cols: Sequence[str], lexicon: Lexicon = Lexicon()
) -> DataFrame:
    """Return `passthrough_cols` and `SENTIMENT_COUNTS` for each `headline_id` with a ticker.

    Keywords are counted before deduplication to avoid shuffling the headline text.
    """
    text_df = headlines.filter("ticker IS NOT NULL").withColumns(
        {
            "text": expr("lower(coalesce(headline, ''))"),
            "n_headlines": lit(1).cast("bigint"),
        }
    )
    counts_df = _with_keyword_counts(text_df, lexicon)
    return counts_df.select(
        "headline_id", *passthrough_cols, *SENTIMENT_COUNTS
    ).distinct()


def aggregate_sentiment(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum `SENTIMENT_COUNTS` per group and add `sentiment_score`."""
    return _sum_sentiment_counts(counts_df, group_cols).withColumn(
        "sentiment_score", sentiment_score()
    )


def extract_headlines(pages: DataFrame) -> DataFrame:
    """Return one row per headline from each successfully fetched page."""
    parsed_df = pages.select(
        "page_id", "ticker", extract_page_headlines().alias("headlines")
    )
    # posexplode_outer stops Spark from inferring a non-empty filter, which would parse pages twice.
    links_df = parsed_df.select(
        "*", posexplode_outer("headlines").alias("place", "headline")
    )
    return links_df.filter("place IS NOT NULL").selectExpr(
        "page_id", "place + 1 AS link_no", "ticker", "headline"
    )


def with_page_tone(pages: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Replace each page's `html` with its `SENTIMENT_COUNTS` and `sentiment_score`."""
    parsed_df = pages.withColumn("headlines", extract_page_headlines())
    # Keywords never contain a newline, so they cannot match across two headlines.
    text_df = parsed_df.withColumns(
        {
            "text": array_join("headlines", "\n"),
            "n_headlines": size("headlines").cast("bigint"),
        }
    )
    counts_df = _with_keyword_counts(text_df, lexicon).drop("html", "headlines")
    return counts_df.withColumn("sentiment_score", sentiment_score())


def latest_page_sentiment(pages: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return the sentiment of each ticker's latest page, even if that fetch failed.

    Only the latest pages are parsed. Their IDs are selected without reading any HTML and then
    staged, so Spark can tell whether they are small enough to broadcast.
    """
    latest_page_id = F.max(struct(*PAGE_RECENCY_COLUMNS))["page_id"].alias("page_id")
    latest_ids_df = stage(
        pages.groupBy("ticker").agg(latest_page_id).select("page_id"), "latest-pages"
    )
    sentiment_df = with_page_tone(
        pages.join(latest_ids_df, "page_id", "left_semi"), lexicon
    )
    return sentiment_df.select(
        "ticker", "page_id", *SENTIMENT_COUNTS, "sentiment_score"
    )


def sentiment_by_next_bar(
    headlines: DataFrame,
    returns: DataFrame,
    run_time: time,
    lexicon: Lexicon = Lexicon(),
) -> DataFrame:
    """Return each bar's `forward_return` and the sentiment of headlines that were new at its run.

    Headlines are pre-aggregated to one row per ticker and day to limit skew. These rows are unioned
    with the bars, and a window per ticker assigns each day to the next bar. This gives an as-of
    join without pairing every headline with every later bar.
    """
    dated_df = headlines.withColumn(
        "date", first_run_date(col("received_at"), run_time)
    )
    daily_counts_df = _sum_sentiment_counts(
        headline_counts(dated_df, BAR_KEY, lexicon), BAR_KEY
    )
    bars = returns.select(*BAR_KEY, "forward_return", col("date").alias("bar_date"))
    lookahead_window = Window.partitionBy("ticker").orderBy(desc("date"))
    timeline_df = daily_counts_df.unionByName(bars, allowMissingColumns=True)
    aligned_df = timeline_df.withColumn(
        "date", F.min("bar_date").over(lookahead_window)
    )
    sum_exprs = [F.sum(name).alias(name) for name in SENTIMENT_COUNTS]
    return (
        aligned_df.groupBy(*BAR_KEY)
        .agg(*sum_exprs, F.max("forward_return").alias("forward_return"))
        .filter("date IS NOT NULL AND n_headlines > 0")
        .withColumn("sentiment_score", sentiment_score())
        .select(*BAR_KEY, *SENTIMENT_COUNTS, "sentiment_score", "forward_return")
    )


def estimate_coverage(headlines: DataFrame, universe: DataFrame) -> DataFrame:
    """Count headlines and tickers, and estimate distinct stories, per sector and week.

    Headlines are pre-aggregated to one row per ticker and week with a HyperLogLog sketch, so
    heavily covered tickers do not skew the join.
    """
    stories_df = headlines.filter(
        "ticker IS NOT NULL AND published_at IS NOT NULL"
    ).selectExpr(
        "headline_id",
        "ticker",
        "date_sub(date(published_at), weekday(date(published_at))) AS week_start",
        "IF(headline IS NULL, NULL, xxhash64(headline)) AS story",
    )
    weekly_df = (
        stories_df.distinct()
        .groupBy("ticker", "week_start")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("story", _SKETCH_BITS).alias("stories"),
        )
    )
    return (
        weekly_df.join(universe.select("ticker", "sector"), "ticker", "left")
        .groupBy(sector_group(), "week_start")
        .agg(
            F.sum("n").alias("n_headlines"),
            count("*").alias("n_tickers"),
            hll_sketch_estimate(hll_union_agg("stories")).alias("n_stories"),
        )
    )


def _with_keyword_counts(text_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    text = col("text")
    count_exprs = {
        "positive": count_keywords(text, lexicon.positive),
        "negative": count_keywords(text, lexicon.negative),
    }
    return text_df.withColumns(count_exprs).drop("text")


def _sum_sentiment_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in SENTIMENT_COUNTS)
    )
