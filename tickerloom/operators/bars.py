"""Deduplicate the raw feed of deliveries to one bar per ticker and date.

The feed can be heavily skewed towards a popular ticker. Every step here first reduces by ticker
and date, within each task and then across tasks. This leaves at most one row per ticker and
calendar day, which protects all downstream per-ticker windows from skew.
"""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    size,
    struct,
)

from tickerloom.columns import BAR_KEY, PRICE_FIELDS
from tickerloom.frames import (
    derive,
    get_latest_rows,
    aggregate_by,
    deduplicate_within_blocks,
)
from tickerloom.functions.clock import first_run_date
from tickerloom.functions.numeric import finite_or_null

_RECENCY_COLUMNS = ("fetched_at", "bar_id")


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the most recently fetched row for each bar, replacing NaN and infinities with null."""
    return clean_prices(get_latest_rows(deliveries, BAR_KEY, _RECENCY_COLUMNS))


def deduplicate_and_group_by_ticker(
    deliveries: DataFrame, n_partitions: int
) -> DataFrame:
    """Deduplicate and partition by ticker in a single shuffle, for jobs that use all prices.

    Each block of the feed is deduplicated before the shuffle to limit skew. Spark cannot push
    filters or column pruning through that step, so filter and project the deliveries first.
    """
    return deduplicate_deliveries(
        deduplicate_within_blocks(deliveries, BAR_KEY, _RECENCY_COLUMNS).repartition(
            n_partitions, "ticker"
        )
    )


def clean_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and volumes with null. Zero and negative values are kept."""
    return bars.withColumns({field: finite_or_null(field) for field in PRICE_FIELDS})


def drop_missing_closes(bars: DataFrame) -> DataFrame:
    """Drop bars with a null close. This runs before any window, so lags skip the gaps."""
    return bars.filter("close IS NOT NULL").select(*BAR_KEY, *PRICE_FIELDS)


def bar_versions(deliveries: DataFrame, first_run: date, run_time: time) -> DataFrame:
    """Build point-in-time versions of each bar for the daily runs starting at `first_run`.

    Each version is valid from `seen_from` to `seen_until`, so one pass over the feed supports any
    number of historical runs via `bars_as_of`. The output is partitioned by ticker.
    """
    seen_from = greatest(first_run_date(col("fetched_at"), run_time), lit(first_run))
    dated = deliveries.withColumn("seen_from", seen_from)
    versions = clean_prices(
        get_latest_rows(dated, [*BAR_KEY, "seen_from"], _RECENCY_COLUMNS)
    )
    versions = versions.repartition("ticker")
    replaced_on = "lead(seen_from) OVER (PARTITION BY ticker, date ORDER BY seen_from)"
    return derive(
        versions.drop(*_RECENCY_COLUMNS), {"seen_until": f"date_sub({replaced_on}, 1)"}
    )


def bars_as_of(versions: DataFrame, run_date: date) -> DataFrame:
    """Filter `bar_versions` output to the versions that were valid on `run_date`."""
    as_of = lit(run_date)
    return versions.filter(
        as_of.between(col("seen_from"), coalesce("seen_until", as_of))
    )


def detect_restatements(updates: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Summarize differences between `close` and `old_close` per downloaded file and ticker.

    A close has changed if its relative difference exceeds `tolerance`. `factor` is the geometric
    mean of the new-to-old ratios of the changed closes. A history is `rescaled`, as after a stock
    split, if every compared date up to the last changed one moved by the same ratio; anything else
    is likely a correction.
    """
    compared = derive(
        updates.filter("close > 0 AND old_close > 0"), {"r": "close / old_close"}
    )
    changes = derive(compared, {"ratio": f"IF(abs(r - 1) > {tolerance}D, r, NULL)"})
    last_changed = "max(IF(ratio IS NULL, NULL, date))"
    no_gap = f"coalesce(min(IF(ratio IS NULL, date, NULL)) > {last_changed}, true)"
    same_ratio = f"max(ratio) / min(ratio) - 1 <= {tolerance}D"
    aggregations = {
        "n_compared": "count(*)",
        "n_changed": "count(ratio)",
        "first_changed": "min(IF(ratio IS NULL, NULL, date))",
        "last_changed": last_changed,
        "factor": "exp(avg(ln(ratio)))",
        "rescaled": f"count(ratio) > 1 AND {no_gap} AND {same_ratio}",
    }
    return aggregate_by(changes, ["file_id", "ticker"], aggregations).filter(
        "n_changed > 0"
    )


def audit_feed(deliveries: DataFrame, sessions: DataFrame, run_time: time) -> DataFrame:
    """Count duplicates, revisions, late bars, missing closes and skipped sessions per ticker.

    `sessions` holds the trading dates and may contain duplicates. A bar is late if its first
    delivery arrived after the run for its date.
    """
    # One row per trading day, so this DataFrame is small enough for collect_list and broadcast.
    sessions = sessions.select("date").distinct()
    calendar = sessions.agg(collect_list("date")).scalar()
    delivery_counts = deliveries.groupBy(
        *BAR_KEY, *_RECENCY_COLUMNS, finite_or_null("close").alias("close")
    ).count()
    bar_stats = delivery_counts.groupBy(*BAR_KEY).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_deliveries"),
        (F.min("close") < F.max("close")).alias("revised"),
        (first_run_date(F.min("fetched_at"), run_time) > col("date")).alias("late"),
        max_by("close", struct(*_RECENCY_COLUMNS)).isNull().alias("no_close"),
    )
    flagged = bar_stats.join(
        broadcast(sessions.withColumn("in_session", lit(True))), "date", "left"
    )
    ticker_stats = flagged.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_deliveries").alias("n_deliveries"),
        count("*").alias("n_dates"),
        count_if("revised").alias("n_revised"),
        count_if("late").alias("n_late"),
        count_if("no_close").alias("n_no_close"),
        count("in_session").alias("attended"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    n_expected = size(
        F.filter("calendar", lambda day: day.between(col("first"), col("last")))
    )
    return (
        ticker_stats.withColumn("calendar", calendar)
        .withColumn("n_skipped", n_expected - col("attended"))
        .drop("calendar", "attended", "first", "last")
    )
