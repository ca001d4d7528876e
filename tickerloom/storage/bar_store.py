"""The table of current bars, populated from both the live feed and price downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct

from tickerloom.columns import BAR_KEY, PRICE_FIELDS
from tickerloom.frames import deduplicate_within_blocks
from tickerloom.functions.numeric import finite_or_null_sql
from tickerloom.storage.layered import LayeredTable
from tickerloom.storage.lookups import read_since, spans_of
from tickerloom.storage.scratch import stage
from tickerloom.storage.sinks import MONTH_COLUMN

# `bar_id` or `file_id` identifies the source of the values. `in_feed` flags bars seen in the feed.
_SCHEMA = (
    "ticker string, date date, fetched_at timestamp_ntz, bar_id bigint, file_id bigint, "
    "open double, high double, low double, close double, volume double, in_feed boolean"
)
# Nulls sort first, so a download must be strictly newer than a feed record to replace it.
_PRECEDENCE_COLUMNS = ("fetched_at", "bar_id", "file_id")


def open_bar_store(spark: SparkSession, output_dir: str) -> LayeredTable:
    """Open the bar table in `output_dir`. The table does not have to exist yet.

    Candidates are merged by appending them. The merge is idempotent and order-independent, so
    late, duplicate and replayed input is safe.
    """
    path = f"{output_dir}/bars"
    return LayeredTable(
        spark, path, _SCHEMA, settle=winners, by_month=True, order=BAR_KEY
    )


def candidates_from_feed(feed_df: DataFrame) -> DataFrame:
    """Convert raw feed records to candidate rows for the store."""
    return _to_candidates(
        feed_df, "bar_id", "bigint(NULL) AS file_id", "true AS in_feed"
    )


def merge_feed_records(store: LayeredTable, feed_df: DataFrame) -> None:
    """Merge raw feed records into the store."""
    store.append_thinned(
        deduplicate_within_blocks(
            candidates_from_feed(feed_df),
            BAR_KEY,
            [*_PRECEDENCE_COLUMNS, *PRICE_FIELDS],
        )
    )


def candidates_from_downloads(valid_df: DataFrame) -> DataFrame:
    """Convert validated bars from price downloads to candidate rows for the store."""
    return _to_candidates(
        valid_df, "bigint(NULL) AS bar_id", "file_id", "false AS in_feed"
    )


def winners(candidates: DataFrame) -> DataFrame:
    """Deduplicate by ticker and date, taking all prices from the most recently fetched row."""
    latest_record = F.max(struct(*_PRECEDENCE_COLUMNS, *PRICE_FIELDS))
    key_columns = [
        name for name in (MONTH_COLUMN, *BAR_KEY) if name in candidates.columns
    ]
    return (
        candidates.groupBy(*key_columns)
        .agg(latest_record.alias("newest"), bool_or("in_feed").alias("in_feed"))
        .select(*key_columns, "newest.*", "in_feed")
    )


def select_upserts(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the deduplicated incoming bars that are new or supersede an existing bar.

    The existing bar's close is added as `old_close`.
    """
    precedence = struct(*_PRECEDENCE_COLUMNS)
    lookup_df = existing_df.select(
        *BAR_KEY, precedence.alias("rival"), col("close").alias("old_close")
    )
    should_upsert = col("rival").isNull() | (precedence > col("rival"))
    return (
        incoming_df.join(lookup_df, list(BAR_KEY), "left")
        .filter(should_upsert)
        .drop("rival")
    )


def stage_changes(store: LayeredTable, candidates: DataFrame) -> DataFrame:
    """Stage and return the candidates that would change the store.

    Each ticker's stored bars are read only from its earliest candidate date onward.
    """
    incoming_df = stage(winners(candidates), "offered")
    end_date = incoming_df.selectExpr("max(date)").first()[0]
    existing_df = read_since(store, spans_of(incoming_df), end_date)
    return stage(select_upserts(incoming_df, existing_df).drop("old_close"), "changes")


def _to_candidates(bars_df: DataFrame, *source_exprs: str) -> DataFrame:
    price_exprs = (f"{finite_or_null_sql(field)} AS {field}" for field in PRICE_FIELDS)
    return bars_df.selectExpr(*BAR_KEY, "fetched_at", *price_exprs, *source_exprs)
