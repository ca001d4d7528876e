"""Jobs that ingest raw listings, feeds and downloads into clean tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.columns import BAR_KEY, PRICE_FIELDS
from tickerloom.config import RunSettings
from tickerloom.errors import NoValidDownloadsError
from tickerloom.operators.bars import audit_feed, detect_restatements
from tickerloom.operators.guards import first_listed_earnings
from tickerloom.operators.refetch import find_refetch_ranges
from tickerloom.operators.universe import eligibility_by_ticker
from tickerloom.parallel import JobPool
from tickerloom.plans.market import Market, open_existing_bar_store
from tickerloom.sources.panels import (
    ACCEPTED,
    accepted_bars,
    parse_panels,
    request_verdicts,
)
from tickerloom.sources.tables import read_table
from tickerloom.storage.bar_store import (
    open_bar_store,
    select_upserts,
    stage_changes,
    candidates_from_downloads,
    candidates_from_feed,
    winners,
)
from tickerloom.storage.layered import LayeredTable
from tickerloom.storage.scratch import (
    keeping_result_only,
    resolve_output_dir,
    scratch_scope,
    stage,
)
from tickerloom.storage.sinks import write_table


@dataclass(frozen=True)
class ValidatedDownloads:
    """Validation results, accepted bars and quarantined tickers for a set of price downloads."""

    verdicts: DataFrame
    accepted: DataFrame
    quarantined: DataFrame


def universe_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the constituent listing as one row per ticker with its sector and listing position.

    Overwrites the `universe` table.
    """
    out = resolve_output_dir(spark, output_dir)
    return write_table(Market(spark, data_dir).universe, f"{out}/universe")


def current_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and deduplicate the raw bar feed, keeping the latest record per ticker and date.

    Overwrites the `bars` table, which is partitioned by month. Bars with a null close are kept.
    """
    store = open_bar_store(spark, resolve_output_dir(spark, output_dir))
    _load_feed(store, data_dir)
    return store.read().select(*BAR_KEY, *PRICE_FIELDS, "bar_id")


def ticker_eligibility(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Check whether each listed ticker has enough history and volume to be ranked."""
    market = Market(spark, data_dir, settings)
    return eligibility_by_ticker(
        market.recent_bars, market.universe, settings.eligibility
    )


def eligible_bars(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Return the recent bars and sectors of all eligible tickers, the input to every run."""
    return Market(spark, data_dir, settings).eligible_bars


def bar_feed_audit(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Audit the feed per ticker for duplicates, revisions, late bars, gaps and missing sessions.

    Trading sessions are the dates on which the market index has a row.
    """
    index_bars = read_table(spark, data_dir, "index_bars")
    sessions = index_bars.filter(col("ticker") == settings.regime.index_ticker)
    return audit_feed(
        read_table(spark, data_dir, "daily_bars"), sessions, settings.run_at.time()
    )


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    closing_time: time = time(20),
    bars_dir: str | None = None,
) -> DataFrame:
    """List the tickers and date ranges to refetch, avoiding a full reload.

    A range covers consecutive sessions in the run's lookback period whose bars are missing, were
    fetched before `closing_time` or have a missing value. Bars are read from `bars_dir` if given,
    otherwise from the feed. Overwrites the `refetch_plan` table.
    """
    market = Market(spark, data_dir, settings)
    bars = (
        open_existing_bar_store(spark, bars_dir).read()
        if bars_dir
        else market.current_bars
    )
    sessions = market.sessions(settings.first_bar_date, settings.run_date)
    plan = find_refetch_ranges(bars, market.universe, sessions, closing_time)
    return write_table(plan, f"{resolve_output_dir(spark, output_dir)}/refetch_plan")


def next_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each ticker's first listed earnings date from the raw calendar, dropping time zones."""
    return first_listed_earnings(read_table(spark, data_dir, "earnings_calendar"))


def panel_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored wide-format price downloads into typed bars, one per file, line and ticker."""
    return parse_panels(read_table(spark, data_dir, "panel_files")).drop("fetched_at")


@scratch_scope()
def panel_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each ticker in each download, quarantining invalid ones and accepting the rest.

    Overwrites the `download_verdicts`, `quarantine` and `accepted_bars` tables. If nothing is
    accepted, writes the rejection reasons and then raises `NoValidDownloadsError`.
    """
    out = resolve_output_dir(spark, output_dir)
    validated = parse_and_validate_downloads(read_table(spark, data_dir, "panel_files"))
    validation_results = write_table(validated.verdicts, f"{out}/download_verdicts")
    write_table(validated.quarantined, f"{out}/quarantine")
    if validation_results.filter(col("status") == ACCEPTED).isEmpty():
        raise NoValidDownloadsError(
            f"no ticker of any download is usable; see {out}/quarantine"
        )
    write_table(validated.accepted, f"{out}/accepted_bars")
    return validation_results


@scratch_scope()
def bars_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new downloads, including restated histories, into the stored bars.

    The `bars` table is first loaded from the feed if it is missing, and only new or changed bars
    are written. The upsert is idempotent and safe to retry after an interruption. `action` shows
    how each bar now differs from the feed: `inserted`, `updated` or `kept`.
    """
    out = resolve_output_dir(spark, output_dir)
    with JobPool(spark) as pool:
        incoming_future = pool.submit(incoming_bars, spark, data_dir, out)
        store = ensure_bar_store(spark, data_dir, out)
    changes = stage_changes(store, incoming_future.result())
    if not changes.isEmpty():
        store.append(changes)
    action_expr = "CASE WHEN file_id IS NULL THEN 'kept' WHEN in_feed THEN 'updated' ELSE 'inserted' END"
    return store.read().selectExpr(
        *BAR_KEY, *PRICE_FIELDS, f"{action_expr} AS action", "file_id"
    )


@keeping_result_only
def restated_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads that would change a ticker's closes by over 1%, and flag likely stock splits.

    Run this before `bars_upsert`: a partially restated split would look like a price crash. Only
    bars that the upsert would apply are considered.
    """
    validated = parse_and_validate_downloads(read_table(spark, data_dir, "panel_files"))
    existing_bars = winners(
        candidates_from_feed(read_table(spark, data_dir, "daily_bars"))
    )
    return detect_restatements(
        select_upserts(
            winners(candidates_from_downloads(validated.accepted)), existing_bars
        )
    )


def parse_and_validate_downloads(downloads: DataFrame) -> ValidatedDownloads:
    """Parse downloads once and validate every ticker in them."""
    parsed = stage(parse_panels(downloads), "panels")
    validation_results = stage(request_verdicts(downloads, parsed), "verdicts")
    rejected = validation_results.filter(col("status") != ACCEPTED)
    quarantined = rejected.selectExpr("file_id", "ticker", "status AS reason")
    return ValidatedDownloads(
        validation_results, accepted_bars(parsed, validation_results), quarantined
    )


def ensure_bar_store(spark: SparkSession, data_dir: str, out: str) -> LayeredTable:
    """Return the output directory's bar table, loading it from the feed if it doesn't exist."""
    store = open_bar_store(spark, out)
    if not store.exists():
        _load_feed(store, data_dir)
    return store


def incoming_bars(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Quarantine invalid tickers from the downloads in `data_dir` and return the accepted bars."""
    validated = parse_and_validate_downloads(read_table(spark, data_dir, "panel_files"))
    write_table(validated.quarantined, f"{out}/quarantine")
    return candidates_from_downloads(validated.accepted)


def _load_feed(store: LayeredTable, data_dir: str) -> None:
    store.overwrite(
        winners(candidates_from_feed(read_table(store.spark, data_dir, "daily_bars")))
    )


JOBS = (
    universe_load,
    current_bars,
    ticker_eligibility,
    eligible_bars,
    bar_feed_audit,
    refetch_plan,
    next_earnings,
    panel_to_long,
    panel_quarantine,
    bars_upsert,
    restated_histories,
)
