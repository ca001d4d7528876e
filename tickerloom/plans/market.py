"""Lazily loaded inputs for a single run, so that a job reads only the tables it needs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.columns import BAR_KEY
from tickerloom.config import RunInputs, RunSettings
from tickerloom.errors import JobError, MissingColumnsError, MissingTableError
from tickerloom.frames import create_empty_df
from tickerloom.functions.clock import timestamp_literal
from tickerloom.model.store import load_model
from tickerloom.model.trees import TreeModel
from tickerloom.operators.bars import (
    drop_missing_closes,
    deduplicate_and_group_by_ticker,
    deduplicate_deliveries,
)
from tickerloom.operators.features import labelled_features, latest_features
from tickerloom.operators.guards import near_earnings, with_guard
from tickerloom.operators.regime import regime_as_of
from tickerloom.operators.universe import (
    filter_eligible,
    universe_from_listing,
    universe_from_standby,
    with_listing,
)
from tickerloom.parallel import JobPool
from tickerloom.sources.tables import (
    SCHEMAS,
    has_table,
    is_read_failure,
    read_path,
    read_table,
)
from tickerloom.storage.bar_store import open_bar_store
from tickerloom.storage.buckets import stage_by_ticker, estimate_task_count
from tickerloom.storage.layered import LayeredTable
from tickerloom.storage.scratch import stage

log = logging.getLogger(__name__)

_SNAPSHOT_COLUMNS = ("bars_after", "recent_move")


@dataclass(frozen=True)
class Market:
    """A view of a data directory for a single run.

    `given_universe`, `given_bars` and `given_snapshot` override the listing, the bar feed and the
    latest features, respectively. `as_known_then` excludes feed records fetched after the run time
    (a point-in-time view). `bucketed` means that `given_bars` come from a table bucketed by ticker.
    """

    spark: SparkSession
    data_dir: str
    settings: RunSettings = RunSettings()
    given_universe: DataFrame | None = None
    given_bars: DataFrame | None = None
    given_snapshot: DataFrame | None = None
    as_known_then: bool = False
    bucketed: bool = False

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def universe(self) -> DataFrame:
        if self.given_universe is not None:
            return self.given_universe
        return universe_from_listing(self.table("constituents"))

    @cached_property
    def n_listed(self) -> int:
        """The number of listed tickers, an upper bound on the eligible bars per date."""
        return self.universe.count()

    @cached_property
    def current_bars(self) -> DataFrame:
        """One bar per ticker and date, including bars with a missing close."""
        return (
            self._settled("daily_bars") if self.given_bars is None else self.given_bars
        )

    @cached_property
    def bars(self) -> DataFrame:
        """The current bars that have a close price, across all tickers and dates."""
        return drop_missing_closes(self.current_bars)

    @cached_property
    def recent_bars(self) -> DataFrame:
        """The bars in the run's lookback period. Spark pushes the date filter down to the scan."""
        return self.bars.filter(self._is_recent())

    def histories(self, date_filter: Column | str = "true") -> DataFrame:
        """Return the `bars` matching `date_filter`, for windows over the full price history.

        The feed is shuffled only once.
        """
        if self.given_bars is not None:
            return self.bars.filter(date_filter)
        feed_df = self._deliveries("daily_bars").filter(date_filter)
        return drop_missing_closes(
            deduplicate_and_group_by_ticker(feed_df, estimate_task_count(feed_df))
        )

    def with_staged_bars(self) -> Market:
        """Return a copy with the recent bars staged, for jobs that scan them twice."""
        recent_df = self.histories(self._is_recent())
        n_buckets = estimate_task_count(recent_df)
        partitioned_df = (
            recent_df
            if self.given_bars is None
            else recent_df.repartition(n_buckets, "ticker")
        )
        return replace(
            self, given_bars=stage_by_ticker(partitioned_df, "bars", n_buckets)
        )

    @cached_property
    def eligible_bars(self) -> DataFrame:
        return filter_eligible(
            self.recent_bars, self.universe, self.settings.eligibility
        )

    @cached_property
    def eligible_histories(self) -> DataFrame:
        """The `eligible_bars` read via `histories`, which is cheaper when computing all features."""
        recent_df = self.histories(self._is_recent())
        universe_df = self.universe
        if self.given_bars is None:
            # Avoid reshuffling the bars when joining a large listing that has more partitions.
            universe_df = universe_df.repartition(
                estimate_task_count(recent_df), "ticker"
            )
        return filter_eligible(recent_df, universe_df, self.settings.eligibility)

    def with_staged_features(
        self, require_rows: bool = False
    ) -> tuple[Market, DataFrame]:
        """Stage `labelled_features`. Return a market with their snapshot, and the features."""
        eligible_df = self.eligible_histories
        features_df = labelled_features(
            eligible_df, self.settings, require_rows, _SNAPSHOT_COLUMNS
        )
        features_df = stage(features_df, "features")
        return (
            replace(self, given_snapshot=features_df.filter("bars_after = 0")),
            features_df,
        )

    def with_staged_snapshot(self) -> tuple[Market, DataFrame, DataFrame]:
        """Return a market with a staged snapshot, the features, and their keys with `quintile`.

        Intended for jobs that read the features once. Only the keys, the quintiles and each
        ticker's last bar are staged.
        """
        features_df = labelled_features(
            self.eligible_histories, self.settings, also=_SNAPSHOT_COLUMNS
        )
        last_bar_sql = "IF(bars_after = 0, struct(*), NULL) AS last_bar"
        keys_df = stage(
            features_df.selectExpr(*BAR_KEY, "quintile", last_bar_sql), "keys"
        )
        snapshot_df = keys_df.filter("last_bar IS NOT NULL").select("last_bar.*")
        return (
            replace(self, given_snapshot=snapshot_df),
            features_df,
            keys_df.drop("last_bar"),
        )

    @cached_property
    def index_bars(self) -> DataFrame:
        return drop_missing_closes(self._settled("index_bars"))

    def sessions(self, start_date: date, end_date: date = date.max) -> list[date]:
        """Return the sorted trading dates in the range, based on the current market index rows."""
        index_df = self.table("index_bars").filter(
            col("ticker") == self.settings.regime.index_ticker
        )
        date_rows = (
            index_df.filter(col("date") >= start_date)
            .select("date")
            .distinct()
            .collect()
        )
        return sorted(day for (day,) in date_rows if day <= end_date)

    @cached_property
    def regime(self) -> Row:
        """The run's `regime_name` and `regime` code."""
        return regime_as_of(
            self.index_bars, self.settings.run_date, self.settings.regime
        ).first()

    @cached_property
    def earnings_flags(self) -> DataFrame:
        calendar_df = self.table("earnings_calendar")
        return near_earnings(calendar_df, self.settings.run_at, self.settings.guards)

    @cached_property
    def quote_pages(self) -> DataFrame:
        """The stored quote pages. They are optional because sentiment does not affect the picks."""
        if has_table(self.spark, self.data_dir, "news_pages"):
            return self.table("news_pages")
        log.warning("%s has no news_pages, so all news tone is neutral", self.data_dir)
        return create_empty_df(self.spark, SCHEMAS["news_pages"])

    def guarded_snapshot(self, require_rows: bool = False) -> DataFrame:
        """Return each complete ticker's latest features, listing position and guard result."""
        earnings_df = self.earnings_flags
        snapshot_df = self.given_snapshot
        if snapshot_df is None:
            guards = self.settings.guards
            snapshot_df = latest_features(
                self.eligible_bars, guards, require_rows, self.bucketed
            )
        return with_listing(with_guard(snapshot_df, earnings_df), self.universe)

    def todays_inputs(self, require_rows: bool = False) -> DataFrame:
        """Return the model inputs: the `guarded_snapshot` with the run date's regime."""
        with JobPool(self.spark) as pool:
            regime_future = pool.submit(lambda: self.regime)
            snapshot_df = self.guarded_snapshot(require_rows)
        return snapshot_df.withColumn("regime", lit(regime_future.result().regime))

    def saved_model(self, model_path: str | None = None) -> TreeModel:
        """Load the trained model from `model_path` if given, otherwise from `model_trees`."""
        if model_path:
            return load_model(self.spark, model_path).model
        return TreeModel.from_table(self.table("model_trees"))

    def _is_recent(self) -> Column:
        return col("date").between(self.settings.first_bar_date, self.settings.run_date)

    def _settled(self, table_name: str) -> DataFrame:
        return deduplicate_deliveries(self._deliveries(table_name))

    def _deliveries(self, table_name: str) -> DataFrame:
        feed_df = self.table(table_name)
        if self.as_known_then:
            feed_df = feed_df.filter(
                col("fetched_at") <= timestamp_literal(self.settings.run_at)
            )
        return feed_df


def open_market(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings,
    inputs: RunInputs = RunInputs(),
) -> Market:
    """Build a daily run's market, using the fallback tickers if the listing cannot be read."""
    market = Market(spark, data_dir, settings)
    if inputs.bars_dir:
        store = open_existing_bar_store(spark, inputs.bars_dir)
        market = replace(
            market, given_bars=store.read(settings.first_bar_date, settings.run_date)
        )
    listing_df = _try_read_listing(market, inputs.listing_path)
    if listing_df is not None:
        return replace(market, given_universe=universe_from_listing(listing_df))
    fallback_df = market.table("fallback_tickers")
    if market.given_bars is None:
        # The fallback list is short, so this filters out most of the feed before its first shuffle.
        feed_df = market.table("daily_bars").join(fallback_df, "ticker", "left_semi")
        market = replace(market, given_bars=deduplicate_deliveries(feed_df))
    return replace(market, given_universe=universe_from_standby(fallback_df))


def open_existing_bar_store(spark: SparkSession, bars_dir: str) -> LayeredTable:
    """Open the bar table in an earlier job's output directory, raising if it does not exist."""
    store = open_bar_store(spark, bars_dir)
    if not store.exists():
        raise MissingTableError(f"{bars_dir} holds no stored bars")
    return store


def _try_read_listing(market: Market, listing_path: str | None) -> DataFrame | None:
    """Read the listing, or warn and return None if it is missing or corrupt.

    Other failures are raised. A file at `listing_path` with the wrong columns, such as an error
    page, is treated as corrupt. A missing column in the data directory's own listing is an error,
    as it is for every table there.
    """
    try:
        if listing_path:
            listing_df = read_path(market.spark, listing_path, "constituents")
        else:
            listing_df = market.table("constituents")
        # Force a full scan with a no-op write to detect corruption anywhere in the files.
        listing_df.write.format("noop").mode("append").save()
    except (JobError, PySparkException, Py4JJavaError) as error:
        is_invalid_listing_file = listing_path and isinstance(
            error, MissingColumnsError
        )
        if not (is_invalid_listing_file or is_read_failure(error)):
            raise
        log.warning(
            "Using the standby ticker list, as the listing cannot be read: %s", error
        )
        return None
    return listing_df
