"""Compute model features and labels for every bar, or for each ticker's latest bar only."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    flatten,
    sort_array,
)

from tickerloom.columns import (
    BAR_KEY,
    CONTEXT_FEATURES,
    CORE_FEATURES,
    MODEL_FEATURES,
    PEER_FEATURES,
    PRICE_FIELDS,
    TICKER_FEATURES,
)
from tickerloom.config import LABEL_HORIZON, GuardRules, RunSettings
from tickerloom.errors import NoEligibleTickersError
from tickerloom.frames import derive
from tickerloom.functions.scores import BOUNCE_INPUTS, bounce_score
from tickerloom.functions.series import BAR_NO, FULL_TICKER_WINDOW
from tickerloom.operators.guards import (
    bars_for_move_guard,
    latest_bar_indicators,
    with_recent_move,
)
from tickerloom.operators.labels import quintile_edges, with_quintile
from tickerloom.operators.packing import PACKED_FEATURES
from tickerloom.operators.rolling import forward_return, with_rolling_indicators
from tickerloom.operators.sectors import (
    SECTOR_DAY_KEY,
    SECTOR_FEATURES,
    SECTOR_INPUTS,
    aggregate_sector_days,
    with_rank_in_sector,
)
from tickerloom.operators.smoothing import SMOOTHED_INDICATORS, select_indicators
from tickerloom.operators.stretches import pack_chunks
from tickerloom.parallel import JobPool
from tickerloom.storage.buckets import stage_by_ticker, estimate_task_count
from tickerloom.storage.scratch import stage

# These model features have no historical data, so they default to neutral values. Only `regime` is
# ever populated, and only when scoring the current day's bars.
_NEUTRAL_CONTEXT = {"regime": "0", "news_flag": "0", "sentiment_score": "0D"}
# Maps each column that is not computed per ticker to the columns it depends on.
_FEATURE_DEPENDENCIES = {
    **dict.fromkeys(SECTOR_FEATURES, SECTOR_INPUTS),
    **dict.fromkeys(_NEUTRAL_CONTEXT, ()),
    "rank_in_sector": ("ret_5d",),
    "bounce_score": BOUNCE_INPUTS,
    "quintile": ("forward_return",),
}
_BASE_COLUMNS = (*BAR_KEY, "sector")
_IS_COMPLETE = f"{PACKED_FEATURES} IS NOT NULL"
# All columns that are compared across tickers.
_CROSS_SECTIONAL_INPUTS = (*SECTOR_INPUTS, "ret_5d", "forward_return")
# Up to this many indicators, staging them is cheaper than recomputing them from staged bars.
_MAX_NARROW_INDICATORS = 12
_BROADCAST_SECTOR_DAYS = 500_000


def ticker_indicators(
    bars: DataFrame,
    columns: Sequence[str] = TICKER_FEATURES,
    horizon: int = LABEL_HORIZON,
    grouped: bool = False,
) -> DataFrame:
    """Return ticker, date and the requested rolling or smoothed indicators.

    Requires one shuffle by ticker, or none if the bars are already `grouped` by ticker.
    """
    return select_indicators(
        with_rolling_indicators(bars, horizon), [*BAR_KEY, *columns], grouped
    )


def bar_features(
    eligible: DataFrame,
    columns: Sequence[str] = MODEL_FEATURES,
    settings: RunSettings = RunSettings(),
    require_rows: bool = False,
    other_horizons: Sequence[int] = (),
) -> DataFrame:
    """Return ticker, date, sector and the requested `columns` for every eligible bar.

    Besides indicators and model features, `columns` may include `forward_return`, `label_date`,
    `quintile` and `recent_move`. Only these columns and their dependencies are computed. A small
    indicator set is staged so the passes for sector aggregates and quintile edges can reuse it.
    The full set is 10x the size of the bars, so it is neither staged nor shuffled. Instead, the
    bars are staged, a few return columns are compared across tickers, and the indicators are
    computed last, each time the result is read.

    Also adds a forward return and a quintile for each of `other_horizons`; see `select_horizon`.
    """
    return FeatureSource(
        eligible, columns, settings, require_rows, other_horizons
    ).select(columns)


class FeatureSource:
    """Holds the staged data behind `bar_features` so that multiple queries can reuse it."""

    def __init__(
        self,
        eligible: DataFrame,
        columns: Sequence[str] = MODEL_FEATURES,
        settings: RunSettings = RunSettings(),
        require_rows: bool = False,
        other_horizons: Sequence[int] = (),
    ) -> None:
        self._settings = settings
        ticker_cols = _per_ticker_inputs(columns)
        self._other_labels = {
            horizon: _label_names(horizon) for horizon in other_horizons
        }
        self._is_wide = (
            PACKED_FEATURES in ticker_cols or len(ticker_cols) > _MAX_NARROW_INDICATORS
        )
        if self._is_wide:
            self._n_buckets = estimate_task_count(eligible)
            self._rows = stage_by_ticker(eligible, "bars", self._n_buckets)
            self._history = self._indicators(self._rows, _CROSS_SECTIONAL_INPUTS)
            tickers = self._rows.select("ticker").distinct()
        else:
            self._rows = self._history = stage(
                self._indicators(eligible, ticker_cols), "indicators"
            )
            tickers = self._history.filter("bar_no = 1")
        self._n_tickers = _count_tickers(tickers, require_rows)

    def select(self, columns: Sequence[str], since: date | None = None) -> DataFrame:
        """Return the `bar_features` rows. Dates before `since` are neither ranked nor returned."""
        df, history = self._rows, self._history
        required_cols = _expand_dependencies(columns)
        ticker_cols = _per_ticker_inputs(columns)
        date_filter = f"date >= DATE '{since}'" if since else "true"
        with JobPool(df.sparkSession) as pool:
            edges_future = (
                pool.submit(lambda: self._edges)
                if "quintile" in required_cols
                else None
            )
            other_edges_futures = [
                (names, pool.submit(self._edges_of, names["forward_return"]))
                for names in self._other_labels.values()
            ]
            needs_sectors = any(name in required_cols for name in SECTOR_FEATURES)
            sectors_future = (
                pool.submit(self._sectors, date_filter) if needs_sectors else None
            )
            if "rank_in_sector" in required_cols:
                returns = (
                    history.select(*_BASE_COLUMNS, "ret_5d")
                    if self._is_wide
                    else history
                )
                ranked = with_rank_in_sector(
                    returns.filter(date_filter), self._n_tickers, True
                )
                df = (
                    _join_sector_ranks(df, ranked, self._n_buckets)
                    if self._is_wide
                    else ranked
                )
                ticker_cols.append("rank_in_sector")
            if self._is_wide:
                df = self._indicators(df, ticker_cols)
        if sectors_future:
            df = df.join(sectors_future.result(), SECTOR_DAY_KEY, "left")
        if edges_future:
            df = with_quintile(df, edges_future.result())
        for names, future in other_edges_futures:
            df = with_quintile(
                df, future.result(), names["forward_return"], names["quintile"]
            )
            columns = [*columns, *names.values()]
        if "bounce_score" in required_cols:
            df = df.withColumn("bounce_score", bounce_score())
        return derive(df.filter(date_filter), _NEUTRAL_CONTEXT).selectExpr(
            *_BASE_COLUMNS, *columns
        )

    def scorable(
        self, columns: Sequence[str] = (), since: date | None = None
    ) -> DataFrame:
        """Return bars with complete features, packed for scoring, plus any extra `columns`."""
        inputs = dict.fromkeys(
            [PACKED_FEATURES, *PEER_FEATURES, *CONTEXT_FEATURES, *columns]
        )
        return self.select(list(inputs), since).filter(_IS_COMPLETE)

    def staged_labels(self) -> DataFrame:
        """Stage the training keys and `quintile`. Completeness depends only on ticker features."""
        df = filter_trainable(
            self.select([PACKED_FEATURES, "quintile"]).filter(_IS_COMPLETE)
        )
        return stage(df.select(*BAR_KEY, "quintile"), "labels")

    @cached_property
    def _edges(self) -> DataFrame:
        return self._edges_of("forward_return")

    def _edges_of(self, column: str) -> DataFrame:
        returns = self._history.withColumn("forward_return", col(column))
        return quintile_edges(returns, self._n_tickers)

    def _sectors(self, date_filter: str) -> DataFrame:
        # Keep each ticker's first bar regardless of date, as it is used to count sector members.
        sector_days = aggregate_sector_days(
            self._history.filter(f"{date_filter} OR bar_no = 1")
        )
        return _stage_sector_days(sector_days.filter(date_filter))

    def _indicators(self, bars: DataFrame, names: Sequence[str]) -> DataFrame:
        return_exprs = {
            x["forward_return"]: forward_return(n)
            for n, x in self._other_labels.items()
        }
        indicators = with_rolling_indicators(
            derive(bars, return_exprs), self._settings.horizon
        )
        if "recent_move" in names:
            indicators = with_recent_move(indicators, self._settings.guards)
        return select_indicators(
            indicators, [*_BASE_COLUMNS, *names, *return_exprs], grouped=True
        )


def latest_features(
    eligible: DataFrame,
    guards: GuardRules = GuardRules(),
    require_rows: bool = False,
    bucketed: bool = False,
) -> DataFrame:
    """Compute the model features and `recent_move` for each ticker's latest bar, however stale.

    Tickers whose latest bar lacks a core feature are dropped, with no fallback to an earlier bar.
    The values match `bar_features` but are much cheaper to compute: only the smoothed indicators
    and two returns use the full history, and the rest use each ticker's last few bars.
    If the bars are `bucketed` by ticker, the returns need no shuffle and so are not staged.
    """
    smoothed_cols = [name for name in TICKER_FEATURES if name in SMOOTHED_INDICATORS]
    history_cols = [*_BASE_COLUMNS, "bars_after", "ret_5d", *SECTOR_INPUTS]
    in_tail = f"bars_after < {bars_for_move_guard(guards)}"
    indicators = with_rolling_indicators(eligible)
    if bucketed:
        history = select_indicators(indicators, history_cols)
        tail_cols = [*_BASE_COLUMNS, "bars_after", *PRICE_FIELDS, *smoothed_cols]
        recent_bars = stage(
            select_indicators(indicators, tail_cols, grouped=True).filter(in_tail),
            "tails",
        )
    else:
        full_history = select_indicators(
            indicators, [*history_cols, *PRICE_FIELDS, *smoothed_cols]
        )
        # Nulls take almost no space in Parquet, so store only the returns for older bars.
        masked_exprs = [
            f"IF({in_tail}, {x}, NULL) AS {x}" for x in (*PRICE_FIELDS, *smoothed_cols)
        ]
        history = stage(
            full_history.selectExpr(*history_cols, *masked_exprs), "indicators"
        )
        recent_bars = history.filter(in_tail)
    is_last = "bars_after = 0"
    n_tickers = _count_tickers(recent_bars.filter(is_last), require_rows)

    # Peer features are needed only for sector-date pairs that contain some ticker's latest bar.
    sectors = _stage_sector_days(
        aggregate_sector_days(history, needed=f"bool_or({is_last})").filter("needed")
    )
    peers = history.join(sectors, SECTOR_DAY_KEY, "left_semi")
    peers = peers.selectExpr(*_BASE_COLUMNS, "ret_5d", f"{is_last} AS is_last")
    ranked = with_rank_in_sector(peers, n_tickers).filter("is_last")
    peer_features = ranked.join(sectors, SECTOR_DAY_KEY).select(
        "ticker", *PEER_FEATURES
    )
    recent_bars = recent_bars.selectExpr(*_BASE_COLUMNS, *PRICE_FIELDS, *smoothed_cols)
    latest = select_indicators(
        latest_bar_indicators(recent_bars, guards),
        [*_BASE_COLUMNS, *TICKER_FEATURES, "recent_move"],
    )
    df = latest.join(peer_features, "ticker").withColumn("bounce_score", bounce_score())
    return (
        derive(df, _NEUTRAL_CONTEXT)
        .dropna(subset=list(CORE_FEATURES))
        .selectExpr(*_BASE_COLUMNS, *MODEL_FEATURES, "recent_move")
    )


def labelled_features(
    eligible: DataFrame,
    settings: RunSettings = RunSettings(),
    require_rows: bool = False,
    also: Sequence[str] = (),
    other_horizons: Sequence[int] = (),
) -> DataFrame:
    """Return the bars that have all model features, with labels where available.

    Incomplete bars are dropped last, so they still contribute to sector aggregates and quintile
    edges. A bar with complete ticker features always has sector features and a rank too.
    """
    columns = [*MODEL_FEATURES, "forward_return", "label_date", "quintile", *also]
    df = bar_features(eligible, columns, settings, require_rows, other_horizons)
    return df.dropna(subset=list(TICKER_FEATURES))


def scorable_bars(
    eligible: DataFrame,
    columns: Sequence[str] = (),
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Return bars with complete features, packed for scoring, plus any extra `columns`."""
    return FeatureSource(eligible, settings=settings).scorable(columns)


def filter_trainable(labelled: DataFrame) -> DataFrame:
    """Keep the rows with a non-null label, for training or evaluation."""
    return labelled.filter("quintile IS NOT NULL")


def select_horizon(labelled: DataFrame, horizon: int) -> DataFrame:
    """Replace `forward_return` and `quintile` with the values for one of `other_horizons`."""
    labels = {
        name: col(source_col) for name, source_col in _label_names(horizon).items()
    }
    return labelled.withColumns(labels).drop("label_date")


def _label_names(horizon: int) -> dict[str, str]:
    return {name: f"{name}_{horizon}" for name in ("forward_return", "quintile")}


def _expand_dependencies(columns: Iterable[str]) -> list[str]:
    """Return the columns and their transitive dependencies, without duplicates."""
    nested = (
        [name, *_expand_dependencies(_FEATURE_DEPENDENCIES.get(name, ()))]
        for name in columns
    )
    return list(dict.fromkeys(name for names in nested for name in names))


def _per_ticker_inputs(columns: Iterable[str]) -> list[str]:
    """Return `bar_no` and the per-ticker columns needed to compute `columns`."""
    return [
        name
        for name in _expand_dependencies(["bar_no", *columns])
        if name not in _FEATURE_DEPENDENCIES
    ]


def _join_sector_ranks(bars: DataFrame, ranked: DataFrame, n_buckets: int) -> DataFrame:
    """Join `rank_in_sector` to bucketed bars, shuffling only the ranks, into one array per ticker.

    The arrays are indexed from the end, so earlier bars may get a null rank.
    """
    chunks = pack_chunks(ranked.select(*BAR_KEY, "rank_in_sector"), ["ticker"])
    date_rank_pairs = flatten(collect_list(arrays_zip("date", "rank_in_sector")))
    ranks_by_date = sort_array(date_rank_pairs)["rank_in_sector"]
    rank_arrays = (
        chunks.repartition(n_buckets, "ticker")
        .groupBy("ticker")
        .agg(ranks_by_date.alias("ranks"))
    )
    rank_arrays = stage_by_ticker(rank_arrays, "ranks", n_buckets).hint("shuffle_hash")
    index_from_end = f"int({BAR_NO} - count(*) {FULL_TICKER_WINDOW} - 1)"
    numbered = derive(bars, {"place": index_from_end}).join(rank_arrays, "ticker")
    return numbered.selectExpr(
        *bars.columns, "try_element_at(ranks, place) AS rank_in_sector"
    )


def _stage_sector_days(days: DataFrame) -> DataFrame:
    """Stage daily sector aggregates, with a broadcast hint unless there are thousands of sectors."""
    days = stage(days, "sectors")
    return broadcast(days) if days.count() <= _BROADCAST_SECTOR_DAYS else days


def _count_tickers(distinct_tickers: DataFrame, require_rows: bool) -> int:
    """Return the ticker count, which is an upper bound on the number of rows per date."""
    n_tickers = distinct_tickers.count()
    if require_rows and not n_tickers:
        raise NoEligibleTickersError(
            "no listed ticker has enough history and trading volume"
        )
    return n_tickers
