"""Indicators smoothed over a ticker's full history (Wilder, 1978).

Each value depends on the previous one, a recurrence that window functions cannot express, so this
is the only indicator step that runs in NumPy. Spark partitions and sorts the bars. Each task then
iterates over time once, vectorized across tickers, so the cost per bar is independent of the
number of tickers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.columns import BAR_KEY, TICKER_FEATURES
from tickerloom.functions.numeric import finite_or_null_sql
from tickerloom.operators.packing import PACKED_FEATURES, pack_features
from tickerloom.operators.rolling import EPSILON

# Bars with a non-null `known_n_bars` hold precomputed `SMOOTHING_STATE` columns under this prefix,
# and smoothing resumes from that state. A ticker needs `WARM_UP_BARS` such bars or its full history.
KNOWN_PREFIX = "known_"
SMOOTHING_STATE = (
    "gain_5",
    "loss_5",
    "gain_14",
    "loss_14",
    "atr_5",
    "atr_14",
    "atr_20",
)
WARM_UP_BARS = 20

_INPUTS = ("bar_no", "close", "close_change", "true_range")
_ROWS_PER_STEP = 50_000

SMOOTHED_INDICATORS: dict[str, Callable[[_TickerHistories], np.ndarray]] = {
    "rsi_5": lambda bars: bars.relative_strength(5),
    "rsi_14": lambda bars: bars.relative_strength(14),
    "gain_5": lambda bars: bars.average_move("gain", 5),
    "loss_5": lambda bars: bars.average_move("loss", 5),
    "gain_14": lambda bars: bars.average_move("gain", 14),
    "loss_14": lambda bars: bars.average_move("loss", 14),
    "atr_5": lambda bars: bars.average_range(5),
    "atr_14": lambda bars: bars.average_range(14),
    "atr_20": lambda bars: bars.average_range(20),
    "atr_pct": lambda bars: bars.average_range(14) / (bars.close + EPSILON),
    "vol_compression": lambda bars: bars.average_range(5)
    / (bars.average_range(20) + EPSILON),
}


def select_indicators(
    rolling_df: DataFrame, columns: Sequence[str], grouped: bool = False
) -> DataFrame:
    """Select columns from `with_rolling_indicators`, `SMOOTHED_INDICATORS` and `PACKED_FEATURES`.

    Spark cannot prune columns through `mapInArrow`, hence the explicit list. That step is skipped
    if `rolling_df` already has all the columns. In both cases, non-finite values become null.
    Set `grouped` if `rolling_df` comes directly from its window step, to reuse that partitioning.
    """
    passthrough_cols = [name for name in columns if name in rolling_df.columns]
    if len(passthrough_cols) == len(columns):
        double_cols = {name for name, dtype in rolling_df.dtypes if dtype == "double"}
        select_exprs = (
            f"{finite_or_null_sql(name)} AS {name}" if name in double_cols else name
            for name in columns
        )
        return rolling_df.selectExpr(*select_exprs)

    def smooth(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_ticker(batches):
            arrays = map(_TickerHistories(table).column, columns)
            yield from pa.table(list(arrays), names=list(columns)).to_batches()

    cols_to_pack = TICKER_FEATURES if PACKED_FEATURES in columns else ()
    state_cols = (name for name in rolling_df.columns if name.startswith(KNOWN_PREFIX))
    input_cols = {*BAR_KEY, *passthrough_cols, *cols_to_pack, *state_cols, *_INPUTS}
    input_df = rolling_df.selectExpr(
        *(name for name in rolling_df.columns if name in input_cols)
    )
    dtypes = {**dict.fromkeys(SMOOTHED_INDICATORS, "double"), PACKED_FEATURES: "binary"}
    dtypes.update(input_df.dtypes)
    # The window step already has this partitioning and order, so Spark adds no shuffle or sort.
    sorted_df = (
        input_df if grouped else input_df.repartition("ticker")
    ).sortWithinPartitions(*BAR_KEY)
    return sorted_df.mapInArrow(
        smooth, ", ".join(f"{name} {dtypes[name]}" for name in columns)
    )


def _nullify_non_finite(values: pa.ChunkedArray) -> pa.ChunkedArray:
    is_double = pa.types.is_floating(values.type)
    return pc.if_else(pc.is_finite(values), values, None) if is_double else values


def _rebatch_by_ticker(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of bounded size, splitting only at ticker boundaries."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        ticker_starts = np.flatnonzero(batch["bar_no"].to_numpy() == 1)
        if len(ticker_starts) and sum(map(len, buffer)) >= _ROWS_PER_STEP:
            yield pa.Table.from_batches([*buffer, batch.slice(0, ticker_starts[-1])])
            buffer, batch = [], batch.slice(ticker_starts[-1])
        buffer.append(batch)
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


class _TickerHistories:
    """Sorted bar histories for a batch of tickers. NaN represents a missing value."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table
        self.bar_no, self.close, self.change, self.true_range = (
            table[name].to_numpy() for name in _INPUTS
        )
        # steps[k] holds the row indices of each ticker's bar k + 1; the preceding row is bar k.
        sorted_indices = np.argsort(self.bar_no, kind="stable")
        self.steps = np.split(sorted_indices, np.bincount(self.bar_no).cumsum()[1:-1])
        if f"{KNOWN_PREFIX}n_bars" in table.column_names:
            is_new = table[f"{KNOWN_PREFIX}n_bars"].is_null().to_numpy()
            self.steps = [indices[is_new[indices]] for indices in self.steps]

    def column(self, name: str) -> pa.ChunkedArray:
        if name == PACKED_FEATURES:
            return pa.chunked_array([pack_features(map(self.column, TICKER_FEATURES))])
        if name in self.table.column_names:
            return _nullify_non_finite(self.table[name])
        with np.errstate(all="ignore"):
            return _nullify_non_finite(
                pa.chunked_array([SMOOTHED_INDICATORS[name](self)])
            )

    def relative_strength(self, n: int) -> np.ndarray:
        """Compute the relative strength index (RSI), from 0 to 100; NaN before bar `n`."""
        gain = self.average_move("gain", n)
        loss = self.average_move("loss", n)
        rsi = np.where(loss == 0, 100.0, 100 - 100 / (1 + gain / loss))
        return np.where(self.bar_no < n, np.nan, rsi)

    def average_move(self, kind: str, n: int) -> np.ndarray:
        """Compute the smoothed close-to-close `gain` or `loss`, seeded with 0."""
        weighted_moves = (
            np.maximum(self.change if kind == "gain" else -self.change, 0) / n
        )
        average = self._known_or_zero(f"{kind}_{n}")
        for indices in self.steps[1:]:
            average[indices] = (1 - 1 / n) * average[indices - 1] + weighted_moves[
                indices
            ]
        return average

    def average_range(self, n: int) -> np.ndarray:
        """Compute the average true range (ATR).

        It is 0 before bar `n`, seeded with the mean true range at bar `n`, and smoothed after that.
        Once seeded, a missing true range propagates NaN to all later bars.
        """
        atr = self._known_or_zero(f"atr_{n}")
        if len(self.steps) >= n:
            indices = self.steps[n - 1]
            seed_ranges = self.true_range[indices + np.arange(1 - n, 1)[:, None]]
            atr[indices] = np.nansum(seed_ranges, axis=0) / (
                ~np.isnan(seed_ranges)
            ).sum(axis=0)
        for indices in self.steps[n:]:
            atr[indices] = (atr[indices - 1] * (n - 1) + self.true_range[indices]) / n
        return atr

    def _known_or_zero(self, name: str) -> np.ndarray:
        if KNOWN_PREFIX + name not in self.table.column_names:
            return np.zeros(len(self.table))
        has_state = self.table[f"{KNOWN_PREFIX}n_bars"].is_valid().to_numpy()
        return np.where(has_state, self.table[KNOWN_PREFIX + name].to_numpy(), 0.0)
