"""Test per-ticker indicators against worked examples and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_same_rows
from tests.support.sessions import session_settings
from tests.support.tables import create_bars_df, make_bars
from tickerloom.columns import TICKER_FEATURES
from tickerloom.operators import smoothing
from tickerloom.operators.features import ticker_indicators


def collect_indicators(spark, history, *names):
    rows = (
        ticker_indicators(create_bars_df(spark, history), names)
        .orderBy("date")
        .collect()
    )
    return {name: [row[name] for row in rows] for name in names}


def random_closes(seed, length):
    return list(
        100 * np.exp(np.random.default_rng(seed).normal(0, 0.02, length).cumsum())
    )


def test_halted_stock_has_exactly_flat_indicators(spark):
    names = ["lower_band", "upper_band", "bb_position", "rsi_14", "vol_spike", "vwap"]
    actual = collect_indicators(spark, make_bars([45.27] * 22, [0.0] * 22), *names)
    assert [actual[name][-1] for name in names] == [
        45.27,
        45.27,
        0.0,
        100.0,
        None,
        None,
    ]


def test_extreme_prices_yield_null_or_finite_values(spark):
    history = make_bars(
        [1e-300, 1e300, 0.0, -1e-10, 1.7e308, -1.7e308] * 5, [1e308, -1.0] * 15
    )
    for values in collect_indicators(spark, history, *TICKER_FEATURES).values():
        assert all(value is None or np.isfinite(value) for value in values)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.integers(1, 50_000).map(lambda cents: cents / 100), min_size=20, max_size=80
    )
)
def test_indicators_match_pandas(spark, closes):
    actual = collect_indicators(
        spark, make_bars(closes), "rsi_14", "upper_band", "dist_20d_high"
    )
    close = pd.Series(closes)
    gain, loss = (
        delta.clip(lower=0)
        .fillna(0)
        .ewm(alpha=1 / 14, adjust=False, min_periods=14)
        .mean()
        for delta in (close.diff(), -close.diff())
    )
    expected = {
        "rsi_14": (100 - 100 / (1 + gain / loss)).mask(loss == 0, 100),
        "upper_band": close.rolling(20).apply(
            lambda bars: bars.mean() + 2 * bars.std(), raw=True
        ),
        "dist_20d_high": close / close.rolling(20).max() - 1,
    }
    for name, values in expected.items():
        np.testing.assert_allclose(np.array(actual[name], float), values, atol=1e-9)


def test_indicators_are_independent_of_future_bars_and_other_tickers(spark):
    history = make_bars(random_closes(1, 60))
    baseline_df = ticker_indicators(create_bars_df(spark, history[:40]))
    extended_df = ticker_indicators(
        create_bars_df(spark, make_bars([1.0] * 50, ticker="0"), history[::-1])
    )
    assert_same_rows(
        extended_df.join(baseline_df, ["ticker", "date"], "left_semi"),
        baseline_df,
        tolerance=0,
    )


def test_smoothing_preserves_state_across_batches(spark, monkeypatch):
    lengths = [1, 3, 70, 21, 7, 14, 200, 5, 35]
    bars_df = create_bars_df(
        spark, *(make_bars(random_closes(n, n), ticker=f"T{n}") for n in lengths)
    )
    expected = ticker_indicators(bars_df).toArrow()
    monkeypatch.setattr(smoothing, "_ROWS_PER_STEP", 10)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(ticker_indicators(bars_df), expected, tolerance=0)
