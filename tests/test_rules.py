"""Test boundary conditions for scores, tags, guards, regimes and trade rules."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support.tables import FIRST_DAY, create_bars_df, column, make_bars
from tickerloom.config import Lexicon
from tickerloom.frames import create_small_df
from tickerloom.functions.keywords import count_keywords
from tickerloom.functions.scores import (
    BOUNCE_INPUTS,
    MOMENTUM_INPUTS,
    bounce_score,
    momentum_score,
)
from tickerloom.functions.signals import SIGNAL_INPUTS, matching_tags, signal_text
from tickerloom.functions.trades import confidence, trade_side
from tickerloom.operators.guards import latest_moves, near_earnings
from tickerloom.operators.regime import regime_as_of, with_regime_name


def assert_cases(spark, input_cols, expression, cases):
    """Check `cases`, a map of input rows to expected results. Column types default to double."""
    schema = ", ".join(name if " " in name else f"{name} double" for name in input_cols)
    results = [
        row[0]
        for row in create_small_df(spark, cases, schema).select(expression).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_bounce_score_is_exact_at_thresholds(spark):
    cases = {
        (20, 0, 3, 0.5, 0.6): 0.6,
        (25, -0.2, 2, 0.9, 0.5): 0.4,
        (0, -1, 9, 1, 1): 1.0,
        (None,) * 5: 0.0,
    }
    assert_cases(spark, BOUNCE_INPUTS, bounce_score(), cases)


def test_momentum_score_caps_volume_spike_and_propagates_null(spark):
    cases = {
        (0.02, 6, 40, 0.6, 0.8): pytest.approx(0.536),
        (0.02, None, 40, 0.6, 0.8): None,
    }
    assert_cases(spark, MOMENTUM_INPUTS, momentum_score(), cases)


def test_signal_text_shows_first_three_tags(spark):
    cases = {
        (2, 20, 0.5, 0.8, 0, 0.5, 0): "Vol spike + RSI oversold + Vol squeeze",
        (1.5, 70, 0.7, 0.3, 97 / 100 - 1, 0.1, 0.6): "Sharp pullback",
        (None,) * 7: "Mixed signals",
    }
    assert_cases(spark, SIGNAL_INPUTS, signal_text(matching_tags()), cases)


def test_trade_sides(spark):
    cases = {
        (0.9, 0.61, 0.0, 0): "buy",
        (0.9, 0.6, 0.65, 0): "buy",
        (0.9, 0.6, 0.6, 0): None,
        (0.89, 0.9, 1.0, 0): None,
        (0.1, 0.24, 0.4, -0.09): "short",
        (0.1, 0.25, 0.0, 0): None,
        (0.1, 0.1, 0.45, 0): None,
        (0.1, 0.1, 0.0, -0.1): None,
        (1 / 9, 0.0, 0.0, 0): None,
    }
    assert_cases(
        spark, ["cross_rank", "score", "bounce_score", "ret_20d"], trade_side(), cases
    )


def test_confidence(spark):
    cases = {
        ("buy", 0.66): "HIGH",
        ("buy", 0.65): "MED",
        ("buy", 0.55): "LOW",
        ("short", 0.34): "HIGH",
        ("short", 0.35): "MED",
        ("short", 0.45): "LOW",
    }
    assert_cases(spark, ["side string", "score"], confidence(), cases)


def test_keyword_count_includes_substring_and_overlapping_matches(spark):
    cases = {("executive",): 1, ("missell",): 2, ("weak, 新weak",): 2, ("",): 0}
    assert_cases(
        spark, ["text string"], count_keywords(col("text"), Lexicon().negative), cases
    )


def test_move_guard_flags_recent_high_volume_moves(spark):
    flat_closes = [100.0] * 24
    base_volumes = [100.0] * 24
    bars_df = create_bars_df(
        spark,
        make_bars([*flat_closes, 110], [*base_volumes, 400], "hit"),
        make_bars([*flat_closes, 110], [*base_volumes, 320], "light volume"),
        make_bars([*flat_closes[1:], 110], [*base_volumes[1:], 400], "short history"),
        make_bars(
            [*flat_closes, 90, 90, 120], [*base_volumes, 400, 100, 900], "two hits"
        ),
        make_bars(
            [*flat_closes, *[110] * 5], [*base_volumes, 400, *[100] * 4], "fifth last"
        ),
        make_bars(
            [*flat_closes, *[110] * 6], [*base_volumes, 400, *[100] * 5], "sixth last"
        ),
        make_bars([*flat_closes, 110], [*base_volumes[1:], None, 400], "gap in volume"),
    )
    assert dict(latest_moves(bars_df).select("ticker", "reason").collect()) == {
        "hit": "10.0% on 3.5x volume",
        "two hits": "-10.0% on 3.5x volume",
        "fifth last": "10.0% on 3.5x volume",
    }


def test_days_to_earnings_are_rounded_down(spark):
    date_strings = [
        "2024-06-13",
        "2024-06-13 21:29:59",
        "2024-06-13T21:30:00+09:00",
        "2024-06-14",
    ]
    date_strings += ["2024-06-21", "2024-06-21 21:30:00", "2024-06-22"]
    schema = "ticker string, pos int, earnings_date string"
    calendar_df = create_small_df(
        spark, [(text, 0, text) for text in date_strings], schema
    )
    flags_df = near_earnings(calendar_df, datetime(2024, 6, 13, 21, 30))
    assert dict(flags_df.select("ticker", "reason").collect()) == {
        "2024-06-13T21:30:00+09:00": "Earnings in 0 days",
        "2024-06-14": "Earnings in 0 days",
        "2024-06-21": "Earnings in 7 days",
    }


@pytest.mark.parametrize(
    ("closes", "regime"),
    [
        ([], "choppy"),
        ([1.002**k for k in range(21)], "choppy"),
        ([1.002**k for k in range(22)], "trend_up"),
        ([0.998**k for k in range(22)], "choppy"),
        ([0.99**k * (1 + k % 2 / 50) for k in range(22)], "volatile_down"),
    ],
)
def test_regime_classification(spark, closes, regime):
    (row,) = regime_as_of(
        create_bars_df(spark, make_bars(closes, ticker="SPY")), date(2024, 2, 1)
    ).collect()
    assert (row.n_closes, row.regime_name) == (len(closes), regime)


def test_regime_is_forward_filled_until_next_index_bar(spark):
    index_df = create_bars_df(
        spark, make_bars([1.002**k for k in range(22)], ticker="SPY")
    )
    dates = [FIRST_DAY + timedelta(days=offset) for offset in (-1, 20, 21, 40)]
    regimes_df = with_regime_name(
        create_small_df(spark, zip(dates), "date date"), index_df, dates[-1]
    )
    assert column(regimes_df, "regime_name", "date") == [
        "choppy",
        "choppy",
        "trend_up",
        "trend_up",
    ]
