"""Test jobs and metrics on small inputs with hand-calculated expected results."""

from __future__ import annotations
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pytest import approx
from tests.support.tables import FIRST_DAY, create_bars_df, make_bars, write_input
from tickerloom.config import EligibilityRules, RunSettings
from tickerloom.frames import create_small_df
from tickerloom.model.metrics import calibration
from tickerloom.model.trees import Tree, TreeModel
from tickerloom.operators import backtest, studies
from tickerloom.operators.scoring import with_rule_scores
from tickerloom.plans import ingest, news

PERMISSIVE_SETTINGS = RunSettings(
    eligibility=EligibilityRules(min_bars=1, min_volume=0)
)


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def make_timestamp(number: int, hour: int) -> datetime:
    return datetime(2024, 1, 1 + number, hour)


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    """Write inputs where A, B and C have 3-bar returns of 10%, -20% and 40% on day 4; D is stale."""
    data_dir = tmp_path_factory.mktemp("tiny")
    closes = {
        "A": [10, 10, 10, 11, 12, 13, 15],
        "B": [10, 9, 9, 8],
        "C-X": [10, 10, 10, 14],
        "D": [5],
    }
    bars = [
        bar
        for ticker, history in closes.items()
        for bar in make_bars(history, ticker=ticker)
    ]
    feed = [(n, *bar, make_timestamp(bar[1].day - 1, 21)) for n, bar in enumerate(bars)]
    write_input(data_dir, "daily_bars", feed)
    constituents = [
        (1, "C.X", "Old"),
        (2, "A", "Banks"),
        (4, None, "Banks"),
        (5, "B", "Banks"),
    ]
    write_input(
        data_dir, "constituents", [*constituents, (7, "D", "Banks"), (9, "C-X", None)]
    )
    headlines = [
        (1, make_timestamp(0, 9), "Strong growth"),
        (2, make_timestamp(0, 22), "A miss"),
        (3, make_timestamp(9, 9), "Beat"),
    ]
    write_input(
        data_dir, "headlines", [(n, "A", t, t, text) for n, t, text in headlines * 2]
    )
    return str(data_dir)


def test_universe_load_normalizes_and_deduplicates_tickers(spark, tiny_dir):
    banks = [
        (ticker, "Banks", position, 1)
        for ticker, position in (("A", 2), ("B", 5), ("D", 7))
    ]
    assert set(ingest.universe_load(spark, tiny_dir).collect()) == {
        *banks,
        ("C-X", None, 1, 2),
    }


def test_news_after_run_cutoff_is_assigned_to_next_bar(spark, tiny_dir):
    first, second = sorted(news.sentiment_forward_returns(spark, tiny_dir).collect())
    assert (first.date, first[2:]) == (day(0), approx((1, 2, 0, 2 / 3, 0.3)))
    assert (second.date, second[2:]) == (day(1), approx((1, 0, 1, -0.5, 0.5)))


def test_bar_feed_audit_counts_data_quality_issues(spark, tmp_path):
    def make_feed_row(bar_id, number, close, fetched_at, ticker="A"):
        return bar_id, ticker, day(number), None, None, None, close, None, fetched_at

    duplicate = make_feed_row(1, 0, 10.0, make_timestamp(0, 21))
    late = make_feed_row(4, 4, None, make_timestamp(4, 22))
    revised = [
        make_feed_row(2, 1, 10.0, make_timestamp(1, 15)),
        make_feed_row(3, 1, 11.0, make_timestamp(2, 15)),
    ]
    write_input(tmp_path, "daily_bars", [duplicate, duplicate, *revised, late])
    index_bars = [
        make_feed_row(n, n, 1.0, make_timestamp(n, 21), "SPY") for n in (0, 1, 3, 5)
    ]
    write_input(tmp_path, "index_bars", index_bars)
    assert ingest.bar_feed_audit(spark, str(tmp_path)).first().asDict() == {
        "ticker": "A",
        "n_rows": 5,
        "n_deliveries": 4,
        "n_dates": 3,
        **dict.fromkeys(["n_revised", "n_late", "n_no_close", "n_skipped"], 1),
    }


def test_calibration(spark):
    model = TreeModel([Tree(1, 4, [], [], [], [], [float(np.log(3))])], ["x"])
    df = create_small_df(spark, [(0.0, 4)] * 3 + [(0.0, 0)], "x double, quintile int")
    bins = sorted(calibration(df, model).collect())
    assert bins[0] == approx((0, 10, 4, 1 / 7, 0.25))
    assert bins[4] == approx((4, 40, 4, 3 / 7, 0.75))


def test_outcomes_by_side_decile_and_threshold(spark):
    rankings_df = create_small_df(
        spark,
        [
            (day(0), "buy", 0.70, 1.0, 0.04, 4),
            (day(0), "buy", 0.61, 0.9, -0.02, 2),
            (day(1), "buy", 0.70, 1.0, None, None),
            (day(1), "short", 0.20, 0.1, -0.03, 1),
        ],
        "date date, side string, score double, cross_rank double, forward_return double, "
        "quintile int",
    ).selectExpr(
        "*",
        "0D bounce_score",
        "0D ret_20d",
        "'HIGH' confidence",
        "'choppy' regime_name",
    )
    buys, shorts = sorted(studies.outcomes_by_side(rankings_df).collect())
    assert (buys[3:], shorts[3:]) == (
        approx((3, 2, 0.01, 0.5)),
        approx((1, 1, -0.03, 1)),
    )
    deciles_df = studies.returns_by_decile(rankings_df).select("decile", "top_share")
    assert sorted(deciles_df.collect()) == [(1, 0), (9, 0), (10, 1)]
    thresholds = [("buy", 10, 60), ("buy", 10, 61), ("short", 5, 25), ("short", 10, 25)]
    assert [
        row[3:]
        for row in sorted(studies.outcomes_by_limits(rankings_df, thresholds).collect())
    ] == [
        approx((3, 2, 2, 0.01, 0.5)),
        (2, 2, 1, 0.04, 1),
        (0, 0, 0, None, None),
        (1, 1, 1, -0.03, 1),
    ]


def test_post_move_returns_by_sector(spark):
    bars = [(0.06, 4.0, 0.1), (0.09, 5.0, 0.3), (-0.06, 4.0, 0.2), (0.06, 3.0, 0.5)]
    df = create_small_df(
        spark, bars, "ret_1d double, vol_spike double, forward_return double"
    )
    actual = studies.post_move_returns_by_sector(
        df.selectExpr("*", "'A' ticker", "'Banks' sector")
    )
    assert {row.kind: row[2:] for row in actual.collect()} == {
        "jump": approx((2, 0.2, 0.2, 0.02**0.5)),
        "drop": (1, 0.2, 0.2, None),
        "ordinary": (1, 0.5, 0.5, None),
    }


def test_backtest_position_and_daily_results(spark):
    bars_df = create_bars_df(
        spark, make_bars([10.0, 12.0, 9.0, 6.0]), make_bars([0.0, 5.0], ticker="Z")
    )
    entries = zip("AAAZ", map(day, (0, 1, 3, 0)), ("buy", "short", "buy", "buy"))
    picks_df = create_small_df(spark, entries, "ticker string, date date, side string")
    position_bars_df = backtest.build_position_bars(picks_df, bars_df, holding_bars=2)
    positions = (
        backtest.position_results(position_bars_df).orderBy("entry_date").collect()
    )
    assert [row.last_held_date for row in positions] == [day(2), day(3), None]
    assert [row.profit for row in positions] == approx([-0.1, 0.5, 0])
    daily_rows = sorted(
        backtest.daily_results(
            position_bars_df, bars_df.select("date").distinct()
        ).collect()
    )
    assert [row[1:] for row in daily_rows] == [
        approx((1, 0, 0, 0, 0, 0, 0)),
        approx((1, 1, 0, 0.2, 0, 0.2, 0)),
        approx((0, 1, 1, -0.3, 0.25, 0.15, 0.05)),
        approx((1, 0, 1, 0, 0.25, 0.4, 0)),
    ]


def test_rule_scores_use_neutral_defaults_for_missing_columns_but_not_nulls(spark):
    inputs = [(0.02, 6.0, 40.0), (0.02, 1.0, None)]
    df = create_small_df(spark, inputs, "ret_3d double, vol_spike double, rsi_5 double")
    scores = [row[3:] for row in with_rule_scores(df).collect()]
    assert scores == [(approx(0.476), 0.15, "Vol spike"), (None, 0, "Mixed signals")]
    assert with_rule_scores(spark.range(1)).first()[1:] == (
        approx(0.95 / 3),
        0,
        "Mixed signals",
    )
