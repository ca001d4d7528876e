"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from tests.support.sessions import physical_plan, session_settings
from tickerloom.columns import TICKER_FEATURES
from tickerloom.config import FitSettings
from tickerloom.operators.features import ticker_indicators
from tickerloom.operators.guards import with_recent_move
from tickerloom.operators.rolling import with_rolling_indicators
from tickerloom.operators.smoothing import select_indicators
from tickerloom.plans import market
from tickerloom.plans.guards import abnormal_moves
from tickerloom.plans.market import Market
from tickerloom.plans.news import headline_sentiment, page_headlines, page_sentiment
from tickerloom.sources.tables import read_table

TINY_FIT = {"fit": FitSettings(rounds=1, max_depth=1)}


def get_shuffle_keys(df):
    """Return the hash partitioning keys of each shuffle, in execution order."""
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", physical_plan(df))
    return [re.sub(r"#\w+", "", key) for key in reversed(keys)]


def test_indicators_use_two_shuffles_and_two_ticker_windows(spark, sample_dir):
    indicators_df = ticker_indicators(Market(spark, sample_dir).bars)
    assert get_shuffle_keys(indicators_df) == ["ticker, date", "ticker"]
    final_stage_plan = physical_plan(indicators_df).partition("Exchange")[0]
    assert (final_stage_plan.count("Window ["), final_stage_plan.count("Sort [")) == (
        2,
        1,
    )


def test_indicator_codegen_stays_below_jit_method_size_limit(spark, sample_dir):
    """The JVM does not JIT-compile methods over 8000 bytes, which doubles this stage's runtime."""
    rolling_df = with_recent_move(
        with_rolling_indicators(Market(spark, sample_dir).eligible_bars)
    )
    columns = [
        *TICKER_FEATURES,
        "sector",
        "recent_move",
        "forward_return",
        "label_date",
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        code = physical_plan(select_indicators(rolling_df, columns), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 6000


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = physical_plan(Market(spark, sample_dir).eligible_bars, "formatted")
    assert (
        "GreaterThanOrEqual(date,2022-04-15), LessThanOrEqual(date,2024-06-13)" in plan
    )


def test_abnormal_moves_shuffles_only_latest_bars(spark, sample_dir):
    plan = physical_plan(abnormal_moves(spark, sample_dir))
    assert "row_number(), 25, Partial" in plan


def test_headline_text_is_never_shuffled(spark, sample_dir):
    plan = physical_plan(headline_sentiment(spark, sample_dir), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert len(shuffle_inputs) == 2
    assert not any(
        "headline#" in columns or "text#" in columns for columns in shuffle_inputs
    )


def test_each_page_is_parsed_once(spark, sample_dir):
    for job in (page_headlines, page_sentiment):
        assert physical_plan(job(spark, sample_dir)).count("ArrowEvalPython") == 1
