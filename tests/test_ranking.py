"""Test ranks, quantiles, labels and time-based splits, using pandas as the reference."""

from __future__ import annotations

import random
import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, spark_partition_id, struct

from tests.support.sessions import measured, physical_plan, session_settings
from tests.support.tables import FIRST_DAY, column
from tickerloom.frames import create_small_df
from tickerloom.operators.labels import (
    quintile_edges,
    with_approximate_quintile,
    with_quintile,
)
from tickerloom.operators.ranking import (
    ROWS_PER_TASK_SETTING,
    exact_quantiles,
    with_percentile,
    with_position,
    with_rank_counts,
)
from tickerloom.operators.scoring import with_approximate_cross_rank
from tickerloom.operators.split import expanding_folds, split_in_time, with_subset

RETURNS_SCHEMA = "ticker string, date date, forward_return double"


def create_returns_df(spark, returns_by_day):
    rows = [
        (f"T{ticker_index:05}", FIRST_DAY + timedelta(days=day), value)
        for day, values in enumerate(returns_by_day)
        for ticker_index, value in enumerate(values)
    ]
    return create_small_df(spark, rows, RETURNS_SCHEMA)


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture(scope="module")
def awkward(spark):
    """Create date groups of varying sizes, with many ties, signed zeros and nulls."""
    rng = random.Random(3)

    def sample_return():
        return rng.choice(
            [None, 0.0, -0.0, 0.0, float(rng.randrange(4)), rng.gauss(0, 1)]
        )

    returns_by_day = [
        [sample_return() for _ in range(size)]
        for size in (2, 5, 6, 11, 16, 31, 150, 400)
    ]
    return create_returns_df(spark, [*returns_by_day, [None] * 40, [7.0] * 60, [1.0]])


def test_percentiles_use_average_rank_for_ties(awkward, either_way):
    actual = with_percentile(awkward, "forward_return", ["date"], "share").toPandas()
    expected = actual.groupby("date")["forward_return"].rank(pct=True)
    assert len(actual) == awkward.count()
    np.testing.assert_array_equal(actual["share"], expected)


def test_positions_follow_composite_sort_key(awkward, either_way):
    sort_key = struct(-col("forward_return"), "ticker")
    actual = with_position(awkward.dropna(), sort_key, ["date"], "place").toPandas()
    actual = actual.sort_values(
        ["date", "forward_return", "ticker"], ascending=[True, False, True]
    )
    assert list(actual["place"]) == list(actual.groupby("date").cumcount() + 1)


def test_quantiles_interpolate_linearly(awkward, either_way):
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    actual = dict(exact_quantiles(awkward, "forward_return", ["date"], probs).collect())
    groups = awkward.dropna().toPandas().groupby("date")["forward_return"]
    assert actual == {
        day: pytest.approx(list(values.quantile(probs))) for day, values in groups
    }


def test_quintiles_match_pandas_qcut(awkward, either_way):
    actual = with_quintile(awkward, quintile_edges(awkward)).toPandas()
    expected = actual.groupby("date")["forward_return"].transform(
        lambda values: pd.qcut(values, 5, labels=False, duplicates="drop")
    )
    np.testing.assert_array_equal(actual["quintile"], expected)


def test_quintile_corner_cases(spark):
    cases = {
        (1, 2, 3, 4, 5, 6, 7): [0, 0, 1, 2, 3, 4, 4],
        (1, 2): [0, 4],
        (1, 1, 1, 1, 2, 3): [0, 0, 0, 0, 1, 2],
        (4, 4, 4): [None, None, None],
    }
    df = create_returns_df(spark, cases)
    labels = column(with_quintile(df, quintile_edges(df)), "quintile", "date", "ticker")
    assert labels == [label for expected in cases.values() for label in expected]


def test_large_groups_and_skewed_values_are_split_across_partitions(spark):
    total_rows, rows_per_task = 60_000, 1_000
    df = spark.range(total_rows).selectExpr(
        "string(id) AS ticker",
        "int(id < 0) AS day",
        "CASE id % 3 WHEN 0 THEN 0D WHEN 1 THEN NULL ELSE sin(id) END AS value",
    )
    settings = {
        ROWS_PER_TASK_SETTING: rows_per_task,
        "spark.sql.shuffle.partitions": 200,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        ranked_df = with_percentile(df, "value", ["day"], "share")
        partition_stats = (
            ranked_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("share"))
            .collect()
        )
    assert sum(size for _, size, _ in partition_stats) == total_rows
    assert max(size for _, size, _ in partition_stats) < total_rows / 10


def test_approximate_labels_are_within_tolerance_and_monotonic(spark):
    rng = random.Random(5)
    df = create_returns_df(
        spark, [[round(rng.gauss(0, 1), 2) for _ in range(6000)], [3.0] * 9]
    )
    for _, group in with_approximate_quintile(df).toPandas().groupby("date"):
        values = group["forward_return"]
        label = group["quintile"]
        size = len(group)
        assert (values.rank(method="max") >= (label / 5 - 0.01) * size - 1).all()
        assert (
            values.rank(method="min") - 1 <= ((label + 1) / 5 + 0.01) * size + 1
        ).all()
        assert group.sort_values("forward_return")["quintile"].is_monotonic_increasing


@pytest.mark.parametrize("size", [0, 1, 7, 20_000])
def test_approximate_cross_rank_is_within_tolerance_and_monotonic(spark, size):
    scored_df = spark.range(size).selectExpr("IF(id % 4 = 0, 0.5D, sin(id)) AS score")
    actual = with_approximate_cross_rank(scored_df).toPandas().sort_values("score")
    n_below = actual["score"].rank(method="min") - 1
    n_at_or_below = actual["score"].rank(method="max")
    assert (
        actual["cross_rank"]
        .between(n_below / size - 0.005, n_at_or_below / size + 0.005)
        .all()
    )
    assert actual["cross_rank"].is_monotonic_increasing


@pytest.mark.parametrize("sizes", [[], [1], [5], [4, 1], [3, 3, 3], [40, 35, 30]])
def test_time_split_assigns_first_80_percent_to_training(spark, sizes, either_way):
    df = create_returns_df(spark, [[0.0] * size for size in sizes])
    keys = sorted(df.select("date", "ticker").collect())
    n_train = len(keys) * 4 // 5
    split = split_in_time(df)
    assert (split.n_train, split.n_validation) == (n_train, len(keys) - n_train)
    assert sorted(split.train.select("date", "ticker").collect()) == keys[:n_train]
    assert sorted(split.validation.select("date", "ticker").collect()) == keys[n_train:]
    assert column(with_subset(df), "row_no", "date", "ticker") == list(
        range(1, len(keys) + 1)
    )


def test_training_labels_do_not_leak_into_validation_period(spark):
    df = create_returns_df(spark, [[0.0]] * 30).withColumn(
        "label_date", date_add("date", 5)
    )
    folds = expanding_folds(df, 2)
    assert [(fold.n_train, fold.n_validation) for fold in folds] == [(5, 10), (15, 10)]
    for fold in folds:
        max_label_date = fold.train.agg(F.max("label_date")).first()[0]
        assert max_label_date < fold.validation.agg(F.min("date")).first()[0]


def test_slice_count_columns_are_not_shuffled(awkward, tiny_tasks):
    ranked_df = with_percentile(awkward, "forward_return", ["date"], "share")
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput .*", physical_plan(ranked_df, "formatted")
    )
    assert "forward_return" in shuffle_input and "_slice_" not in shuffle_input


@pytest.mark.parametrize("tails", [(0.1, 0.9), (0.5, 1.0)])
def test_tail_percentiles_are_relative_to_full_group(awkward, either_way, tails):
    actual = with_percentile(awkward, "forward_return", ["date"], "share", tails=tails)
    expected = awkward.toPandas()
    expected["share"] = expected.groupby("date")["forward_return"].rank(pct=True)
    expected = expected[
        (expected["share"] <= tails[0]) | (expected["share"] >= tails[1])
    ]
    columns = ["date", "ticker", "share"]
    assert sorted(actual.select(columns).collect()) == sorted(
        map(tuple, expected[columns].to_numpy())
    )


@pytest.fixture
def crowded(spark):
    """Yield two day groups of 30,000 rows, each exceeding the per-task row limit."""
    with session_settings(spark, {ROWS_PER_TASK_SETTING: 20_000}):
        df = spark.range(0, 60_000, 1, 4)
        yield df.selectExpr("string(id) AS ticker", "id % 2 AS day", "sin(id) AS value")


def test_large_group_rows_between_tails_are_not_shuffled(spark, crowded):
    with measured(spark) as metrics:
        actual = with_percentile(
            crowded, "value", ["day"], "share", tails=(0.1, 0.9)
        ).toArrow()
    assert len(actual) == 2 * 6001 and metrics.rows_shuffled < 20_000


def test_large_group_quintile_edges_avoid_full_shuffle(spark, crowded):
    probs = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    with measured(spark) as metrics:
        actual = dict(exact_quantiles(crowded, "value", ["day"], probs).collect())
    groups = crowded.toPandas().groupby("day")["value"]
    assert actual == {
        day: pytest.approx(list(values.quantile(probs))) for day, values in groups
    }
    assert metrics.rows_shuffled < 20_000


@pytest.fixture
def histories(spark):
    """Create 300 tickers over ~150 dates, with gaps, duplicates, ties, nulls and an all-null date."""
    edge_values = (
        "array(NULL, 0D, -0D, 1D, double('nan'), double('inf'), double('-inf'))"
    )
    bars_df = spark.range(0, 45_000, 1, 7).where("id % 17 > 0")
    return bars_df.selectExpr(
        "string(id div 150) AS ticker",
        "date_from_unix_date(int(least(id % 150, 148) - 30)) AS date",
        "string(id div 150 % 3) AS sector",
        f"CASE WHEN id % 150 = 9 THEN NULL WHEN id % 13 < 7 THEN {edge_values}[id % 13] ELSE sin(id) END"
        " AS value",
        "IF(id % 5 = 0, NULL, struct(id)) AS detail",
    )


@pytest.mark.parametrize("by", [["date"], ["date", "sector"]])
def test_histories_mode_preserves_rank_counts_and_reduces_shuffle_tenfold(
    spark, histories, by
):
    def collect_rank_counts(bars_df, **options):
        counts_df = with_rank_counts(bars_df, "value", by, 600, **options)
        return sorted(map(repr, counts_df.collect()))

    expected = collect_rank_counts(histories)
    with measured(spark) as metrics:
        assert collect_rank_counts(histories, histories=True) == expected
    assert metrics.rows_shuffled < len(expected) / 10
    assert (
        collect_rank_counts(histories.sortWithinPartitions("value"), histories=True)
        == expected
    )
    assert collect_rank_counts(histories.where("ticker = ''"), histories=True) == []
