"""Tests for the volume of data staged and shuffled by jobs over the full bar history."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from tests.support.sessions import measured, session_settings
from tickerloom.config import BlendWeights
from tickerloom.operators import features
from tickerloom.operators.bars import (
    deduplicate_and_group_by_ticker,
    deduplicate_deliveries,
)
from tickerloom.operators.scoring import with_cross_rank
from tickerloom.operators.selection import mask_non_candidates, candidates
from tickerloom.operators.studies import spreads_by_blend
from tickerloom.storage import scratch

FEATURES = {"packed_features", "bb_position"}
BAR_KEY_SHUFFLE_PATTERN = re.compile(r"Exchange hashpartitioning\(ticker#\d+, date#")


@contextmanager
def staged_columns() -> Iterator[set[str]]:
    """Capture the names of columns staged inside the block, excluding tables bucketed by ticker."""

    def write_spy(df: DataFrame, *args) -> DataFrame:
        column_names.update(df.columns)
        return original_write(df, *args)

    column_names = set()
    original_write = scratch.write_parquet
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "write_parquet", write_spy)
        yield column_names


def test_spreads_by_blend_shuffles_rows_once_and_matches_chunked_ranking(spark):
    scored_df = spark.range(900).selectExpr(
        "string(id) AS ticker",
        "date_from_unix_date(int(id % 3)) AS date",
        "sin(id) AS model_score",
        "cos(id) AS momentum",
        "id % 7 / 7 AS bounce_score",
        "IF(id % 5 = 0, NULL, tan(id)) AS forward_return",
    )
    blends = {"default": BlendWeights(), "tied": BlendWeights(0.0, 0.0, 1.0)}
    with measured(spark) as metrics:
        spreads = spreads_by_blend(scored_df, blends).collect()
    assert metrics.rows_shuffled < 1000 and all(
        row.n_top and row.n_bottom for row in spreads
    )
    with session_settings(spark, {"spark.tickerloom.rankRowsPerTask": 8}):
        chunked_spreads = spreads_by_blend(scored_df, blends).collect()
    assert [tuple(row) for row in chunked_spreads] == [
        pytest.approx(tuple(row)) for row in spreads
    ]


def test_deduplicates_skewed_feed_in_one_shuffle(spark):
    feed_df = spark.range(0, 30_000, 1, 3).selectExpr(
        "id AS bar_id",
        "CASE WHEN id % 100 > 1 THEN 'BUSY' WHEN id % 100 = 1 THEN string(id % 7) END AS ticker",
        "date_from_unix_date(int(nullif(id % 11, 0))) AS date",
        *(f"double(id) AS {field}" for field in ("open", "high", "low", "volume")),
        "IF(id % 3 = 0, double('nan'), id) AS close",
        "CAST(timestamp_seconds(nullif(id % 13, 5)) AS timestamp_ntz) AS fetched_at",
    )
    with measured(spark) as metrics:
        deduplicated = deduplicate_and_group_by_ticker(feed_df, 4).collect()
    assert sorted(deduplicated) == sorted(deduplicate_deliveries(feed_df).collect())
    assert metrics.rows_shuffled <= 3 * len(deduplicated)


def test_masking_non_candidates_preserves_ranked_candidates(spark):
    scored_df = spark.range(900).selectExpr(
        "string(id) AS ticker",
        "date_from_unix_date(int(id % 3)) AS date",
        "0.42 + 0.19 * sin(id) AS score",
        "id % 7 / 9 AS bounce_score",
        "cos(id * 3) / 5 AS ret_20d",
    )
    masked_df = mask_non_candidates(scored_df)
    expected, actual = (
        candidates(with_cross_rank(df, "date")).collect()
        for df in (scored_df, masked_df)
    )
    assert sorted(actual) == sorted(expected) and {row.side for row in actual} == {
        "buy",
        "short",
    }
    assert masked_df.filter("ret_20d IS NULL").count() > 450


@pytest.fixture
def ranked(monkeypatch) -> list[int]:
    """Record the input row count of each `with_rank_in_sector` call."""
    row_counts = []
    original_rank = features.with_rank_in_sector

    def rank_spy(returns_df: DataFrame, *args) -> DataFrame:
        row_counts.append(returns_df.count())
        return original_rank(returns_df, *args)

    monkeypatch.setattr(features, "with_rank_in_sector", rank_spy)
    return row_counts
