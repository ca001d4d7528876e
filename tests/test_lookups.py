"""Test that restating or correcting a few tickers scans only a fraction of a large store."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from tests.support.sessions import measured
from tickerloom.frames import create_small_df
from tickerloom.storage.bar_store import (
    open_bar_store,
    stage_changes,
    candidates_from_feed,
)

N_TICKERS, N_DAYS = 2500, 122
STORED_ROW_COUNT = N_TICKERS * N_DAYS


def create_candidate_bars(spark, predicate="true", fetched="2024-06-01"):
    """Create candidate bars for the store, dated 1 January through 1 May."""
    keys_df = spark.range(STORED_ROW_COUNT).selectExpr(
        "id", f"id % {N_TICKERS} no", f"id DIV {N_TICKERS} day"
    )
    bars_df = keys_df.filter(predicate).selectExpr(
        "id AS bar_id",
        "concat('T', no) AS ticker",
        "date_add('2024-01-01', int(day)) AS date",
        *(
            f"1D + day AS {field}"
            for field in ("open", "high", "low", "close", "volume")
        ),
        f"TIMESTAMP_NTZ '{fetched}' AS fetched_at",
    )
    return (
        create_small_df(spark, *materialize_in_memory(candidates_from_feed(bars_df)))
        if predicate != "true"
        else candidates_from_feed(bars_df)
    )


def materialize_in_memory(df):
    """Return the collected rows and DDL schema, so input metrics count only store reads."""
    return df.collect(), ", ".join(map(" ".join, df.dtypes))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    table = open_bar_store(spark, str(tmp_path_factory.mktemp("wide market")))
    table.overwrite(create_candidate_bars(spark))
    return table


def test_restating_one_ticker_scans_small_fraction_of_store(spark, store):
    restated_df = create_candidate_bars(spark, "no = 77", fetched="2024-06-02")
    with measured(spark) as metrics:
        changes_df = stage_changes(store, restated_df)
    assert (
        changes_df.count() == N_DAYS
        and N_DAYS < metrics.rows_read < STORED_ROW_COUNT / 30
    )
