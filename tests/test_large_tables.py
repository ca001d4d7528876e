"""Test that a stored indicator table is not copied on build or fully shuffled on read."""

from __future__ import annotations

from dataclasses import replace

from tests.support.compare import assert_same_rows
from tests.support.sessions import measured, session_settings
from tickerloom.storage.layered import LayeredTable


def test_large_table_read_shuffles_only_replaced_rows(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), "id long, value long", key=["id"])
    table.overwrite(spark.range(20_000).selectExpr("id", "0L AS value"))
    table.replace(spark.range(20), spark.range(10).selectExpr("id", "1L AS value"))
    table.upsert(spark.range(5, 15).selectExpr("id", "2L AS value"))
    broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    with broadcast_disabled, measured(spark) as metrics:
        actual = replace(table, large_bytes=0).read().toArrow()
    assert len(actual) == 19_995 and metrics.rows_shuffled < 500
    assert_same_rows(actual, table.read())
