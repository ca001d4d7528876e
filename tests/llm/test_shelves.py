"""Test that bucketed table lookups return every match and scan few rows for small key sets."""

from __future__ import annotations

from itertools import pairwise

import pyarrow.parquet as pq

from tests.support.sessions import measured
from tickerloom.llm import shelves
from tickerloom.llm.shelves import build_bucket_filter, bucketed_writer


def test_files_have_disjoint_bucket_ranges_and_lookups_return_all_matches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shelves, "_FILE_ROWS", 10_000)
    bucketed_writer(spark.range(45_000), "id", 45_000).parquet(
        str(tmp_path), mode="append"
    )
    file_buckets = sorted(
        pq.read_table(path)["shelf"].to_pylist() for path in tmp_path.glob("*.parquet")
    )
    assert len(file_buckets) == 5 and all(
        low[-1] < high[0] for low, high in pairwise(file_buckets)
    )
    spark.range(-1, 0).write.parquet(str(tmp_path), mode="append")
    bucketed_df = spark.read.schema("id long, shelf int").parquet(str(tmp_path))

    def lookup_ids(keys_df) -> set[int]:
        return {
            row.id
            for row in bucketed_df.filter(build_bucket_filter(keys_df, "id")).collect()
        }

    with measured(spark) as metrics:
        assert lookup_ids(spark.range(-1, 3)) == {-1, 0, 1, 2}
    assert metrics.rows_read // shelves._PAGE_ROWS == 4
    assert lookup_ids(spark.range(0)) == {-1}
    assert lookup_ids(spark.range(9000).selectExpr("id DIV 8999 AS id")) == {-1, 0, 1}
    assert lookup_ids(
        spark.range(9000).selectExpr("greatest(id - 8000, 0) AS id")
    ) >= set(range(1000))
