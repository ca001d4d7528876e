"""Staged tables bucketed by ticker, so that windows and joins on them avoid a shuffle."""

from __future__ import annotations

import math
from statistics import fmean
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame

from tickerloom.columns import BAR_KEY
from tickerloom.storage import files
from tickerloom.storage.scratch import create_scratch_dir

# Bytes of stored bars per task. The maximum corresponds to about a million bars.
_MIN_TASK_BYTES = 1 << 20
_MAX_TASK_BYTES = 16 << 20
_FILE_SAMPLE_SIZE = 16


def estimate_task_count(bars_df: DataFrame) -> int:
    """Estimate from input file sizes how many tasks are needed for each to sort in memory."""
    spark = bars_df.sparkSession
    paths = sorted(bars_df.inputFiles())
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not paths:
        return shuffle_partitions
    sampled_paths = paths[:: math.ceil(len(paths) / _FILE_SAMPLE_SIZE)]
    estimated_bytes = len(paths) * fmean(
        files.size(spark, unquote(path)) for path in sampled_paths
    )
    parallelism = min(
        estimated_bytes / _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    n_tasks = math.ceil(max(estimated_bytes / _MAX_TASK_BYTES, parallelism, 1))
    # With a multiple of the shuffle partition count, one task writes each bucket as a single file.
    return (
        n_tasks
        if 2 * n_tasks <= shuffle_partitions
        else math.ceil(n_tasks / shuffle_partitions) * shuffle_partitions
    )


def stage_by_ticker(df: DataFrame, label: str, n_buckets: int) -> DataFrame:
    """Stage `df` as a bucketed table. `df` should already be hash-partitioned by ticker.

    Spark reads bucketing metadata only from a catalog, so the table is registered there just long
    enough to open it.
    """
    spark = df.sparkSession
    table_name = f"tickerloom_{uuid4().hex}"
    sort_columns = [column for column in BAR_KEY if column in df.columns]
    writer = df.write.bucketBy(n_buckets, "ticker").sortBy(*sort_columns)
    writer.saveAsTable(
        table_name, "parquet", path=create_scratch_dir(spark, label), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
