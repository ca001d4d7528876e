"""Hash-bucketed Parquet tables that support point lookups without a full scan.

The `shelf` column holds a 32-bit hash of each row's key. Each file covers one hash range, sorted
and written in small pages, so Parquet statistics can prune a lookup to one page per hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

# With many more values, the predicate would match most pages and be slow to evaluate.
MAX_PUSHDOWN_VALUES = 256
_PAGE_ROWS = 500
_FILE_ROWS = 500_000


def bucketed_writer(rows: DataFrame, key: str, n_rows: int) -> DataFrameWriter:
    """Return a writer that range-partitions about `n_rows` rows into files by key hash."""
    n_files = n_rows // _FILE_ROWS + 1
    bucket_id = shiftright((col("shelf").cast("long") + (1 << 31)) * n_files, 32).cast(
        "int"
    )
    rows = rows.withColumn("shelf", F.hash(key)).repartitionById(n_files, bucket_id)
    return small_page_writer(
        rows.sortWithinPartitions("shelf"), _PAGE_ROWS, key, "shelf"
    )


def small_page_writer(rows: DataFrame, page_rows: int, *keys: str) -> DataFrameWriter:
    """Return a small-page writer. Disable dictionaries for `keys` so lookups need not load them."""
    options = {f"parquet.enable.dictionary#{key}": False for key in keys}
    return rows.write.option("parquet.page.row.count.limit", page_rows).options(
        **options
    )


def build_bucket_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate for rows whose `shelf` is null or is the hash of a `key` in `keys_df`."""
    return (
        build_pushdown_filter(keys_df.select(F.hash(key)), "shelf = {0}")
        | col("shelf").isNull()
    )


def build_pushdown_filter(values: DataFrame, template: str) -> Column:
    """OR together the SQL predicate `template` for each integer in a single-column DataFrame.

    Returns an always-true predicate if there are too many distinct values. Parquet can skip pages
    for each separate comparison, but only uses the minimum and maximum of an IN list.
    """
    # Check the first rows to avoid shuffling a large table that clearly exceeds the limit.
    sample = values.take(16 * MAX_PUSHDOWN_VALUES)
    distinct = set(sample)
    if len(distinct) <= MAX_PUSHDOWN_VALUES and len(sample) == 16 * MAX_PUSHDOWN_VALUES:
        distinct = values.distinct().take(MAX_PUSHDOWN_VALUES + 1)
    if len(distinct) > MAX_PUSHDOWN_VALUES:
        return lit(True)
    return expr(
        " OR ".join(template.format(value) for (value,) in sorted(distinct)) or "false"
    )
