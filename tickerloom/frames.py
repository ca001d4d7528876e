"""General-purpose DataFrame helpers used throughout the library."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.tallies import coalesce_batches

_DEDUP_BLOCK_ROWS = 500_000


def derive(rows: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Append columns defined by SQL expressions."""
    return rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in formulas.items())
    )


def with_constants(rows: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add or replace columns with literal values."""
    return rows.withColumns({name: lit(value) for name, value in values.items()})


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], formulas: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute aggregates defined by SQL expressions."""
    aggregates = (F.expr(f"{expr} AS {name}") for name, expr in formulas.items())
    return rows.groupBy(*keys).agg(*aggregates)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank` column.

    Spark also applies the limit before the shuffle, so each task emits at most `n` rows per
    group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", row_number).where(f"rank <= {n}")


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the `order_by` columns descending."""
    return top_n_per_group(rows, keys, [desc(name) for name in order_by], 1).drop(
        "rank"
    )


def deduplicate_within_blocks(
    rows: DataFrame, keys: tuple[str, str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key in each large block of a partition, without shuffle or spill.

    A key may still appear once per block. This reduces skew from hot keys in the next shuffle.
    """

    def deduplicate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sort_keys = [(name, "descending") for name in ("_group", *order_by)]
        for block in coalesce_batches(batches, _DEDUP_BLOCK_ROWS):
            codes = (
                pc.dictionary_encode(block[name], "encode").indices for name in keys
            )
            high_bits, low_bits = (code.to_numpy().astype(np.int64) for code in codes)
            group_ids = high_bits << 32 | low_bits
            sort_columns = block.select(order_by).append_column(
                "_group", pa.array(group_ids)
            )
            latest_first = pc.sort_indices(sort_columns, sort_keys).to_numpy()
            yield block.take(
                latest_first[np.diff(group_ids[latest_first], prepend=-1) != 0]
            )

    return rows.mapInArrow(deduplicate_partition, rows.schema)


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame to represent a table that has not been written yet."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
