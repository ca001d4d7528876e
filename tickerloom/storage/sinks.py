"""Output writers that fully overwrite their target on each run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructField, StructType

from tickerloom.storage import files
from tickerloom.storage.scratch import create_scratch_dir, scratch_scope, write_parquet

MONTH_COLUMN = "month"
_PAGE_ROWS = 1000


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads from it."""
    return write_parquet(df, path, "overwrite", {"compression": "zstd"})


def write_by_month(
    df: DataFrame,
    path: str,
    sort_columns: Sequence[str] = (),
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Overwrite a table, partitioning it by month so that date range reads can prune partitions.

    With `sort_columns`, a filter on the first sort column also skips most of each month.
    `transform` runs after repartitioning, so it can group by month and `sort_columns` without
    another shuffle.
    """
    df = with_month(df)
    keys = [MONTH_COLUMN, *sort_columns]
    # Unlike `repartition`, range partitioning and rebalancing split a large month across tasks.
    df = transform(
        df.repartitionByRange(*keys)
        if sort_columns
        else df.hint("rebalance", MONTH_COLUMN)
    )
    writer = sorted_writer(df, keys) if sort_columns else df.write
    writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=MONTH_COLUMN, compression="zstd")


def with_month(df: DataFrame) -> DataFrame:
    """Add the month partition column (`yyyy-MM`), derived from `date`."""
    return df.withColumn(MONTH_COLUMN, expr("substring(string(date), 1, 7)"))


def sorted_writer(df: DataFrame, sort_columns: Sequence[str]) -> DataFrameWriter:
    """Return a writer for sorted files with small pages, the smallest unit Parquet can skip."""
    writer = df.sortWithinPartitions(*sort_columns).write
    return writer.option("parquet.page.row.count.limit", _PAGE_ROWS)


def range_partitioned_writer(
    df: DataFrame, sort_columns: Sequence[str]
) -> DataFrameWriter:
    """Return a `sorted_writer` with disjoint key ranges, so a lookup reads a page of one file."""
    return sorted_writer(df.repartitionByRange(*sort_columns), sort_columns)


def write_history(df: DataFrame, path: str) -> DataFrame:
    """Write the table with `write_by_month` and return a DataFrame that reads from it."""
    write_by_month(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory of CSV files with headers. File name order preserves row order."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


@dataclass(frozen=True)
class JsonDocument:
    """A JSON object with the fields of the single-row `head`, followed by an array of any size."""

    head: DataFrame
    list_name: str
    ordered_entries: DataFrame


@scratch_scope()
def write_document(document: JsonDocument, path: str) -> DataFrame:
    """Write a document as a single JSON file and return a DataFrame that reads from it.

    No task holds the whole array. Spark writes sorted part files, which are then concatenated.
    """
    header_df = document.head
    entries_df = document.ordered_entries
    spark = header_df.sparkSession
    json_expr = "to_json(struct(*))"
    parts_dir = create_scratch_dir(spark, "document")
    entries_df.selectExpr(f"',' || {json_expr}").write.mode("append").text(
        parts_dir, compression="none"
    )
    header_json = header_df.selectExpr(json_expr).first()[0].removesuffix("}")
    with files.replacing(spark, path) as stream:
        stream.write(f'{header_json},"{document.list_name}":[\n'.encode())
        bytes_copied = 0
        for part_path in sorted(
            files.glob_paths(spark, f"{parts_dir}/part-*"), key=lambda p: (len(p), p)
        ):
            # Every entry is prefixed with a comma, so skip it for the first entry.
            bytes_copied += files.copy_to_stream(
                spark, part_path, stream, skip=0 if bytes_copied else 1
            )
        stream.write(b"]}\n")
    schema = StructType(
        [
            *header_df.schema,
            StructField(document.list_name, ArrayType(entries_df.schema)),
        ]
    )
    return spark.read.schema(schema).json(path, mode="FAILFAST", multiLine=True)
