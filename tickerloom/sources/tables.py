"""Readers for the input tables in a data directory, using explicit schemas.

A table is `<name>.parquet` or, as a fallback, `<name>.csv` with a header; either may be a single
file or a directory. Timestamps are UTC values stored as `timestamp_ntz`, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.errors import MissingColumnsError, MissingTableError
from tickerloom.storage import files

_BAR_FEED_SCHEMA = (
    "bar_id bigint, ticker string, date date, open double, high double, low double, "
    "close double, volume double, fetched_at timestamp_ntz"
)

SCHEMAS = {
    "daily_bars": _BAR_FEED_SCHEMA,
    "index_bars": _BAR_FEED_SCHEMA,
    "constituents": "ord bigint, symbol string, sector string",
    "fallback_tickers": "ord bigint, ticker string",
    "panel_files": "file_id bigint, fetched_at timestamp_ntz, tickers array<string>, body string",
    "earnings_calendar": "ticker string, pos int, earnings_date string",
    "news_pages": (
        "page_id bigint, ticker string, fetched_at timestamp_ntz, status int, html string"
    ),
    "headlines": (
        "headline_id bigint, ticker string, published_at timestamp_ntz, "
        "received_at timestamp_ntz, headline string"
    ),
    "model_trees": (
        "tree_id bigint, round_no int, class_no int, split_feature array<int>, "
        "threshold array<double>, left_child array<int>, right_child array<int>, "
        "leaf_value array<double>"
    ),
}
# Spark error conditions for missing, empty or malformed files.
_READ_ERROR_CONDITIONS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "FAILED_READ_FILE",
    "MALFORMED_RECORD_IN_PARSING",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data directory."""
    path = _find_table_path(spark, data_dir, name)
    if path is None:
        raise MissingTableError(f"{data_dir} has neither {name}.parquet nor {name}.csv")
    return read_path(spark, path, name)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return _find_table_path(spark, data_dir, name) is not None


def is_read_failure(error: Exception) -> bool:
    """Return whether `error` indicates missing or corrupt input rather than a Spark failure."""
    return isinstance(error, MissingTableError) or any(
        f"[{c}" in str(error) for c in _READ_ERROR_CONDITIONS
    )


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read `path` as the input table `name`, ignoring columns that are not in its schema."""
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    if not path.endswith(".csv"):
        _require_columns(path, expected_schema, spark.read.parquet(path).columns)
        return spark.read.schema(expected_schema).parquet(path)
    options = {"header": True, "escape": '"', "mode": "FAILFAST"}
    header_schema = spark.read.csv(path, **options).schema
    _require_columns(path, expected_schema, header_schema.names)
    # CSV columns are matched by position, so the read schema must follow the file's column order.
    read_schema = StructType(
        [
            expected_schema[f.name] if f.name in expected_schema.names else f
            for f in header_schema
        ]
    )
    return spark.read.csv(path, schema=read_schema, **options).select(
        *expected_schema.names
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive. The directory may start out empty."""
    path = f"{data_dir}/{name}.parquet"
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    try:
        _require_columns(path, expected_schema, spark.read.parquet(path).columns)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(expected_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob, so a single file is passed as a glob pattern.
    return reader.parquet(
        f"{data_dir}/{{{name}}}.parquet" if files.is_file(spark, path) else path
    )


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    paths = (f"{data_dir}/{name}.{extension}" for extension in ("parquet", "csv"))
    return next((path for path in paths if files.glob_paths(spark, path)), None)


def _require_columns(
    path: str, expected_schema: StructType, actual_columns: list[str]
) -> None:
    """Raise if any expected column is missing, as Spark would silently fill it with nulls."""
    missing_columns = [
        name for name in expected_schema.names if name not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
