"""Build input tables and small DataFrames for tests."""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.frames import create_small_df
from tickerloom.sources.tables import SCHEMAS

BARS_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume double"
FIRST_DAY = date(2024, 1, 1)


def write_input(
    data_dir: Path, name: str, rows: Sequence[tuple | dict] | pa.Table
) -> None:
    """Append a Parquet file to an input table. Tuples must follow the schema's column order."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        rows = pa.Table.from_pylist(records, schema)
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def read_input(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def copy_inputs(data_dir: str, target_dir: Path, without: Sequence[str] = ()) -> str:
    """Copy the input table directories, except those in `without`, which the test supplies."""
    for name in SCHEMAS.keys() - set(without):
        shutil.copytree(f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    return str(target_dir)


def make_bars(
    closes: Sequence[float],
    volumes: Sequence[float | None] | None = None,
    ticker: str = "A",
) -> list[tuple]:
    """Build daily bars matching `BARS_SCHEMA`, with high and low 0.5 above and below the close."""
    volumes = volumes or [100.0] * len(closes)
    return [
        (
            ticker,
            FIRST_DAY + timedelta(days=k),
            close,
            close + 0.5,
            close - 0.5,
            close,
            volume,
        )
        for k, (close, volume) in enumerate(zip(closes, volumes, strict=True))
    ]


def create_bars_df(spark: SparkSession, *histories: list[tuple]) -> DataFrame:
    return create_small_df(
        spark, [bar for history in histories for bar in history], BARS_SCHEMA
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the `order_by` columns."""
    return [row[name] for row in df.orderBy(*order_by).select(name).collect()]


def count_rows_per_file(root_dir: Path) -> dict[Path, int]:
    """Return the row count of each Parquet data file in the layered tables under `root_dir`."""
    return {
        part: pq.read_metadata(part).num_rows
        for part in root_dir.glob("**/rows/**/part-*")
    }


@contextmanager
def unreadable(parts: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files to verify that the enclosed block does not read them."""
    original_contents = {part: part.read_bytes() for part in parts}
    assert original_contents
    for part in original_contents:
        part.write_text("damage made up for the test")
    try:
        yield
    finally:
        for part, content in original_contents.items():
            part.write_bytes(content)
