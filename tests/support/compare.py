"""Compare Spark results with expected tables."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.definitions import build_order, definitions
from tickerloom.sources.tables import SCHEMAS

_NUMBER = re.compile(r"-?\d+\.\d")


class ExpectedResults:
    """Evaluate the SQL definitions over a data directory in DuckDB, materializing each once."""

    def __init__(self, data_dir: str, tables: Iterable[str] = SCHEMAS) -> None:
        self._connection = duckdb.connect()
        self._built: set[str] = set()
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        """Materialize the definitions named in `dependencies`, then run the query."""
        for step in (step for name in dependencies for step in build_order(name)):
            if step not in self._built:
                self._connection.execute(
                    f"CREATE TABLE {step} AS {definitions()[step]}"
                )
                self._built.add(step)
        return self._connection.sql(sql).to_arrow_table()

    def table(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}", name)

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats match within `tolerance`."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.schema.names if name not in float_columns
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name}"
        if name in float_columns:
            actual_values, expected_values = (
                t[name].drop_null().to_numpy() for t in (actual, expected)
            )
            assert np.isfinite(actual_values).all(), name
            np.testing.assert_allclose(
                actual_values, expected_values, tolerance, tolerance, err_msg=name
            )
        elif name == "reason":
            _assert_same_reasons(actual[name].drop_null(), expected[name].drop_null())
        else:
            assert actual[name].equals(expected[name]), name


def _assert_same_reasons(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> None:
    """Compare reason strings. Engines round ties differently, so a number's last digit may be off by one."""
    for actual_text, expected_text in zip(actual.to_pylist(), expected.to_pylist()):
        assert _NUMBER.sub("#", actual_text) == _NUMBER.sub("#", expected_text)
        numbers = [
            [float(number) for number in _NUMBER.findall(text)]
            for text in (actual_text, expected_text)
        ]
        np.testing.assert_allclose(*numbers, atol=0.1001)
