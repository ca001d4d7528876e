"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, get, lit, when


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise sort NaN above every number."""
    return expr(finite_or_null_sql(column))


def finite_or_null_sql(column: str) -> str:
    """Return `finite_or_null` as a SQL fragment."""
    return f"IF(abs({column}) < double('inf'), {column}, NULL)"


def count_below(sorted_values: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search.

    Returns 0 if the array or the value is null.
    """
    strides = [2**power for power in reversed(range(max(max_length, 1).bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda acc, stride: acc
        + when(get(sorted_values, acc + stride - 1) < value, stride).otherwise(0),
    )
