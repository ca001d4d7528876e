"""Column expressions for text processing, using only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    size,
    transform,
    translate,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate an expression used inside a lambda for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def map_sliding_windows(
    items: Column, width: int, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to each sliding window of `width` items. Shorter arrays yield no windows."""
    starts = F.slice(items, 1, greatest(size(items) - (width - 1), lit(0)))
    return transform(starts, lambda _, i: func(F.slice(items, i + 1, width)))


def ascii_lower(word: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII input uses the much faster `lower`."""
    is_ascii = length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
