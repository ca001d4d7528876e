"""Keyword-based news sentiment scoring."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, octet_length, replace


def count_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Count keyword occurrences in non-null text, matching each keyword independently.

    Replacing a keyword with a string one byte longer adds one byte per match. This uses a plain
    byte search and avoids regex matching and decoding.
    """
    size = octet_length(text)
    counts = (
        octet_length(replace(text, lit(word), lit(f"{word}_"))) - size
        for word in keywords
    )
    return reduce(operator.add, counts, lit(0).cast("bigint"))


def sentiment_score() -> Column:
    """Compute sentiment in (-1, 1) from `positive` and `negative`. The +1 smooths low counts."""
    return expr("(positive - negative) / (positive + negative + 1)")
