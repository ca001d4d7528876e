"""Chronological train/validation splits of labelled rows.

Rows are ordered by date, then ticker. No global sort is needed: row counts per date identify the
cutoff date, and only that date's tickers have to be sorted.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if

from tickerloom.frames import create_small_df
from tickerloom.operators.ranking import with_position

TRAIN_SHARE = Fraction(4, 5)


@dataclass(frozen=True)
class Split:
    """A training set and a later validation set, with their row counts."""

    train: DataFrame
    validation: DataFrame
    n_train: int
    n_validation: int


def split_in_time(
    rows: DataFrame,
    train_fraction: Fraction = TRAIN_SHARE,
    keys_df: DataFrame | None = None,
) -> Split:
    """Split rows chronologically using date and ticker filters that Spark pushes down to the scan.

    Finding the cutoff takes several passes. If `rows` is expensive to read, pass its staged keys
    as `keys_df`.
    """
    keys_df = rows if keys_df is None else keys_df
    counts = _DateCounts(keys_df)
    n_train = int(counts.total * train_fraction)
    if n_train == counts.total:
        return Split(rows, rows.limit(0), n_train, 0)
    cutoff_index = bisect_right(counts.rows_before, n_train) - 1
    day = col("date")
    ticker = col("ticker")
    cutoff_date = counts.dates[cutoff_index]
    cutoff_df = keys_df.filter(day == cutoff_date).select(day, ticker)
    numbered_df = with_position(cutoff_df, ticker, ["date"], "no", counts.largest)
    cutoff_ticker = (
        numbered_df.filter(f"no = {n_train - counts.rows_before[cutoff_index] + 1}")
        .first()
        .ticker
    )
    return Split(
        rows.filter(day <= cutoff_date).filter(
            (day < cutoff_date) | (ticker < cutoff_ticker)
        ),
        rows.filter(day >= cutoff_date).filter(
            (day > cutoff_date) | (ticker >= cutoff_ticker)
        ),
        n_train,
        counts.total - n_train,
    )


def first_validation_date(
    keys_df: DataFrame, train_fraction: Fraction = TRAIN_SHARE
) -> date | None:
    """Return the first date of the `split_in_time` validation set, or None if it is empty."""
    counts = _DateCounts(keys_df)
    n_train = int(counts.total * train_fraction)
    return (
        counts.dates[bisect_right(counts.rows_before, n_train) - 1]
        if n_train < counts.total
        else None
    )


def split_at_date(rows: DataFrame, start: date, end: date) -> Split:
    """Split into training rows labelled before `start` and validation rows in [`start`, `end`).

    A label takes five bars to become available. Rows whose label ends in the validation period are
    excluded from training to prevent data leakage.
    """
    is_train = col("label_date") < start
    is_validation = (col("date") >= start) & (col("date") < end)
    n_train, n_validation = rows.agg(
        count_if(is_train), count_if(is_validation)
    ).first()
    return Split(
        rows.filter(is_train), rows.filter(is_validation), n_train, n_validation
    )


def expanding_folds(rows: DataFrame, n_folds: int) -> list[Split]:
    """Build expanding-window folds by splitting the dates into `n_folds + 1` equal periods.

    Each period after the first is the validation set of one fold.
    """
    dates = _DateCounts(rows).dates
    if not dates:
        return []
    start_dates = [
        dates[len(dates) * period // (n_folds + 1)] for period in range(1, n_folds + 1)
    ]
    periods = pairwise([*start_dates, dates[-1] + timedelta(days=1)])
    folds = (split_at_date(rows, start, end) for start, end in periods)
    return [fold for fold in folds if fold.n_train and fold.n_validation]


def with_subset(rows: DataFrame, train_fraction: Fraction = TRAIN_SHARE) -> DataFrame:
    """Add a global 1-based `row_no` and each row's `subset` (train or validation)."""
    counts = _DateCounts(rows)
    date_offsets = zip(counts.dates, counts.rows_before)
    offsets_df = create_small_df(
        rows.sparkSession, date_offsets, "date date, start bigint"
    )
    numbered_df = with_position(rows, col("ticker"), ["date"], "no", counts.largest)
    return numbered_df.join(broadcast(offsets_df), "date").selectExpr(
        *rows.columns,
        "start + no AS row_no",
        f"IF(start + no <= {int(counts.total * train_fraction)}, 'train', 'validation') AS subset",
    )


class _DateCounts:
    """Cumulative row counts by date. Only one row per date is collected to the driver."""

    def __init__(self, rows: DataFrame) -> None:
        counts = dict(sorted(rows.groupBy("date").count().collect()))
        self.dates = list(counts)
        self.largest = max(counts.values(), default=0)
        *self.rows_before, self.total = accumulate(counts.values(), initial=0)
