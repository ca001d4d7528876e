"""Arithmetic on naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import date_add, datediff, expr, lit


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal comparable with the input timestamps."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def first_run_date(known_at: Column, run_time: time) -> Column:
    """Return the date of the first daily run at or after `known_at`."""
    just_before = known_at - expr("INTERVAL 1 MICROSECOND")
    return date_add(_last_run_date(just_before, run_time), 1)


def whole_days_until(timestamp: Column, start: datetime) -> Column:
    """Count 24-hour days from `start` to `timestamp`, rounding down: one second earlier is -1."""
    return datediff(_last_run_date(timestamp, start.time()), lit(start.date()))


def _last_run_date(timestamp: Column, run_time: time) -> Column:
    return (timestamp - expr(f"INTERVAL '{run_time.isoformat()}' HOUR TO SECOND")).cast(
        "date"
    )
