"""Find the ranges of trading sessions for which a ticker's bars must be refetched."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, time, timedelta

from pyspark.sql import DataFrame

from tickerloom.columns import PRICE_FIELDS
from tickerloom.frames import derive, create_empty_df, aggregate_by
from tickerloom.storage.buckets import estimate_task_count

_RANGES_SCHEMA = (
    "ticker string, first_date date, last_date date, n_missing bigint, n_provisional bigint, "
    "n_incomplete bigint"
)


def find_refetch_ranges(
    bars: DataFrame, universe: DataFrame, sessions: Sequence[date], closing_time: time
) -> DataFrame:
    """Return each maximal range of `sessions` without a valid bar, per ticker in `universe`.

    Bars are expected from a ticker's first bar onward, or for all sessions if it has none. A bar is
    provisional if it was fetched before the close, and otherwise incomplete if a price field is
    null. `sessions` must be sorted. Ranges are derived from the gaps between valid bars, so missing
    bars are never enumerated.
    """
    if not sessions:
        return create_empty_df(bars.sparkSession, _RANGES_SCHEMA)
    days = [
        sessions[0] + timedelta(n) for n in range((sessions[-1] - sessions[0]).days + 2)
    ]
    session_indices = ", ".join(str(bisect_left(sessions, day)) for day in days)
    day_index = f"least(greatest(datediff(date, DATE '{days[0]}'), 0), {len(days) - 1})"
    date_literals = ", ".join(f"DATE '{day}'" for day in sessions)
    calendar = f"array({date_literals})"
    closes_at = (
        f"CAST(date AS timestamp_ntz) + INTERVAL '{closing_time}' HOUR TO SECOND"
    )
    has_nulls = " OR ".join(f"{field} IS NULL" for field in PRICE_FIELDS)

    # A bar outside `sessions` gets the next session's index and is only used to find the first bar.
    classified_df = bars.join(universe, "ticker", "left_semi").selectExpr(
        "ticker",
        "date",
        f"array({session_indices})[{day_index}] AS session_no",
        f"CASE WHEN fetched_at < {closes_at} THEN 'provisional' "
        f"WHEN {has_nulls} THEN 'incomplete' END AS fault",
    )
    # A valid sentinel bar with a null date, after the last session, closes each ticker's last gap.
    sentinels_df = universe.selectExpr("ticker", f"{len(sessions)} AS session_no")
    window_prefix = (
        "PARTITION BY ticker ORDER BY session_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    first_session = f"min(IF(date IS NULL, NULL, session_no)) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    timeline_df = classified_df.unionByName(sentinels_df, allowMissingColumns=True)
    # These rows compress so well that size-based partitioning would put many millions in one task.
    timeline_df = timeline_df.repartition(estimate_task_count(bars), "ticker")
    session_bars_df = derive(
        timeline_df, {"first_due": f"coalesce({first_session}, 0)"}
    )
    session_bars_df = session_bars_df.filter(
        f"date IS NULL OR date = get({calendar}, session_no)"
    )

    gap_start = f"max(IF(fault IS NULL, session_no + 1, NULL)) OVER ({window_prefix} 1 PRECEDING)"
    aggregates = {
        "stop": "max(session_no)",
        "n_provisional": "count_if(fault = 'provisional')",
        "n_incomplete": "count_if(fault = 'incomplete')",
    }
    with_start_df = derive(
        session_bars_df, {"start": f"coalesce({gap_start}, first_due)"}
    )
    # A valid bar directly after another closes no gap and would form a spurious group.
    gap_rows_df = with_start_df.filter("fault IS NOT NULL OR start < session_no")
    ranges_df = aggregate_by(gap_rows_df, ["ticker", "start"], aggregates)
    return ranges_df.selectExpr(
        "ticker",
        f"get({calendar}, start) AS first_date",
        f"get({calendar}, stop - 1) AS last_date",
        "stop - start - n_provisional - n_incomplete AS n_missing",
        "n_provisional",
        "n_incomplete",
    )
