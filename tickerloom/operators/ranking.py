"""Exact ranks and quantiles within groups of any size.

A window function processes each group in a single task. The groups here are dates and sectors,
which grow with the number of tickers, so their sizes are checked first. Oversized groups are
range-partitioned into slices. Each slice is ranked independently, then offset by the row count of
the preceding slices. A value frequent enough to be a slice boundary gets its own slice. Its rows
are all tied and need no sorting, so they are salted across as many tasks as needed.

Slice boundaries are sampled. They affect only load balancing, never the result.

Full histories have many groups, which together are too large for a window sort even if each is
small. They are shuffled as date-range chunks instead, and each task ranks one chunk at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    get,
    row_number,
    sort_array,
    when,
)

from tickerloom.frames import derive, aggregate_by
from tickerloom.functions.numeric import count_below
from tickerloom.operators.stretches import CHUNK_COLUMN, pack_chunks, explode_chunks
from tickerloom.storage.buckets import estimate_task_count
from tickerloom.storage.scratch import stage

ROWS_PER_TASK_SETTING = "spark.tickerloom.rankRowsPerTask"
# The 1-based rank computed from the `with_rank_counts` columns. Ties get their average rank.
MEAN_RANK = "(n_below + 1 + n_up_to) / 2"

_DEFAULT_ROWS_PER_TASK = 250_000
# A task can hold this many times more rows as numeric columns than it can sort as full rows.
_COLUMNAR_GAIN = 4
# Slice size grows to stay within this count, which bounds the size of the two broadcast tables.
_MAX_SLICES = 200_000
_SAMPLES_PER_SLICE = 16
# Slices per group when only some ranks are needed, so that most can be pruned before the shuffle.
_FINE_SLICES = 32
_MIN_SLICE_ROWS = 128
_NULL_SLICE = -1
_RANK_COUNT_COLUMNS = ("n_below", "n_up_to", "n_values")


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum group size that is ranked in a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def group_sizes(rows: DataFrame, by: Sequence[str]) -> tuple[int, int]:
    """Return the row count of the largest group and the total row count."""
    largest, total = (
        rows.groupBy(*by).count().selectExpr("max(count)", "sum(count)").first()
    )
    return largest or 0, total or 0


def groups_fit_in_memory(
    rows: DataFrame, by: Sequence[str], max_group_size: int | None = None
) -> bool:
    """Check whether each group can be ranked in one task's memory, at a few dozen numbers per row."""
    limit = _COLUMNAR_GAIN * rows_per_task(rows.sparkSession)
    return (max_group_size is not None and max_group_size <= limit) or group_sizes(
        rows, by
    )[0] <= limit


def with_rank_counts(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    max_group_size: int | None = None,
    rank_filter: str | None = None,
    histories: bool = False,
) -> DataFrame:
    """Add non-null counts per group: `n_below` (< `value`), `n_up_to` (<= `value`) and `n_values`.

    The `by` columns must not be null. `rows` needs a `ticker` column, used to salt tied rows. It is
    scanned several times, so it should be a staged table or a cheap transformation of one. Pass
    `max_group_size`, if known, to skip the size check when groups are small.

    `rank_filter` is a predicate on the counts that must hold for a slice if it holds for any of its
    rows. Rows that fail it are always counted, but may be pruned from the shuffle and the result.

    Set `histories` when the rows are bars spanning many dates, mostly sorted by ticker and date,
    and `by` includes the date. It reduces the shuffle size without affecting the counts.
    """
    slice_size = _slice_size(rows, by, max_group_size, fine=bool(rank_filter))
    if slice_size is None:
        return (_rank_counts_by_chunk if histories else _rank_counts_by_window)(
            rows, value, by
        )
    return _rank_counts_by_slice(
        rows, value, list(by), slice_size, rank_filter or "true"
    )


def with_percentile(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    output_col: str,
    max_group_size: int | None = None,
    tails: tuple[float, float] | None = None,
    histories: bool = False,
) -> DataFrame:
    """Add the percentile of `value` (ascending rank / group size) in (0, 1]; null for null values.

    Ties get their average rank, unlike `percent_rank` and `cume_dist`. With `tails=(low, high)`,
    only rows at or below `low` or at or above `high` are returned, ranked against the full group.
    """
    percentile_expr = (
        f"IF({value} IS NULL, NULL, {MEAN_RANK} / n_values) AS {output_col}"
    )
    rank_filter, output_filter = None, "true"
    if tails:
        low, high = (f"{float(limit)!r}D" for limit in tails)
        rank_filter = f"try_divide(n_below, n_values) < {low} OR try_divide(n_up_to, n_values) >= {high}"
        output_filter = f"{output_col} <= {low} OR {output_col} >= {high}"
    ranked = with_rank_counts(rows, value, by, max_group_size, rank_filter, histories)
    return ranked.selectExpr(*rows.columns, percentile_expr).filter(output_filter)


def with_position(
    rows: DataFrame,
    sort_key: Column,
    by: Sequence[str],
    output_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. `sort_key` may be a struct and must not tie."""
    ranked = with_rank_counts(
        rows.withColumn("_order", sort_key), "_order", by, max_group_size
    )
    return ranked.select(*rows.columns, col("n_up_to").alias(output_col))


def exact_quantiles(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    probabilities: Sequence[float],
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute a `quantiles` array from each group's non-null values, using linear interpolation.

    Spark's `percentile` would hold all of a group's values in one task's memory. Here, for large
    groups, only the slices that contain a quantile are shuffled and sorted.
    """
    non_null_rows = rows.dropna(subset=[value])
    positions = [f"{probability!r}D * (n_values - 1)" for probability in probabilities]
    # Predicates matching the rows or slices that hold the values on either side of each position.
    neighbour_conditions = [
        [
            f"{round_fn}({position}) BETWEEN n_below AND n_up_to - 1"
            for round_fn in ("floor", "ceil")
        ]
        for position in positions
    ]
    rank_filter = " OR ".join(chain.from_iterable(neighbour_conditions))
    ranked = with_rank_counts(non_null_rows, value, by, max_group_size, rank_filter)

    def interpolate(position: str, conditions: list[str]) -> str:
        low, high = (f"max(IF({condition}, {value}, NULL))" for condition in conditions)
        return f"{low} + ({high} - {low}) * max({position} - floor({position}))"

    quantiles = expr(
        f"array({', '.join(map(interpolate, positions, neighbour_conditions))})"
    )
    return ranked.groupBy(*by).agg(quantiles.alias("quantiles"))


def _slice_size(
    rows: DataFrame, by: Sequence[str], max_group_size: int | None, fine: bool
) -> int | None:
    """Return the target number of rows per slice, or None if every group fits in one task."""
    limit = rows_per_task(rows.sparkSession)
    if max_group_size is not None and max_group_size <= limit:
        return None
    largest, total = group_sizes(rows, by)
    size = min(limit, max(largest // _FINE_SLICES, _MIN_SLICE_ROWS)) if fine else limit
    return max(size, total // _MAX_SLICES) if largest > limit else None


def _rank_counts_by_window(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    window = f"PARTITION BY {', '.join(by)} ORDER BY {value} NULLS LAST"
    return rows.selectExpr(
        "*",
        f"rank() OVER ({window}) - 1L AS n_below",
        f"count({value}) OVER ({window} RANGE UNBOUNDED PRECEDING) AS n_up_to",
        f"count({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        " AS n_values",
    )


def _rank_counts_by_chunk(bars: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Like `_rank_counts_by_window`, but for full histories; the task count scales with the data."""

    def append_rank_counts(group: pa.Table) -> pa.Table:
        dates, values = (group[name].combine_chunks() for name in ("date", value))
        offsets = np.r_[0, dates.value_lengths().to_numpy().cumsum()].astype(np.int32)
        for name, counts in zip(
            _RANK_COUNT_COLUMNS, _rank_counts_by_date(dates.flatten(), values.flatten())
        ):
            group = group.append_column(name, pa.ListArray.from_arrays(offsets, counts))
        return group

    non_date_keys = [name for name in by if name != "date"]
    keys = ["ticker", *non_date_keys]
    chunks = pack_chunks(bars, keys).repartition(
        estimate_task_count(bars), *non_date_keys, CHUNK_COLUMN
    )
    schema = derive(
        chunks, dict.fromkeys(_RANK_COUNT_COLUMNS, "CAST(NULL AS array<int>)")
    ).schema
    ranked = explode_chunks(
        chunks.groupBy(*non_date_keys, CHUNK_COLUMN).applyInArrow(
            append_rank_counts, schema
        ),
        keys,
    )
    return ranked.selectExpr(
        *bars.columns, *(f"bigint({name}) AS {name}" for name in _RANK_COUNT_COLUMNS)
    )


def _rank_counts_by_date(dates: pa.Array, values: pa.Array) -> np.ndarray:
    """Compute the three `_RANK_COUNT_COLUMNS` for each value within its date. Nulls sort last."""
    encoded_dates = pc.dictionary_encode(dates, "encode")
    date_codes = encoded_dates.indices.to_numpy()
    is_valid = values.is_valid().to_numpy(zero_copy_only=False)
    counts = np.empty((len(_RANK_COUNT_COLUMNS), len(values)), np.int32)
    for date_code in range(len(encoded_dates.dictionary)):
        row_indices = np.flatnonzero(date_codes == date_code)
        valid_indices = row_indices[is_valid[row_indices]]
        valid_values = values.take(valid_indices).to_numpy()
        _, inverse, value_counts = np.unique(
            valid_values, return_inverse=True, return_counts=True
        )
        cumulative = value_counts.cumsum()
        counts[:, row_indices] = len(valid_indices)
        counts[:2, valid_indices] = (cumulative - value_counts)[inverse], cumulative[
            inverse
        ]
    return counts


def _rank_counts_by_slice(
    rows: DataFrame, value: str, by: list[str], slice_size: int, rank_filter: str
) -> DataFrame:
    """Compute rank counts for the rows in slices whose slice-level counts match `rank_filter`."""
    sliced = _with_slice(
        rows, value, by, _sample_slice_boundaries(rows, value, by, slice_size)
    )
    slices = _slice_counts(sliced, value, by, rank_filter)
    slices = slices.withColumnsRenamed(
        {name: f"_slice_{name}" for name in _RANK_COUNT_COLUMNS}
    )
    all_tied = "_slice % 2 <> 0"
    # The salt is deterministic, so a retried task sends each row to the same partition.
    salt = (
        f"IF({all_tied}, pmod(xxhash64(ticker), ceil(_slice_rows / {slice_size})), 0)"
    )
    slice_key = [*by, "_slice"]
    sized = sliced.join(broadcast(slices.select(*slice_key, "_slice_rows")), slice_key)
    ranked = _rank_counts_by_window(
        derive(sized, {"_salt": salt}), value, [*slice_key, "_salt"]
    )
    # Join the slice-level counts after the shuffle to keep the shuffled rows narrow.
    return ranked.join(broadcast(slices.drop("_slice_rows")), slice_key).selectExpr(
        *rows.columns,
        "_slice_n_below + n_below AS n_below",
        f"IF({all_tied}, _slice_n_up_to, _slice_n_below + n_up_to) AS n_up_to",
        "_slice_n_values AS n_values",
    )


def _sample_slice_boundaries(
    rows: DataFrame, value: str, by: list[str], slice_size: int
) -> DataFrame:
    """Sample sorted boundaries about `slice_size` rows apart per group. Small groups get none."""
    step = min(_SAMPLES_PER_SLICE, slice_size)
    sample = (
        rows.select(*by, value).sample(step / slice_size, seed=0).dropna(subset=[value])
    )
    boundaries = (
        sample.withColumn(
            "_place", row_number().over(Window.partitionBy(*by).orderBy(value))
        )
        .filter(col("_place") % step == 0)
        .groupBy(*by)
        .agg(sort_array(collect_set(value)).alias("_cuts"))
    )
    return stage(boundaries, "cuts")


def _with_slice(
    rows: DataFrame, value: str, by: list[str], boundaries: DataFrame
) -> DataFrame:
    """Assign slice IDs in value order: even between boundaries, odd exactly on a boundary."""
    max_boundaries = boundaries.selectExpr("max(size(_cuts))").first()[0] or 0
    n_boundaries_below = count_below(col("_cuts"), col(value), max_boundaries)
    on_boundary = get("_cuts", "_passed").eqNullSafe(col(value)).cast("int")
    slice_id = when(col(value).isNull(), _NULL_SLICE).otherwise(
        2 * col("_passed") + on_boundary
    )
    return (
        rows.join(broadcast(boundaries), by, "left")
        .withColumn("_passed", n_boundaries_below)
        .select(*rows.columns, slice_id.alias("_slice"))
    )


def _slice_counts(
    sliced: DataFrame, value: str, by: list[str], rank_filter: str
) -> DataFrame:
    """Stage row and rank counts per slice matching `rank_filter`, treating its values as tied."""
    size_exprs = {"_slice_rows": "count(*)", "_values": f"count({value})"}
    window = f"PARTITION BY {', '.join(by)}"
    count_exprs = {
        "n_below": f"sum(_values) OVER ({window} ORDER BY _slice) - _values",
        "n_up_to": f"sum(_values) OVER ({window} ORDER BY _slice)",
        "n_values": f"sum(_values) OVER ({window})",
    }
    slices = derive(aggregate_by(sliced, [*by, "_slice"], size_exprs), count_exprs)
    return stage(slices.filter(rank_filter).drop("_values"), "slices")
