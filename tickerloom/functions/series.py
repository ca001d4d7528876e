"""SQL fragments for per-ticker time series calculations.

Offsets are in bars, not calendar days. All fragments share one window spec, so Spark evaluates
any number of them with a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

_WINDOW_SPEC = "PARTITION BY ticker ORDER BY date"

TICKER_WINDOW = f"OVER ({_WINDOW_SPEC})"
FULL_TICKER_WINDOW = (
    f"OVER ({_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
BAR_NO = f"row_number() {TICKER_WINDOW}"


def rolling_window(size: int) -> str:
    """Return a window clause over the last `size` bars, including the current one."""
    return f"OVER ({_WINDOW_SPEC} ROWS {size - 1} PRECEDING)"


def lag_name(column: str, offset: int) -> str:
    """Return the name that `lag_expressions` uses for `column` lagged by `offset` bars."""
    return f"{column}_back{offset}" if offset else column


def lag_expressions(column: str, offsets: Iterable[int]) -> dict[str, str]:
    """Return a lag expression for each non-zero offset, keyed by output column name."""
    return {
        lag_name(column, k): f"lag({column}, {k}) {TICKER_WINDOW}" for k in offsets if k
    }


def lag_names(column: str, offsets: Iterable[int]) -> list[str]:
    """Return the lagged column names for the given offsets."""
    return [lag_name(column, k) for k in offsets]


def total(terms: Iterable[str]) -> str:
    """Return the sum of the terms, or null if any term is null."""
    return f"({' + '.join(terms)})"


def rolling_max(terms: Sequence[str]) -> str:
    """Return the maximum of the lagged terms, or null if the last (oldest) one is null."""
    return f"IF({terms[-1]} IS NULL, NULL, greatest({', '.join(terms)}))"


def mean(terms: Sequence[str]) -> str:
    """Return the mean, computed relative to the first term so it is exact for equal terms."""
    first, *rest = terms
    return f"{first} + {total(f'({term} - {first})' for term in rest)} / {len(terms)}"


def sum_squared_deviations(terms: Iterable[str], center: str) -> str:
    """Return the sum of squared deviations from `center`."""
    return total(f"({term} - {center}) * ({term} - {center})" for term in terms)


def change(value: str, base: str) -> str:
    """Return the fractional change from `base` to `value`, or null if `base` is zero."""
    return f"(try_divide({value}, {base}) - 1)"
