"""Rolling indicators over a fixed number of bars per ticker.

Spark recomputes a sliding window frame from scratch for every row. These expressions instead
aggregate each 5-bar week once and combine four weeks into a 20-bar window, which takes less than
half the time. Plain addition also propagates nulls, so a value is null until its window is full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tickerloom.config import LABEL_HORIZON
from tickerloom.frames import derive
from tickerloom.functions.series import (
    TICKER_WINDOW,
    BAR_NO,
    FULL_TICKER_WINDOW,
    lag_name,
    change,
    rolling_max,
    lag_expressions,
    mean,
    sum_squared_deviations,
    total,
    lag_names,
)

# Added to denominators that would be zero when prices are flat.
EPSILON = 1e-10
# Maximum number of preceding bars used by any indicator in this module.
LONGEST_LOOKBACK = 20

_RETURN_HORIZONS = (1, 3, 5, 10, 20)
_BAND_DEVIATIONS = 2
_DAY_OFFSETS = range(5)
_WEEK_OFFSETS = range(0, 20, 5)
_PREVIOUS_CLOSE = lag_name("close", 1)

_BAR_TERMS = {
    "traded": "(high + low + close) / 3 * volume",
    "width": f"try_divide(high - low, close + {EPSILON})",
}
_WINDOW_TERMS = {
    "bar_no": BAR_NO,
    "last_bar_no": f"count(*) {FULL_TICKER_WINDOW}",
    **lag_expressions("close", [*_DAY_OFFSETS, *_RETURN_HORIZONS]),
    **lag_expressions("volume", [*_DAY_OFFSETS, 5]),
    **lag_expressions("traded", _DAY_OFFSETS),
    **lag_expressions("width", _DAY_OFFSETS),
}
_WEEK_AGGREGATES = {
    "volume_5": total(lag_names("volume", _DAY_OFFSETS)),
    "traded_5": total(lag_names("traded", _DAY_OFFSETS)),
    "top_5": rolling_max(lag_names("close", _DAY_OFFSETS)),
    "mean_5": mean(lag_names("close", _DAY_OFFSETS)),
}
_WEEK_SUM_SQUARES = {
    "scatter_5": sum_squared_deviations(lag_names("close", _DAY_OFFSETS), "mean_5")
}
# Volume is negative only when the close falls; an unchanged close counts as positive.
_SIGNED_VOLUME_5 = total(
    f"IF({lag_name('close', k)} < {lag_name('close', k + 1)}, -1D, 1D) * coalesce({lag_name('volume', k)}, 0)"
    for k in _DAY_OFFSETS
)
_SHORT_INDICATORS = {
    **{f"ret_{k}d": change("close", lag_name("close", k)) for k in _RETURN_HORIZONS},
    "forward_return": change("label_close", "close"),
    "gap": change("open", _PREVIOUS_CLOSE),
    "close_change": f"close - {_PREVIOUS_CLOSE}",
    "true_range": f"greatest(high - low, abs(high - {_PREVIOUS_CLOSE}), abs(low - {_PREVIOUS_CLOSE}))",
    "dist_5d_high": change("close", "top_5"),
    "obv_slope": f"IF(volume IS NULL OR {lag_name('volume', 5)} IS NULL, NULL, {_SIGNED_VOLUME_5})",
    "intraday_range": f"{total(lag_names('width', _DAY_OFFSETS))} / 5",
    "close_in_range": f"try_divide(close - low, high - low + {EPSILON})",
}

_WEEK_LAGS = {
    name: expr
    for aggregate in (*_WEEK_AGGREGATES, *_WEEK_SUM_SQUARES)
    for name, expr in lag_expressions(aggregate, _WEEK_OFFSETS).items()
}
_MONTH_AGGREGATES = {
    "volume_20": total(lag_names("volume_5", _WEEK_OFFSETS)),
    "traded_20": total(lag_names("traded_5", _WEEK_OFFSETS)),
    "top_20": rolling_max(lag_names("top_5", _WEEK_OFFSETS)),
    "mean_20": mean(lag_names("mean_5", _WEEK_OFFSETS)),
}
# Total sum of squares = within-week + between-week (Chan, Golub and LeVeque, 1979).
_WITHIN_WEEK_SUM_SQUARES = total(lag_names("scatter_5", _WEEK_OFFSETS))
_BETWEEN_WEEK_SUM_SQUARES = sum_squared_deviations(
    lag_names("mean_5", _WEEK_OFFSETS), "mean_20"
)
_MONTH_DEVIATION = {
    "deviation_20": f"sqrt(({_WITHIN_WEEK_SUM_SQUARES} + 5 * {_BETWEEN_WEEK_SUM_SQUARES}) / 20)"
}
_LONG_INDICATORS = {
    "lower_band": f"mean_20 - {_BAND_DEVIATIONS} * deviation_20",
    "upper_band": f"mean_20 + {_BAND_DEVIATIONS} * deviation_20",
    "dist_20d_high": change("close", "top_20"),
    "mean_volume_20": "volume_20 / 20",
    "vol_ratio_5_20": "try_divide(volume_5 / 5, volume_20 / 20)",
    "vol_spike": "try_divide(volume, volume_20 / 20)",
    "vwap": "try_divide(traded_20, volume_20)",
}
_COMPOSITE_INDICATORS = {
    "accel_5v20": "ret_5d - ret_20d",
    "bb_position": f"try_divide(close - lower_band, upper_band - lower_band + {EPSILON})",
    "vol_price_div": "ret_5d * log1p(vol_ratio_5_20)",
    "vwap_dist": change("close", "vwap"),
}


def forward_return(horizon: int) -> str:
    """Build the SQL expression for `forward_return` over `horizon` bars."""
    return change(f"lead(close, {horizon}) {TICKER_WINDOW}", "close")


def with_rolling_indicators(bars: DataFrame, horizon: int = LABEL_HORIZON) -> DataFrame:
    """Add all rolling indicators, the forward return and each bar's position within its ticker.

    `bars` must have one row per ticker and date, with a non-null close. `bar_no` is 1-based, and
    `bars_after` is 0 on a ticker's last bar. Select only the columns you need; Spark prunes the
    unused expressions.
    """
    label_exprs = {
        f"label_{c}": f"lead({c}, {horizon}) {TICKER_WINDOW}" for c in ("date", "close")
    }
    # Each step may use columns from earlier steps. The short indicators precede the second window
    # because a single codegen stage would exceed the JVM's method size limit for compilation.
    first_window = [
        _BAR_TERMS,
        _WINDOW_TERMS | label_exprs,
        _WEEK_AGGREGATES,
        _WEEK_SUM_SQUARES | _SHORT_INDICATORS,
    ]
    second_window = [_WEEK_LAGS, _MONTH_AGGREGATES, _MONTH_DEVIATION, _LONG_INDICATORS]
    derived_df = reduce(
        derive, [*first_window, *second_window, _COMPOSITE_INDICATORS], bars
    )
    position_exprs = ["bar_no", "int(last_bar_no - bar_no) AS bars_after", "label_date"]
    indicator_cols = [*_SHORT_INDICATORS, *_LONG_INDICATORS, *_COMPOSITE_INDICATORS]
    return derived_df.selectExpr(*bars.columns, *position_exprs, *indicator_cols)
