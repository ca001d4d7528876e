"""Human-readable tags that explain a stock's score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, expr, lit, size, when

NO_SIGNAL = "Mixed signals"
SIGNAL_INPUTS = (
    "vol_spike",
    "rsi_5",
    "vol_compression",
    "sector_breadth",
    "ret_3d",
    "bb_position",
    "bounce_score",
)

# Tags and their conditions, in priority order.
_TAGS = {
    "Vol spike": "vol_spike > 1.5",
    "RSI oversold": "rsi_5 < 30",
    "RSI overbought": "rsi_5 > 70",
    "Vol squeeze": "vol_compression < 0.7",
    "Sector strong": "sector_breadth > 0.7",
    "Sector weak": "sector_breadth < 0.3",
    "Strong momentum": "ret_3d > 0.03",
    "Sharp pullback": "ret_3d < -0.03",
    "Near BB low": "bb_position < 0.1",
    "Oversold bounce": "bounce_score > 0.6",
}


def matching_tags() -> Column:
    """Return a row's matching tags in priority order. Null features never match."""
    tags = ", ".join(
        f"IF({condition}, '{tag}', NULL)" for tag, condition in _TAGS.items()
    )
    return expr(f"array_compact(array({tags}))")


def tags_or_default(tags: Column) -> Column:
    """Return `tags`, or `[NO_SIGNAL]` if there are none."""
    return when(size(tags) > 0, tags).otherwise(array(lit(NO_SIGNAL)))


def signal_text(tags: Column, max_tags: int = 3) -> Column:
    """Join the first `max_tags` tags into a display string."""
    return array_join(F.slice(tags_or_default(tags), 1, max_tags), " + ")
