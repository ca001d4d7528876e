"""Rule-based scores and the blended score used to rank stocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tickerloom.columns import N_CLASSES, PROBABILITIES
from tickerloom.config import BlendWeights

BOUNCE_INPUTS = ("rsi_5", "ret_20d", "vol_spike", "close_in_range", "sector_breadth")
MOMENTUM_INPUTS = ("ret_3d", "vol_spike", "rsi_5", "sector_breadth", "rank_in_sector")
# Default values for input columns that are missing from a table.
NEUTRAL_INPUTS = {
    "ret_3d": 0.0,
    "ret_20d": 0.0,
    "vol_spike": 1.0,
    "rsi_5": 50.0,
    "close_in_range": 0.5,
    "sector_breadth": 0.5,
    "rank_in_sector": 0.5,
}

# Bullish reversal conditions and their weights, in points out of 100.
_BOUNCE_POINTS = {
    "rsi_5 < 25": 30,
    "ret_20d < -0.15": 20,
    "vol_spike > 2": 15,
    "close_in_range > 0.5": 20,
    "sector_breadth > 0.5": 15,
}


def bounce_score() -> Column:
    """Score the likelihood of an oversold bounce from 0 to 1. Null inputs contribute 0.

    Points are summed as integers so that totals compare exactly with the trade thresholds.
    """
    points = " + ".join(
        f"IF({cond}, {weight}, 0)" for cond, weight in _BOUNCE_POINTS.items()
    )
    return expr(f"({points}) / 100")


def momentum_score() -> Column:
    """Score momentum from return, volume, RSI and sector strength; null if any input is null."""
    return expr("""
        0.3 * ret_3d
        + 0.2 * IF(vol_spike > 3, 3, vol_spike) / 3
        + 0.2 * (100 - rsi_5) / 100
        + 0.15 * sector_breadth
        + 0.15 * rank_in_sector
        """)


def model_score() -> Column:
    """Return the expected quintile under the class probabilities, scaled to [0, 1]."""
    expected = " + ".join(
        f"{class_idx} * {name}" for class_idx, name in enumerate(PROBABILITIES)
    )
    return expr(f"({expected}) / {N_CLASSES - 1}")


def blended_score(weights: BlendWeights = BlendWeights()) -> Column:
    """Return the weighted sum of `model_score`, `momentum` and `bounce_score`."""
    return (
        weights.model * col("model_score")
        + weights.momentum * col("momentum")
        + weights.bounce * col("bounce_score")
    )
