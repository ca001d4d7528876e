"""Compute scores and ranks from features, for a single run or all historical dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, struct

from tickerloom.config import BlendWeights
from tickerloom.functions.numeric import count_below
from tickerloom.functions.scores import (
    NEUTRAL_INPUTS,
    blended_score,
    bounce_score,
    momentum_score,
)
from tickerloom.functions.signals import SIGNAL_INPUTS, matching_tags, signal_text
from tickerloom.model.scoring import with_predictions
from tickerloom.model.trees import TreeModel
from tickerloom.operators.ranking import with_percentile, with_position
from tickerloom.storage.scratch import stage

RULE_INPUTS = tuple(dict.fromkeys([*NEUTRAL_INPUTS, *SIGNAL_INPUTS]))


def with_scores(
    features: DataFrame, model: TreeModel, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Add model predictions, `momentum` and the blended `score` to rows with complete features."""
    predictions_df = with_predictions(features, model).withColumn(
        "momentum", momentum_score()
    )
    return predictions_df.withColumn("score", blended_score(weights))


def with_signal(features: DataFrame) -> DataFrame:
    """Add the `signal` text and `n_tags`, which also counts matching tags omitted from the text."""
    tags = col("tags")
    signal_exprs = {"signal": signal_text(tags), "n_tags": size(tags)}
    return (
        features.withColumn("tags", matching_tags())
        .withColumns(signal_exprs)
        .drop("tags")
    )


def with_rule_scores(features: DataFrame) -> DataFrame:
    """Add `momentum`, `bounce_score` and `signal`, allowing missing input columns.

    A missing column defaults to its neutral value and matches no tag. Nulls in existing columns
    are never filled.
    """
    missing_cols = [
        name for name in RULE_INPUTS if name not in (*features.columns, "bounce_score")
    ]
    defaults = {
        name: lit(NEUTRAL_INPUTS.get(name)).cast("double") for name in missing_cols
    }
    scores = {"momentum": momentum_score(), "bounce_score": bounce_score()}
    return with_signal(features.withColumns(defaults).withColumns(scores)).drop(
        "n_tags", *missing_cols
    )


def with_cross_rank(
    scored_df: DataFrame,
    *group_cols: str,
    max_group_size: int | None = None,
    tails: tuple[float, float] | None = None,
    histories: bool = False,
) -> DataFrame:
    """Add each row's exact `score` percentile within its group, dropping rows between `tails`."""
    return with_percentile(
        scored_df, "score", group_cols, "cross_rank", max_group_size, tails, histories
    )


def with_approximate_cross_rank(scored_df: DataFrame, n_bins: int = 250) -> DataFrame:
    """Add a global `cross_rank` from a single quantile sketch, without a shuffle or sort.

    The error is at most 1.25 / `n_bins`, and the rank is non-decreasing in `score`.
    """
    probabilities = [i / n_bins for i in range(n_bins)]
    quantiles = scored_df.approxQuantile("score", probabilities, 0.25 / n_bins)
    bin_edges = lit(quantiles).cast("array<double>")
    return scored_df.withColumn(
        "cross_rank", count_below(bin_edges, col("score"), n_bins) / n_bins
    )


def rank_by_momentum(snapshot: DataFrame, run_date: date) -> DataFrame:
    """Rank the stocks in a snapshot by descending `momentum` and add their `signal`."""
    scored_df = with_signal(snapshot).withColumn("momentum", momentum_score())
    output_cols = ["date", "sector", "momentum", "bounce_score", "signal"]
    screen_df = stage(
        scored_df.select("ticker", *output_cols, lit(run_date).alias("run_date")),
        "screen",
    )
    sort_key = struct(-col("momentum"), "ticker")
    return with_position(screen_df, sort_key, ["run_date"], "rank").select(
        "ticker", "rank", *output_cols
    )
