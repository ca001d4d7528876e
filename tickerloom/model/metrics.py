"""Evaluation metrics for predicted versus actual quintiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from tickerloom.columns import PROBABILITIES
from tickerloom.functions.trades import in_top_quintiles
from tickerloom.model.scoring import confusion_by_round, with_predictions
from tickerloom.model.trees import TreeModel
from tickerloom.storage.scratch import stage


def evaluate_model(
    labelled: DataFrame, model: TreeModel, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `accuracy`, `n_top` and `hit_rate`, overall or per group.

    `n_top` counts the rows predicted in the top two quintiles. `hit_rate` is the fraction of those
    whose actual quintile is also in the top two, or 0 if there are none.
    """
    return (
        with_predictions(labelled, model).groupBy(*by).agg(*_metric_aggregates(lit(1)))
    )


def learning_curve(labelled: DataFrame, model: TreeModel) -> DataFrame:
    """Return accuracy, hit rate and log loss per boosting round. `best` flags the lowest loss."""
    curve = metrics_by_round(labelled, model)
    best = curve.orderBy("log_loss", "round_no").limit(1).select("round_no").scalar()
    return curve.select(
        "round_no",
        "accuracy",
        "hit_rate",
        "log_loss",
        (col("round_no") == best).alias("best"),
    )


def metrics_by_round(
    labelled: DataFrame, model: TreeModel, after_round: float = -math.inf
) -> DataFrame:
    """Compute and stage `evaluate_model` metrics and `log_loss` per round after `after_round`."""
    log_loss = (F.sum("loss") / F.sum("count")).alias("log_loss")
    by_round = confusion_by_round(labelled, model, after_round).groupBy("round_no")
    return stage(by_round.agg(*_metric_aggregates(col("count")), log_loss), "curve")


def calibration(
    labelled: DataFrame, model: TreeModel, bin_percent: int = 5
) -> DataFrame:
    """Return mean predicted probability and observed frequency per class and probability bin."""
    predictions = with_predictions(labelled, model).select(
        "quintile", posexplode(array(*PROBABILITIES)).alias("class_no", "probability")
    )
    bin_expr = f"int(probability * 100 / {bin_percent}) * {bin_percent} AS from_percent"
    return predictions.groupBy("class_no", expr(bin_expr)).agg(
        count("*").alias("n_rows"),
        avg("probability").alias("mean_probability"),
        expr("avg(int(quintile = class_no)) AS observed_share"),
    )


def _metric_aggregates(weight: Column) -> list[Column]:
    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, weight)), lit(0))

    predicted_top = in_top_quintiles("prediction")
    n_rows = count_where(lit(True))
    n_top = count_where(predicted_top)
    n_correct = count_where(col("prediction") == col("quintile"))
    n_hits = count_where(predicted_top & in_top_quintiles("quintile"))
    return [
        n_rows.alias("n_rows"),
        try_divide(n_correct, n_rows).alias("accuracy"),
        n_top.alias("n_top"),
        coalesce(try_divide(n_hits, n_top), lit(0.0)).alias("hit_rate"),
    ]
