"""Score feature rows in batches, without a shuffle.

A full-size model has tens of thousands of splits, far more than Spark can compile into a single
expression. Each split is instead one vectorised comparison, shared by all trees that use it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from tickerloom.columns import N_CLASSES, PROBABILITIES, TICKER_FEATURES
from tickerloom.functions.scores import model_score
from tickerloom.model.trees import Tree, TreeModel
from tickerloom.operators.packing import PACKED_FEATURES, unpack_features
from tickerloom.tallies import coalesce_batches

_PREDICTION_SCHEMA = ", ".join(
    [*(f"{name} double" for name in PROBABILITIES), "prediction int"]
)
_CONFUSION_SCHEMA = (
    "round_no int, quintile bigint, prediction bigint, count bigint, loss double"
)
_MIN_PROBABILITY = 1e-15
# Large enough to amortise NumPy's per-call overhead, small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_ROWS = 40_000
_COMPARISON_CACHE_BYTES = 32 << 20

# Maps (feature, threshold) to a mask: 1 for rows that go left, otherwise 0.
_Comparison = Callable[[int, float], np.ndarray]


def with_predictions(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add the class probabilities, the predicted class (the lowest on ties) and `model_score`.

    `df` must contain the model's features as columns; some may be packed in `PACKED_FEATURES`.
    """
    input_cols = feature_columns(df, model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(arrays: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch(list(columns[1:]), names=input_cols) for columns in arrays
        )
        for batch in coalesce_batches(batches, _TRAVERSAL_BATCH_ROWS):
            logits = np.zeros((N_CLASSES, len(batch)))
            probabilities = softmax(
                add_leaf_values(logits, model.trees, model_inputs(batch, model))
            )
            predicted_class = probabilities.argmax(axis=0).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [*probabilities, predicted_class], [*PROBABILITIES, "prediction"]
            )

    # The extra literal makes Spark pass a tuple even when the model has a single feature.
    predicted_df = df.withColumn("predicted", predict(lit(True), *input_cols))
    flattened_df = predicted_df.selectExpr(*df.columns, "predicted.*")
    return flattened_df.withColumn("model_score", model_score())


def confusion_by_round(
    labelled: DataFrame, model: TreeModel, after_round: float = -math.inf
) -> DataFrame:
    """Return per-partition confusion matrix counts and log loss after each boosting round.

    Every tree is applied once, and each task pre-aggregates in Python to at most 25 rows per round.
    Sum `count` and `loss` to get the totals. Trees up to `after_round` contribute to the scores,
    but their rounds are not reported.
    """
    round_key = attrgetter("round_no")
    sorted_trees = sorted(model.trees, key=round_key)
    prior_trees = [tree for tree in sorted_trees if tree.round_no <= after_round]
    rounds = {
        no: list(trees)
        for no, trees in groupby(sorted_trees[len(prior_trees) :], round_key)
    }

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_cells = N_CLASSES**2
        counts, losses = (
            np.zeros((len(rounds), n_cells), dtype) for dtype in (np.int64, float)
        )
        for batch in coalesce_batches(batches, _TRAVERSAL_BATCH_ROWS):
            inputs = model_inputs(batch, model)
            labels = batch["quintile"].to_numpy()
            logits = add_leaf_values(
                np.zeros((N_CLASSES, len(labels))), prior_trees, inputs
            )
            for trees, count, loss in zip(rounds.values(), counts, losses):
                probabilities = softmax(add_leaf_values(logits, trees, inputs))
                label_prob = probabilities[labels, np.arange(len(labels))]
                cell = labels * N_CLASSES + probabilities.argmax(axis=0)
                count += np.bincount(cell, minlength=n_cells)
                loss -= np.bincount(
                    cell, np.log(np.maximum(label_prob, _MIN_PROBABILITY)), n_cells
                )
        cells = np.tile(np.arange(n_cells), len(rounds))
        yield pa.record_batch(
            {
                "round_no": np.array(list(rounds), np.int32).repeat(n_cells),
                "quintile": cells // N_CLASSES,
                "prediction": cells % N_CLASSES,
                "count": counts.ravel(),
                "loss": losses.ravel(),
            }
        )

    input_df = labelled.selectExpr(*feature_columns(labelled, model), "quintile")
    return input_df.mapInArrow(aggregate_partition, _CONFUSION_SCHEMA).filter(
        "count > 0"
    )


def feature_columns(df: DataFrame, model: TreeModel) -> list[str]:
    """Return the columns of `df` that contain the model's inputs."""
    if PACKED_FEATURES not in df.columns:
        return list(model.features)
    return [
        PACKED_FEATURES,
        *(name for name in model.features if name not in TICKER_FEATURES),
    ]


def model_inputs(batch: pa.RecordBatch, model: TreeModel) -> list[np.ndarray]:
    """Extract one array per model feature from a batch of its `feature_columns`."""
    unpacked = (
        unpack_features(batch[PACKED_FEATURES])
        if PACKED_FEATURES in batch.column_names
        else {}
    )
    return [
        (
            unpacked[name]
            if name in unpacked
            else batch[name].to_numpy(zero_copy_only=False)
        )
        for name in model.features
    ]


def predict_leaf_indices(tree: Tree, inputs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the leaf index for each row."""
    return np.broadcast_to(_leaves(tree, _make_comparison(inputs)), len(inputs[0]))


def add_leaf_values(
    logits: np.ndarray, trees: Sequence[Tree], inputs: Sequence[np.ndarray]
) -> np.ndarray:
    """Add each tree's leaf values to the logits of its class, in place."""
    for start in range(0, logits.shape[1], _TRAVERSAL_BATCH_ROWS):
        row_slice = slice(start, start + _TRAVERSAL_BATCH_ROWS)
        compare = _make_comparison([values[row_slice] for values in inputs])
        goes_left = lru_cache(_COMPARISON_CACHE_BYTES // _TRAVERSAL_BATCH_ROWS)(compare)
        for tree in trees:
            logits[tree.class_no, row_slice] += np.take(
                tree.leaf_value, _leaves(tree, goes_left)
            )
    return logits


def _make_comparison(inputs: Sequence[np.ndarray]) -> _Comparison:
    return lambda feature, threshold: (inputs[feature] <= threshold).view(np.int8)


def _leaves(tree: Tree, goes_left: _Comparison) -> np.ndarray | np.integer:
    dtype = np.int8 if len(tree.leaf_value) <= np.iinfo(np.int8).max else np.int16
    return _traverse_tree(tree, tree.root, goes_left, dtype)


def _traverse_tree(
    tree: Tree, node: int, goes_left: _Comparison, dtype: type[np.integer]
) -> np.ndarray | np.integer:
    """Return each row's leaf index under `node`. Small-int arithmetic is faster than branching."""
    if node < 0:
        return dtype(-node - 1)
    left = _traverse_tree(tree, tree.left_child[node], goes_left, dtype)
    right = _traverse_tree(tree, tree.right_child[node], goes_left, dtype)
    is_left = goes_left(tree.split_feature[node], tree.threshold[node])
    # Fast path: half of a full tree's splits have two leaf children with consecutive indices.
    if tree.right_child[node] + 1 == tree.left_child[node] < 0:
        return right - is_left
    return right + is_left * (left - right)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits of shape (n_classes, n_rows) to class probabilities."""
    probabilities = logits - logits.max(axis=0)
    np.exp(probabilities, out=probabilities)
    probabilities /= probabilities.sum(axis=0)
    return probabilities
