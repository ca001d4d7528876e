"""Decompose a row's raw class scores into per-feature contributions (Saabas's method).

A node's value is the mean leaf value of the baseline rows that pass through it. At each split on a
row's decision path, the change in that value is attributed to the split feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import N_CLASSES
from tickerloom.model.scoring import feature_columns, predict_leaf_indices, model_inputs
from tickerloom.model.trees import Tree, TreeModel

BASE = "base"
_CONTRIBUTION_COLUMNS = [f"c{class_no}" for class_no in range(N_CLASSES)]


def explain(df: DataFrame, baseline: DataFrame, model: TreeModel) -> DataFrame:
    """Return contributions per `ticker`: one row per feature and a `BASE` row for the root values.

    The contributions sum to the raw score of each class.
    """
    counts = _leaf_counts(baseline, model)
    names = [*model.features, BASE]

    def explain_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = [
            _contributions_by_leaf(*pair, len(names))
            for pair in zip(model.trees, counts)
        ]
        for batch in batches:
            inputs = model_inputs(batch, model)
            contribs = np.zeros((N_CLASSES, len(batch), len(names)))
            for tree, table in zip(model.trees, tables):
                contribs[tree.class_no] += table[predict_leaf_indices(tree, inputs)]
            input_values = np.column_stack([*inputs, np.full(len(batch), np.nan)])
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"].take(
                        np.arange(len(batch)).repeat(len(names))
                    ),
                    "feature": pa.array(names * len(batch), pa.string()),
                    "input_value": pa.array(input_values.ravel(), from_pandas=True),
                    **dict(zip(_CONTRIBUTION_COLUMNS, contribs.reshape(N_CLASSES, -1))),
                }
            )

    value_fields = ", ".join(
        f"{name} double" for name in ("input_value", *_CONTRIBUTION_COLUMNS)
    )
    input_df = df.select("ticker", *feature_columns(df, model))
    return input_df.mapInArrow(
        explain_partition, f"ticker string, feature string, {value_fields}"
    )


def _leaf_counts(baseline: DataFrame, model: TreeModel) -> list[np.ndarray]:
    """Count the rows in each leaf of each tree. The collected result is bounded by model size."""
    offsets = np.cumsum([0, *(len(tree.leaf_value) for tree in model.trees)])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(offsets[-1], np.int64)
        for batch in batches:
            inputs = model_inputs(batch, model)
            for tree, tree_counts in zip(model.trees, np.split(counts, offsets[1:])):
                tree_counts += np.bincount(
                    predict_leaf_indices(tree, inputs), minlength=len(tree_counts)
                )
        yield pa.record_batch({"leaf": np.flatnonzero(counts), "n": counts[counts > 0]})

    input_df = baseline.select(feature_columns(baseline, model))
    partial_counts = input_df.mapInArrow(count_partition, "leaf long, n long")
    totals = partial_counts.groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(offsets[-1], np.int64)
    counts[totals["leaf"].to_numpy()] = totals["n"].to_numpy()
    return np.split(counts, offsets[1:])[:-1]


def _contributions_by_leaf(
    tree: Tree, counts: np.ndarray, n_columns: int
) -> np.ndarray:
    """Return a leaf-by-feature contribution table, with the root value in the last column."""
    table = np.zeros((len(counts), n_columns))

    def get_subtree_leaves(node: int) -> list[int]:
        if node < 0:
            return [-node - 1]
        return get_subtree_leaves(tree.left_child[node]) + get_subtree_leaves(
            tree.right_child[node]
        )

    def get_node_value(node: int, default: float) -> float:
        if node < 0:
            return tree.leaf_value[-node - 1]
        leaves = get_subtree_leaves(node)
        if not counts[leaves].any():
            return default
        return np.average(np.take(tree.leaf_value, leaves), weights=counts[leaves])

    def traverse(
        node: int, feature: int, parent_value: float, parent_contribs: np.ndarray
    ) -> None:
        value = get_node_value(node, parent_value)
        contribs = parent_contribs.copy()
        contribs[feature] += value - parent_value
        if node < 0:
            table[-node - 1] = contribs
            return
        for child in (tree.left_child[node], tree.right_child[node]):
            traverse(child, tree.split_feature[node], value, contribs)

    traverse(tree.root, n_columns - 1, 0.0, np.zeros(n_columns))
    return table
