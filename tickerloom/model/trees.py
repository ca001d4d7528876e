"""Tree model data structures. Trained and imported models share this format and one scorer."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickerloom.columns import MODEL_FEATURES, N_CLASSES
from tickerloom.errors import InvalidModelError

# The model is sent to every executor. Its size depends only on its hyperparameters, not on data
# volume, and this limit is 50x the tree count of a full training run.
MAX_TREES = 100_000


@dataclass(frozen=True)
class Tree:
    """A decision tree whose leaf values contribute to the raw score of one class.

    Split 0 is the root. A row goes left if its feature value is at most the threshold. A child
    `c >= 0` is split `c`, and a child `c < 0` is leaf `-c - 1`. A tree without splits is one leaf.
    """

    round_no: int
    class_no: int
    split_feature: Sequence[int]
    threshold: Sequence[float]
    left_child: Sequence[int]
    right_child: Sequence[int]
    leaf_value: Sequence[float]

    @property
    def root(self) -> int:
        return 0 if self.split_feature else -1


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees over `features`. Class probabilities are the softmax of the raw scores."""

    trees: Sequence[Tree]
    features: Sequence[str] = MODEL_FEATURES

    def __post_init__(self) -> None:
        if len(self.trees) > MAX_TREES:
            raise InvalidModelError(f"a model may have at most {MAX_TREES} trees")
        for tree in self.trees:
            has_valid_features = all(
                0 <= index < len(self.features) for index in tree.split_feature
            )
            if not (has_valid_features and 0 <= tree.class_no < N_CLASSES):
                raise InvalidModelError(
                    f"a tree names an unknown input or class: {tree}"
                )

    @classmethod
    def from_table(cls, trees: DataFrame) -> TreeModel:
        """Load a model from a DataFrame with one row per tree."""
        rows = (
            trees.orderBy("round_no", "tree_id")
            .limit(MAX_TREES + 1)
            .drop("tree_id")
            .collect()
        )
        return cls([Tree(**row.asDict()) for row in rows])

    def importances(self) -> list[tuple[str, int]]:
        """Return each feature's split count, sorted by count descending and then by name."""
        split_counts = Counter(
            index for tree in self.trees for index in tree.split_feature
        )
        feature_counts = [
            (name, split_counts[index]) for index, name in enumerate(self.features)
        ]
        return sorted(feature_counts, key=lambda entry: (-entry[1], entry[0]))
