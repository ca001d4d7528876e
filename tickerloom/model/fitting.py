"""Train the quintile model in passes and evaluate it on a validation set."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from threading import Semaphore
from time import perf_counter

from pyspark.sql import DataFrame

from tickerloom.columns import N_CLASSES
from tickerloom.config import FitSettings
from tickerloom.errors import NoTrainingRowsError
from tickerloom.model.boosting import Bins, next_state, next_trees
from tickerloom.model.metrics import evaluate_model
from tickerloom.model.progress import FitProgress
from tickerloom.model.trees import TreeModel
from tickerloom.operators.split import Split
from tickerloom.storage.scratch import successive_stages

log = logging.getLogger(__name__)

REPORTED_FEATURES = 10

# Each task emits partial sums for every node in a forest, so it needs enough rows to amortise that.
_LEAST_TASK_ROWS = 100_000
_MAX_ROWS_PER_TASK = 1_500_000
# Small row groups let scores be read back in balanced partitions. Bundles never repeat, so
# dictionary encoding would not help.
_STATE_OPTIONS = {"parquet.block.size": 2 << 20, "parquet.enable.dictionary": False}
# A second large fit can use idle cores while the first selects splits or waits on a straggler.
# Higher concurrency would only add memory and disk contention.
_LARGE_FIT_SEMAPHORE = Semaphore(2)


@dataclass(frozen=True)
class ValidationMetrics:
    """Model performance on the held-out validation set."""

    n_train: int
    n_validation: int
    accuracy: float
    hit_rate: float


@dataclass(frozen=True)
class FittedModel:
    """A model with its training settings (None if imported) and validation metrics."""

    model: TreeModel
    settings: FitSettings | None
    validation: ValidationMetrics


def fit_and_validate(
    split: Split,
    settings: FitSettings = FitSettings(),
    progress: FitProgress | None = None,
) -> FittedModel:
    """Train on the earlier rows only, evaluate on the later rows and log the metrics."""
    model = fit_model(split.train, split.n_train, settings, progress)
    metrics = evaluate_model(split.validation, model).first()
    validation = ValidationMetrics(
        split.n_train, split.n_validation, metrics.accuracy, metrics.hit_rate
    )
    log.info("Fitted with %s: %s", settings, validation)
    log.info("Most used features: %s", model.importances()[:REPORTED_FEATURES])
    return FittedModel(model, settings, validation)


def fit_model(
    labelled: DataFrame,
    n_rows: int,
    settings: FitSettings = FitSettings(),
    progress: FitProgress | None = None,
    until_round: int | None = None,
    should_stop: Callable[[TreeModel], bool] | None = None,
) -> TreeModel:
    """Train on all `n_rows` rows, stopping early at `until_round` or when `should_stop` is true.

    `should_stop` is checked after each pass. With `progress`, training resumes from the saved trees
    and checkpoints new ones after each pass. Row scores are also written after every pass, so
    losing an executor costs at most part of one pass.
    """
    if not n_rows:
        raise NoTrainingRowsError("no complete, labelled row is left to train on")
    trees = progress.trees() if progress else []
    n_stored = len(trees) // N_CLASSES
    start_time = perf_counter()
    pending_rounds = range(1, settings.rounds + 1)[n_stored:until_round]
    n_cores = labelled.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK))
    n_tasks = min(math.ceil(n_rows / _LEAST_TASK_ROWS), n_waves * n_cores)
    stages = successive_stages("scores", _STATE_OPTIONS)

    with _LARGE_FIT_SEMAPHORE if n_tasks >= n_cores else nullcontext(), stages as stage:
        edges = progress.bin_edges() if n_stored else []
        bins = Bins(edges) if edges else Bins.of(labelled, n_rows)
        state = bins.first_state(labelled, tuple(trees)).repartition(n_tasks, "lot")
        state = next_state(state.sortWithinPartitions("lot"), trees=())
        for i in range(0, len(pending_rounds), settings.pass_length):
            state = stage(state).coalesce(n_tasks)
            new_trees = next_trees(
                state, pending_rounds[i : i + settings.pass_length], settings
            )
            state = next_state(state, new_trees)
            trees += map(bins.unbinned, new_trees)
            if progress:
                progress.store(trees, bins.edges)
            log.info(
                "%d of %d rounds are done", len(trees) // N_CLASSES, settings.rounds
            )
            if should_stop and should_stop(TreeModel(tuple(trees))):
                break
    n_fitted = len(trees) // N_CLASSES - n_stored
    elapsed = perf_counter() - start_time
    log.info(
        "Fitted %d rounds in %.1f s, on top of %d stored ones",
        n_fitted,
        elapsed,
        n_stored,
    )
    return TreeModel(trees)
