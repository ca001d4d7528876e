"""Persist a fitted model as one JSON file with its trees, feature order, settings and metrics.

A single file can be replaced atomically, so a run never loads a partial model, and the file exists
only once training has finished. Until then, progress is checkpointed to a sibling file.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import SparkSession

from tickerloom.config import FitSettings
from tickerloom.errors import InvalidModelError
from tickerloom.model.fitting import FittedModel, ValidationMetrics, fit_and_validate
from tickerloom.model.progress import FitProgress, clear_progress, progress_path
from tickerloom.model.trees import Tree, TreeModel
from tickerloom.operators.split import Split
from tickerloom.storage import files

log = logging.getLogger(__name__)

MODEL_FILE = "model.json"
TRAINED = "trained"
LOADED = "loaded"


def save_model(spark: SparkSession, fitted: FittedModel, path: str) -> None:
    """Save the model to `path`, overwriting any existing model."""
    files.write_text(spark, path, json.dumps(asdict(fitted)))
    log.info("Saved the model to %s", path)


def load_model(spark: SparkSession, path: str) -> FittedModel:
    """Load a saved model. Its predictions are identical to the original model's."""
    if not files.exists(spark, path):
        raise InvalidModelError(f"there is no saved model at {path}")
    try:
        payload = json.loads(files.read_text(spark, path))
        trees = [Tree(**tree) for tree in payload["model"]["trees"]]
        model = TreeModel(trees, tuple(payload["model"]["features"]))
        settings = payload["settings"] and FitSettings(**payload["settings"])
        return FittedModel(model, settings, ValidationMetrics(**payload["validation"]))
    except (KeyError, TypeError, ValueError) as error:
        raise InvalidModelError(f"{path} is not a saved model") from error


def fit_and_save(split: Split, settings: FitSettings, path: str) -> FittedModel:
    """Fit, validate and save a model. Resumes an interrupted fit if the data and settings match."""
    spark = split.train.sparkSession
    checkpoint_path = progress_path(path)
    fitted = fit_and_validate(
        split, settings, FitProgress(checkpoint_path, split.train, settings)
    )
    save_model(spark, fitted, path)
    clear_progress(spark, checkpoint_path)
    return fitted


def train_or_load(
    spark: SparkSession,
    path: str,
    get_split: Callable[[], Split],
    settings: FitSettings = FitSettings(),
    force: bool = False,
) -> tuple[FittedModel, str]:
    """Load or train the model at `path`, and return it with `LOADED` or `TRAINED`.

    `get_split` is only called if `force` is set or no saved model exists.
    """
    if not force and files.exists(spark, path):
        log.info("Loading the model from %s", path)
        return load_model(spark, path), LOADED
    return fit_and_save(get_split(), settings, path), TRAINED
