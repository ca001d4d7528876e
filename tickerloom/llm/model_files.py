"""Save and load the language and toxicity models as JSON for reuse across corpora."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from tickerloom.llm.language_id import LanguageModel
from tickerloom.llm.lattice import PieceLattice
from tickerloom.llm.toxicity import ToxicityModel
from tickerloom.storage import files


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model as JSON. Pieces are hex-encoded because a single byte may be invalid UTF-8."""
    pieces = dict(
        zip(map(bytes.hex, model.lattice.pieces), model.probabilities.tolist())
    )
    payload = {"languages": model.languages, "limits": model.limits, "pieces": pieces}
    files.write_text(spark, path, json.dumps(payload))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    payload = json.loads(files.read_text(spark, path))
    lattice = PieceLattice(map(bytes.fromhex, payload["pieces"]))
    probabilities = np.array(
        [payload["pieces"][piece.hex()] for piece in lattice.pieces]
    )
    return LanguageModel(
        payload["languages"], lattice, probabilities, payload.get("limits", {})
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save the model as JSON with one cue per line, so it can be reviewed and edited manually."""
    payload = {
        "leak": model.leak,
        "cues": dict(zip(model.cues, model.weights.tolist())),
    }
    files.write_text(spark, path, json.dumps(payload, ensure_ascii=False, indent=1))


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    payload = json.loads(files.read_text(spark, path))
    return ToxicityModel(
        list(payload["cues"]), np.array([*payload["cues"].values()]), payload["leak"]
    )
