"""Checkpoint the stages of a long-running job so that an interrupted run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickerloom.errors import JobError
from tickerloom.storage import files
from tickerloom.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_finished.json"


def load_or_compute_stage(
    spark: SparkSession,
    folder: str,
    config: Mapping[str, object],
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Load the checkpoint in `folder`, computing it first if it does not exist.

    Output goes to a temporary directory that is renamed only after the success marker is written,
    so an interrupted run never blocks a retry. If `folder` exists without a marker matching
    `config`, this raises `JobError` rather than overwriting it.
    """
    config_json = json.dumps(config, sort_keys=True)
    if not files.exists(spark, folder):
        temp_dir = f"{folder}-draft-{uuid4().hex}"
        with scratch_scope():
            compute().write.parquet(temp_dir)
        files.write_text(spark, f"{temp_dir}/{_SUCCESS_MARKER}", config_json)
        filesystem, hadoop_path = files.resolve_path(spark, temp_dir)
        if not filesystem.rename(hadoop_path, files.resolve_path(spark, folder)[1]):
            raise JobError(
                f"{temp_dir} is finished, but could not be renamed to {folder}"
            )
    elif _read_marker(spark, folder) == config_json:
        log.info("Keeping the finished stage %s", folder)
    else:
        raise JobError(
            f"{folder} was made from other inputs or options; choose another folder"
        )
    return spark.read.parquet(folder)


def get_path_version(spark: SparkSession, path: str) -> list | None:
    """Return a file or table's path, size and mtime for a stage config, or None if missing."""
    filesystem, hadoop_path = files.resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    modified_at = filesystem.getFileStatus(hadoop_path).getModificationTime()
    return [hadoop_path.toString(), files.size(spark, path), modified_at]


def _read_marker(spark: SparkSession, folder: str) -> str | None:
    path = f"{folder}/{_SUCCESS_MARKER}"
    return files.read_text(spark, path) if files.exists(spark, path) else None
