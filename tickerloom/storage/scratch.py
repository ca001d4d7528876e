"""Intermediate tables in the cluster's shared checkpoint folder.

A frame that several steps read is written once as Parquet. That cuts its lineage, survives the
loss of any executor, lets each later step read only the columns it needs, and tells Spark the
frame's true size, so that it is broadcast in a join exactly when it is small enough.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickerloom.errors import JobError
from tickerloom.storage import files

Arguments = ParamSpec("Arguments")
WriterOptions = Mapping[str, object] | None

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which a cluster must set.

    A local session without it uses a folder of its own, which goes when the application ends,
    under the one that `TICKERLOOM_SCRATCH_DIR` names or else under its SQL warehouse.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise JobError("set spark.checkpoint.dir to a folder that all executors share")
    parent = os.environ.get("TICKERLOOM_SCRATCH_DIR") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    system, location = files.resolve_path(spark, f"{parent}/tickerloom-{uuid4().hex}")
    system.mkdirs(location)
    system.deleteOnExit(location)
    context.setCheckpointDir(location.toString())
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a folder that lasts until the enclosing `scratch_scope`, or the application, ends."""
    path = f"{get_checkpoint_root(spark).rstrip('/')}/tickerloom-{label}-{uuid4().hex}"
    system, location = files.resolve_path(spark, path)
    system.mkdirs(location)
    scope = _scope.get()
    if scope is None:
        system.deleteOnExit(location)
    else:
        scope.callback(system.delete, location, True)
    return path


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """The caller's output folder or, without one, a new one that lasts as long as the session."""
    if output_dir:
        return output_dir.rstrip("/")
    with _using_scope(None):
        return create_scratch_dir(spark, "output")


def stage(rows: DataFrame, label: str, options: WriterOptions = None) -> DataFrame:
    """Compute `rows` once and return them as read from a table in the checkpoint folder."""
    return write_parquet(
        rows, create_scratch_dir(rows.sparkSession, label), "append", options
    )


@contextmanager
def successive_stages(
    label: str, options: WriterOptions = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A `stage` for the steps of a loop, which removes each table once the next is written."""

    def stage_next(rows: DataFrame) -> DataFrame:
        with ExitStack() as fresh, _using_scope(fresh):
            staged = stage(rows, label, options)
            latest.close()
            latest.push(fresh.pop_all())
        return staged

    with ExitStack() as latest:
        yield stage_next


def write_parquet(
    rows: DataFrame, path: str, mode: str, options: WriterOptions = None
) -> DataFrame:
    """Write a table and return it as read back.

    Computed doubles hardly ever repeat, so no time is spent on dictionaries for them.
    """
    doubles = [name for name, kind in rows.dtypes if kind == "double"]
    plain = {f"parquet.enable.dictionary#{name}": False for name in doubles}
    rows.write.options(**plain, **(options or {})).parquet(path, mode=mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the tables staged inside a block, or a decorated job, when it ends."""
    with ExitStack() as scope, _using_scope(scope):
        yield


def keeping_result_only(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job with a small result, so that its large staged tables go when it returns."""

    @wraps(job)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with ExitStack() as scope:
            with _using_scope(scope):
                result = job(*args, **kwargs)
            return stage(result, job.__name__)

    return run


@contextmanager
def _using_scope(scope: ExitStack | None) -> Iterator[None]:
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
