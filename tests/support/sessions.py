"""Configure and inspect the shared Spark session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from io import StringIO
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@dataclass
class StageMetrics:
    """Row counts summed over the Spark stages run inside a `measured` block."""

    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Count the input and shuffle write records of tasks run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = StageMetrics()

    def iter_stages() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_desc = jvm_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return (stages_desc.apply(n) for n in range(stages_desc.size()))

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages()
    ):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
