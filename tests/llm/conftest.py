"""Shared fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    Document,
    read_rows,
)
from tests.support.sessions import session_settings
from tickerloom.llm.joins import BROADCAST_ROWS_SETTING


@pytest.fixture(scope="session")
def corpus_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the sample corpus, adding edge-case documents and columns with conflicting names."""
    output_dir = tmp_path_factory.mktemp("odd corpus")
    edge_cases = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_DOCUMENTS]
    )
    for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if name == "documents":
            table = pa.concat_tables([table, edge_cases], promote_options="permissive")
        for column in [
            col for col in CONFLICTING_COLUMNS if col not in table.column_names
        ]:
            table = table.append_column(column, pa.repeat(column, len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[Document]:
    return read_rows(corpus_dir, "documents", "doc_id", "text")


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    """Simulate scale: no broadcasts, no partition coalescing, and small, odd-sized Arrow batches."""
    settings = {
        BROADCAST_ROWS_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with session_settings(spark, settings):
        yield
