"""Streaming ingestion of wide-format price downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import BAR_KEY, PRICE_FIELDS
from tickerloom.config import StreamSettings
from tickerloom.plans.ingest import parse_and_validate_downloads
from tickerloom.sources.panels import REQUEST_KEY
from tickerloom.sources.tables import stream_table
from tickerloom.storage.bar_store import open_bar_store, candidates_from_downloads
from tickerloom.storage.layered import LayeredTable
from tickerloom.streaming.runner import run_stream, stream_home

_QUARANTINE_SCHEMA = "file_id bigint, ticker string, reason string"


def stream_panel_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Validate price downloads as they arrive and merge the valid tickers into a bar table.

    Each rejected file and ticker is recorded once, with its reason, in a quarantine table. A batch
    with no accepted rows does not stop the stream.
    """
    home = stream_home(spark, output_dir, "panel_ingest")
    bar_store = open_bar_store(spark, home)
    quarantine_table = open_quarantine_table(spark, home)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validation_result = parse_and_validate_downloads(batch_df)
        quarantine_table.upsert(validation_result.quarantined)
        bar_store.append(candidates_from_downloads(validation_result.accepted))

    downloads_df = stream_table(spark, data_dir, "panel_files", pace.files_per_batch)
    run_stream(downloads_df, f"{home}/checkpoint", process_batch, pace)
    return bar_store.read().select(*BAR_KEY, *PRICE_FIELDS, "file_id")


def open_quarantine_table(spark: SparkSession, home: str) -> LayeredTable:
    """Open the table of rejected files and tickers under the stream directory `home`."""
    return LayeredTable(
        spark, f"{home}/quarantine", _QUARANTINE_SCHEMA, key=REQUEST_KEY
    )


JOBS = (stream_panel_ingest,)
