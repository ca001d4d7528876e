"""Registry of all jobs available from the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerloom.plans import (
    daily,
    features,
    guards,
    indicators,
    ingest,
    news,
    studies,
    training,
    tuning,
    validation,
)
from tickerloom.streaming import bars, downloads, reports
from tickerloom.streaming import news as news_streams

_BATCH_MODULES = (
    daily,
    ingest,
    indicators,
    features,
    guards,
    news,
    training,
    tuning,
    validation,
    studies,
)
_STREAMING_MODULES = (bars, downloads, news_streams, reports)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
    for job in module.JOBS
}
