"""Tests for the size of the Arrow batches that pass text to Python workers."""

from __future__ import annotations

import pyarrow as pa

from tests.support.sessions import session_settings
from tickerloom.llm.batches import BATCH_BYTES_SETTING, configure_arrow_batch_size


def test_limits_batch_bytes_for_long_texts(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    configure_arrow_batch_size(spark)
    texts_df = spark.range(40, numPartitions=1).selectExpr(
        "repeat('x', 500000 + int(id)) AS text"
    )
    batches = texts_df.mapInArrow(get_batch_sizes, "rows long, bytes long").collect()
    assert sum(batch.rows for batch in batches) == 40
    assert max(batch.bytes for batch in batches) < 6_000_000


def test_preserves_explicitly_configured_batch_size(spark):
    with session_settings(spark, {BATCH_BYTES_SETTING: "32m"}):
        configure_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
