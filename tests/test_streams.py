"""Test that streaming output matches batch output despite reordering, restarts and replays."""

from __future__ import annotations

import json
from datetime import date, datetime
from itertools import count

import numpy as np
import pyarrow.compute as pc
import pytest
from tests.support.tables import copy_inputs, read_input, write_input
from tickerloom.config import StreamSettings
from tickerloom.operators.sentiment import with_page_tone
from tickerloom.streaming import downloads, news

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = output_dir.glob("streams/*/checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def stream_out_of_order(spark, job, table, source_dir, work_dir):
    """Stream rows in random order, restarting with a batch replay after the first third."""
    data_dir = copy_inputs(source_dir, work_dir, without=[table])
    rows = read_input(source_dir, table)
    rows = rows.take(np.random.default_rng(4).permutation(len(rows)))
    write_input(work_dir, table, rows[: len(rows) // 3])
    job(spark, data_dir, str(work_dir / "out"), pace=ONE_FILE_PER_BATCH)
    delete_last_commit(work_dir / "out")
    write_input(work_dir, table, rows[len(rows) // 3 :])
    return job(spark, data_dir, str(work_dir / "out"), pace=ONE_FILE_PER_BATCH)


def test_invalid_downloads_are_quarantined_once_despite_replay(spark, tmp_path):
    write_input(
        tmp_path, "panel_files", [(1, datetime(2024, 6, 1), ["A"], "Too many requests")]
    )
    for _ in range(2):
        assert (
            downloads.stream_panel_ingest(spark, str(tmp_path), str(tmp_path)).collect()
            == []
        )
        delete_last_commit(tmp_path)
    quarantine = downloads.open_quarantine_table(
        spark, str(tmp_path / "streams/panel_ingest")
    )
    assert quarantine.read().collect() == [(1, "A", "absent")]


def test_parses_only_pages_that_supersede_stored_page(spark, tmp_path, monkeypatch):
    def page_tone_spy(pages, lexicon):
        parsed_page_ids.extend(page.page_id for page in pages.collect())
        return with_page_tone(pages, lexicon)

    def ingest_pages(*fetches):
        render_page = "<p id=news-table><a>{}</a>".format
        rows = [
            (n, t, datetime(2024, 6, day), 200, render_page(text))
            for n, t, day, text in fetches
        ]
        write_input(tmp_path, "news_pages", rows)
        return sorted(
            news.stream_page_sentiment(spark, str(tmp_path), str(tmp_path)).collect()
        )

    parsed_page_ids = []
    monkeypatch.setattr(news, "with_page_tone", page_tone_spy)
    ingest_pages((1, "A", 2, "beat"), (2, "A", 1, "miss"), (3, "B", 1, "miss"))
    sentiment_rows = ingest_pages((4, "A", 1, "weak"), (5, "B", 1, "plan"))
    assert sentiment_rows == [("A", 1, 1, 0.5, 3, 0), ("B", 5, 1, 0.0, 2, 0)]
    assert sorted(parsed_page_ids) == [1, 3, 5]
