"""Test the output and idempotency of the ingestion jobs."""

from __future__ import annotations

import math
from datetime import datetime, time, timedelta
from itertools import count

import pytest
from tests.support.tables import (
    FIRST_DAY,
    make_bars,
    write_input,
)
from tickerloom.config import RunSettings
from tickerloom.errors import NoValidDownloadsError
from tickerloom.plans.ingest import (
    bars_upsert,
    current_bars,
    panel_quarantine,
    refetch_plan,
    restated_histories,
)

TAIL_BARS = 30


def test_raises_when_downloads_have_no_valid_ticker(spark, tmp_path):
    write_input(tmp_path, "panel_files", [(1, datetime(2024, 6, 1), ["A"], None)])
    with pytest.raises(NoValidDownloadsError):
        panel_quarantine(spark, str(tmp_path), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).collect() == [
        (1, "A", "absent")
    ]


def test_refetch_plan_groups_consecutive_missing_or_invalid_sessions(spark, tmp_path):
    def make_bar(ticker, day, hour=21, volume=0.0):
        fetched_at = datetime(2024, 6, day, hour)
        return (
            next(ids),
            ticker,
            fetched_at.date(),
            1.0,
            1.0,
            1.0,
            1.0,
            volume,
            fetched_at,
        )

    def collect_plan(**options):
        rows = refetch_plan(spark, str(tmp_path), str(tmp_path), **options).collect()
        return sorted(
            (ticker, first.day, last.day, *rest) for ticker, first, last, *rest in rows
        )

    ids = count()
    tickers = ["GAPS", "NONE", "LATE", "AHEAD", "SOUND", "OLD"]
    write_input(
        tmp_path,
        "constituents",
        [(n, ticker, None) for n, ticker in enumerate(tickers)],
    )
    write_input(
        tmp_path,
        "index_bars",
        [make_bar("SPY", day) for day in (5, 6, 7, 7, 10, 11, 13, 14)],
    )
    gap_bars = [
        make_bar("GAPS", 5),
        make_bar("GAPS", 7, 19, None),
        make_bar("GAPS", 8),
        make_bar("GAPS", 10, 20, math.nan),
    ]
    valid_bars = [
        make_bar("GAPS", 11, 20),
        make_bar("SOUND", 13, 15),
        make_bar("SOUND", 13),
    ]
    other_bars = [
        make_bar("LATE", 9),
        make_bar("AHEAD", 14),
        make_bar("OLD", 1),
        make_bar("UNLISTED", 5),
    ]
    write_input(tmp_path, "daily_bars", gap_bars + valid_bars + other_bars)
    assert collect_plan() == [
        ("GAPS", 6, 10, 1, 1, 1),
        ("GAPS", 13, 13, 1, 0, 0),
        ("LATE", 10, 13, 3, 0, 0),
        ("NONE", 5, 13, 6, 0, 0),
        ("OLD", 5, 13, 6, 0, 0),
    ]
    current_bars(spark, str(tmp_path), str(tmp_path))
    assert collect_plan(closing_time=time(20, 30), bars_dir=str(tmp_path))[0] == (
        "GAPS",
        6,
        13,
        2,
        3,
        0,
    )
    assert collect_plan(settings=RunSettings(datetime(2024, 6, 4))) == []


def test_distinguishes_stock_splits_from_corrections_in_latest_downloads(
    spark, tmp_path
):
    def make_download(file_id, ticker, month, closes):
        lines = (
            f"{FIRST_DAY + timedelta(days=n)},{close}\n"
            for n, close in enumerate(closes)
        )
        return (
            file_id,
            datetime(2024, month, 1),
            [ticker],
            "Date,Close\n" + "".join(lines),
        )

    downloads = [
        make_download(1, "OLDER", 5, [50] * 100),
        make_download(2, "RIVALS", 8, [25] * 100),
        make_download(3, "RIVALS", 7, [50] * 100),
        make_download(4, "CORRECTED", 7, [100] * 40 + [101.5, 102] + [100] * 58),
        make_download(5, "SPLIT", 7, [50] * 100),
        make_download(6, "MIDWAY", 7, [50] * 60 + [100] * 40),
    ]
    tickers = {ticker for _, _, (ticker,), _ in downloads}
    bars = [
        bar for ticker in tickers for bar in make_bars([100.0] * 100, ticker=ticker)
    ]
    write_input(
        tmp_path,
        "daily_bars",
        [(n, *b, datetime(2024, 6, 1)) for n, b in enumerate(bars)],
    )
    write_input(tmp_path, "panel_files", downloads)
    rows = restated_histories(spark, str(tmp_path)).collect()
    assert {
        row.file_id: (row.n_changed, round(row.factor, 4), row.rescaled) for row in rows
    } == {
        2: (100, 0.25, True),
        4: (2, 1.0175, False),
        5: (100, 0.5, True),
        6: (60, 0.5, True),
    }
