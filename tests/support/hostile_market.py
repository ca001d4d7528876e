"""A small synthetic market dataset covering edge cases and data quality problems.

The index is declining and volatile, so the cap on shorts applies. The model uses the market regime.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path
from tickerloom.columns import PRICE_FIELDS

EDGE_CASE_TICKERS = ["AB-C", "ab-c", "T00 ", "Ünï", "Ａ", "\U0001f4c8", 'Q"1,2']
REGULAR_TICKERS = [f"T{number:02}" for number in range(70)]
SECTORS = ["Banks", "Banks", "Banks", "Shops, Travel", "Médias", "Unknown", None]

_INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.0]


def _generate_random_walk(
    rng: random.Random, days: list[date], volume: float | None = None
) -> list[dict]:
    close, bars = rng.uniform(20, 200), []
    for day in days:
        open_price, close = close * rng.gauss(1, 0.004), close * rng.gauss(1, 0.015)
        high, low = (
            max(open_price, close) + rng.random(),
            min(open_price, close) - rng.random(),
        )
        prices = [round(price, 2) for price in (open_price, high, low, close)]
        bar_volume = volume or float(rng.randrange(1_500_000, 3_000_000))
        bars.append({"date": day, **dict(zip(PRICE_FIELDS, [*prices, bar_volume]))})
    return bars


def _deliveries(histories: dict[str, list[dict]], rng: random.Random) -> list[dict]:
    """Return each bar's final version, mixed with superseded versions and exact duplicates in random order."""
    rows = []

    def append_delivery(ticker: str, bar: dict, fetched_at: datetime) -> None:
        rows.append(
            {**bar, "ticker": ticker, "fetched_at": fetched_at, "bar_id": len(rows)}
        )

    for ticker, bars in histories.items():
        for bar in bars:
            delay = rng.choice([0] * 30 + [30, 31, 3000])
            last_fetched_at = datetime.combine(bar["date"], time(21)) + timedelta(
                minutes=delay
            )
            if rng.random() < 0.03:
                append_delivery(ticker, {**bar, "close": 1.0}, last_fetched_at)
            append_delivery(ticker, bar, last_fetched_at)
            for hours in range(
                1, 45 if ticker == "HOT" else rng.choice([1] * 20 + [2])
            ):
                append_delivery(
                    ticker,
                    {**bar, "close": 50.0 + hours},
                    last_fetched_at - timedelta(hours=hours / 8),
                )
    rows += rng.sample(rows, len(rows) // 50)
    rng.shuffle(rows)
    return rows


def _generate_listing(tickers: list[str], rng: random.Random) -> list[tuple]:
    rows = [
        (ticker, rng.choice(SECTORS)) for ticker in rng.sample(tickers, len(tickers))
    ]
    rows += [("AB.C", "Alone"), ("T04", None), (None, "Banks"), ("NOBARS", "Banks")]
    rows += [("T01", "Banks"), ("TWIN", "Banks")]
    return [(3 * index, *row) for index, row in enumerate(rows)]


_CALENDAR = [
    ("T06", 2, "2024-06-14"),
    ("T06", 2, "2024-06-14"),
    ("T07", 0, "2024-06-21T21:29:59Z"),
    ("T08", 0, "2024-06-21 21:30:00-04:00"),
    ("T09", 0, "TBA"),
    ("T09", 1, "2024-06-15"),
    ("T10", 0, None),
    ("T11", 0, "2024-06-13"),
    ("T12", 0, "2024-06-31"),
    ("JUMP", 0, "2024-06-17"),
    ("NOOPEN", 0, "2024-06-17"),
    ("UNLISTED", 5, "2024-06-13 21:30:00"),
]


def _generate_downloads(histories: dict[str, list[dict]]) -> list[tuple]:
    restated_csv = "".join(
        f"{bar['date']},{bar['close'] / 2:.3f},{bar['high'] / 2:.3f},{bar['low'] / 2:.3f}\r\n"
        for bar in histories["T20"][:100]
    )
    header = "Date,T21_Close,T21_Open,T22_Close\n"
    late = datetime(2024, 6, 18, 20)
    early = datetime(2024, 6, 1)
    return [
        (1, late, ["T20"], "Date,Close,High,Low\r\n" + restated_csv),
        (2, late, ["T21", "T22"], header + "2024-06-12,,7,1.2M\n\n2024-06-17,8.5,8,9"),
        (
            3,
            late,
            ["T21", "T22", None, "T21"],
            header + "2024-06-17,8.6\n2024-06-18,-0.5,,3",
        ),
        (
            4,
            early,
            ["T21", "T22", "T23"],
            header + "2024-06-13,1,1,1\n2024-06-17,2,2,2",
        ),
        (
            5,
            late,
            ["T21", "T22"],
            header + "2024-06-11,5,5,\n2024-06-11,5,5,\n2024-02-30,,,4",
        ),
        (6, late, ["NEW"], "Close,Volume,NEW_Close,Close\n2024-06-17,100,3,4\n"),
        (7, late, ["T24"], None),
        (8, late, [], "Too many requests"),
    ]


def _generate_story(rng: random.Random) -> str:
    words = [
        "Strong",
        "GROWTH",
        "buyback",
        "executive",
        "misses",
        "weak",
        "plan",
        "İstanbul",
        "新",
    ]
    return " ".join(rng.choices(words, k=rng.randrange(5)))


def _generate_pages(rng: random.Random) -> list[tuple]:
    rows = []
    for page_id in range(600):
        links = "".join(
            f"<tr><td><a>{_generate_story(rng)}</a>" for _ in range(rng.randrange(12))
        )
        html = f"<a>sell</a><table id='news-table'>{links}</table><a>buy</a>"
        fetched_at = datetime(2024, 6, rng.choice([11, 12, 13]))
        status = rng.choice([200] * 8 + [403, None])
        ticker = rng.choice(
            ["HOT", *rng.sample(REGULAR_TICKERS + EDGE_CASE_TICKERS, 2)]
        )
        rows.append(
            (page_id, ticker, fetched_at, status, rng.choice([html] * 9 + [None]))
        )
    return rows


def _generate_headlines(rng: random.Random) -> list[tuple]:
    rows = []
    for headline_id in range(600):
        received_at = datetime(2024, 5, 10, 21, 30) + timedelta(
            days=rng.randrange(40), microseconds=rng.choice([0, 1, -1, 9_000_000_000])
        )
        published_at = rng.choice(
            [None, *(received_at - timedelta(days=d) for d in range(12))]
        )
        ticker = rng.choice(
            ["HOT", "HOT", "GAPPY", "STALE", "T00", "T00 ", "NOBARS", None]
        )
        text = rng.choice([_generate_story(rng)] * 9 + [None])
        rows.append((headline_id, ticker, published_at, received_at, text))
    return rows + rows[::7]
