"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import math
import re

from tests.support.compare import ExpectedResults
from tickerloom.config import Lexicon


def parse_headlines(page: dict) -> list[str]:
    """Extract lowercase headlines, assuming the fixed markup of `hostile_market` pages."""
    table_match = (
        re.search("<table.*</table>", page["html"] or "")
        if page["status"] == 200
        else None
    )
    return (
        [text.lower() for text in re.findall("<a>(.*?)</a>", table_match[0])]
        if table_match
        else []
    )


def page_sentiment_counts(
    expected: ExpectedResults, lexicon: Lexicon = Lexicon()
) -> dict[str, dict]:
    """Return the keyword counts and sentiment score of each ticker's latest page."""
    sentiment_by_ticker = {}
    for page in expected.query(
        "SELECT * FROM news_pages ORDER BY fetched_at, page_id"
    ).to_pylist():
        headlines = parse_headlines(page)
        positive, negative = (
            sum(text.count(word) for text in headlines for word in words)
            for words in (lexicon.positive, lexicon.negative)
        )
        sentiment_by_ticker[page["ticker"]] = {
            "ticker": page["ticker"],
            "page_id": page["page_id"],
            "n_headlines": len(headlines),
            "positive": positive,
            "negative": negative,
            "sentiment_score": (positive - negative) / (positive + negative + 1),
        }
    return sentiment_by_ticker


def informed_candidates(
    expected: ExpectedResults, side: str, shortlist_size: int = 20
) -> list[dict]:
    """Return one side's uncapped candidates in listing order, with rankings and page sentiment."""
    rows = expected.query(
        "SELECT s.*, side, confidence FROM score_with_saved_model s "
        "JOIN trade_candidates USING (ticker) JOIN universe_load USING (ticker) "
        f"WHERE side = '{side}' AND NOT capped ORDER BY ord",
        "trade_candidates",
    ).to_pylist()
    sentiment_by_ticker = page_sentiment_counts(expected)
    for index, row in enumerate(rows):
        row["shortlisted"] = index < shortlist_size
        if row["shortlisted"] and row["ticker"] in sentiment_by_ticker:
            row["sentiment_score"] = sentiment_by_ticker[row["ticker"]][
                "sentiment_score"
            ]
    return rows


def tree_path(tree: dict, features: list[float]) -> list[int]:
    """Return the decision path for one row: the split nodes followed by the leaf."""
    path = [0]
    while (node := path[-1]) >= 0:
        go_left = features[tree["split_feature"][node]] <= tree["threshold"][node]
        path.append(tree["left_child" if go_left else "right_child"][node])
    return path


def class_probabilities(trees: list[dict], features: list[float]) -> list[float]:
    """Evaluate every tree for one row and return the softmax class probabilities."""
    logits = [0.0] * 5
    for tree in trees:
        logits[tree["class_no"]] += tree["leaf_value"][
            -tree_path(tree, features)[-1] - 1
        ]
    return [math.exp(score) / sum(map(math.exp, logits)) for score in logits]
