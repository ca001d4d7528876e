"""Test headline extraction, page sentiment and approximate news coverage."""

from __future__ import annotations

import pytest
from tickerloom.plans.news import approx_news_coverage, page_headlines, page_sentiment


def test_approximate_coverage_is_within_tolerance(spark, sample_dir, sample):
    exact_counts = sample.query(
        """
        SELECT coalesce(sector, 'Unknown'), date_trunc('week', published_at)::DATE,
               count(DISTINCT headline_id), count(DISTINCT ticker), count(DISTINCT headline)
        FROM headlines LEFT JOIN universe_load USING (ticker)
        WHERE ticker IS NOT NULL AND published_at IS NOT NULL
        GROUP BY ALL ORDER BY ALL
        """,
        "universe_load",
    )
    expected = [
        (*other_values, pytest.approx(story_count, rel=0.05, abs=3))
        for *other_values, story_count in (
            row.values() for row in exact_counts.to_pylist()
        )
    ]
    assert sorted(approx_news_coverage(spark, sample_dir).collect()) == expected
