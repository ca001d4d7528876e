"""Test the quality rules against brute-force results, handcrafted texts and the sample labels."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.llm.brute_force import quality_counts
from tests.llm.support import (
    create_documents_df,
    random_text,
    read_rows,
    collect_row_counts,
)
from tests.support.sessions import physical_plan
from tickerloom.llm import queries
from tickerloom.llm.quality import Threshold, apply_quality_rules

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_query_matches_brute_force_and_labels(spark, corpus_dir, corpus):
    rows = queries.quality_results(spark, corpus_dir).collect()
    counts = [(doc_id, *quality_counts(text)) for doc_id, text in corpus]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts]
    assert Counter(row[:7] for row in rows) == Counter(expected)
    assert not any(row.kept and row.base_failed for row in rows)
    passed_by_doc_id = {row.doc_id: row.kept for row in rows}
    labels = read_rows(corpus_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, passed_by_doc_id[doc_id]) for doc_id, quality in labels
    )
    assert confusion_matrix[1, False] < 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_counts_overlapping_repeats_and_edge_case_lines_exactly(spark):
    rng = Random(0)
    parts, weights = ["a ", "b ", "\n", " \n", "\r\n", "#é\t"], [12, 6, 2, 1, 1, 1]
    documents = [(n, "".join(rng.choices(parts, weights, k=n))) for n in range(150)]
    actual = collect_row_counts(
        apply_quality_rules(create_documents_df(spark, documents)),
        "doc_id",
        *_COUNT_COLUMNS,
    )
    assert actual == Counter(
        (doc_id, *quality_counts(text)) for doc_id, text in documents
    )


def test_each_rule_rejects_only_text_that_violates_it(spark):
    lines = [f"the {random_text(n, 5)}" for n in range(12)]
    valid_text = "\n".join(lines)
    # Synthetic texts, keyed by the rule that each one deliberately violates.
    texts_by_rule = {
        "": valid_text,
        "too_short": lines[0],
        "repeated_passages": " ".join(lines * 2),
        "word_length": f"{valid_text} {'x' * 900}",
        "symbols": f"{valid_text} ########",
        "shouting": valid_text.upper(),
        "no_stop_words": valid_text.replace("the ", ""),
        "repeated_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    rows = apply_quality_rules(
        create_documents_df(spark, enumerate(texts_by_rule.values()))
    ).collect()
    assert [",".join(row.failed_rules) for row in rows] == list(texts_by_rule)
    assert [row.doc_id for row in rows if row.kept] == [0]


def test_custom_thresholds_are_inclusive_and_validated(spark):
    docs_df = create_documents_df(
        spark, [(n, "och " * n + "ord " * (100 - n)) for n in (6, 7, 29, 30)]
    )
    thresholds = [
        Threshold("swedish", "n_stop_words", "n_words", at_least=0.07, at_most=0.29)
    ]
    passed_df = apply_quality_rules(docs_df, thresholds, ["och"]).filter("kept")
    assert collect_row_counts(passed_df, "doc_id") == {(7,): 1, (29,): 1}
    with pytest.raises(ValueError, match="n_vowels"):
        apply_quality_rules(docs_df, [Threshold("typo", "n_vowels", at_least=1)])


def test_plan_has_only_scan_and_projections_and_tokenizes_once(spark, corpus_dir):
    plan = physical_plan(queries.quality_results(spark, corpus_dir))
    assert not any(
        operator in plan for operator in ("Exchange", "Generate", "Python", "Arrow")
    )
    assert plan.count("regexp_extract_all(coalesce(text") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
