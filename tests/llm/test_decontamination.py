"""Test the phrase index and benchmark decontamination against brute-force results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    random_text,
    read_rows,
    collect_row_counts,
)
from tests.support.sessions import measured
from tickerloom.frames import create_small_df
from tickerloom.llm import phrase_index, queries
from tickerloom.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    measure_contamination,
)
from tickerloom.llm.phrase_index import build_dictionary, build_index, find_phrases

_ITEM = random_text(50, 30)
_ITEMS = [
    (2, _ITEM),
    (2, _ITEM),
    (10, _ITEM.upper()),
    (3, "Short, Élan item!"),
    (4, "echo " * 14),
    (5, None),
    (6, "?! ..."),
    (None, "nameless item"),
]


def _create_benchmark_df(spark, items=_ITEMS):
    return create_small_df(spark, items, "item_id long, text string")


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = brute_force.contamination(corpus, items)
    assert any(contaminated for *_, contaminated in expected)
    assert collect_row_counts(
        queries.benchmark_contamination(spark, corpus_dir)
    ) == Counter(
        (
            *counts,
            len(item_ids),
            brute_force.sha256_hex(",".join(item_ids)),
            contaminated,
        )
        for *counts, item_ids, contaminated in expected
    )


def test_handles_edge_cases_and_thresholds_without_broadcast(spark, as_at_scale):
    words = _ITEM.split()
    documents = [
        (1, " ".join(words[:13]) + " " + random_text(60, 247)),
        (2, " ".join(words[:13]) + " " + random_text(61, 248)),
        (3, " ".join(words[:12])),
        (4, "_-".join(words[5:25]).title() + "\n" + _ITEM),
        (5, "a SHORT Élan... ITEM, but no short élan item"),
        (6, "echo " * 40),
        (6, "echo " * 12),
        (None, "a nameless item"),
        (7, " ".join(words[:7]) + " x" * 6),
        (7, "x " * 7 + " ".join(words[7:13])),
        *[(8, _ITEM)] * 2,
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = measure_contamination(
        create_documents_df(spark, documents), _create_benchmark_df(spark)
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in rows
    ]
    assert Counter(actual) == Counter(brute_force.contamination(documents, _ITEMS))
    assert {(1, 260, 13, ("10", "2"), True), (2, 261, 13, ("10", "2"), False)} <= set(
        actual
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_brute_force(spark, tmp_path, slop):
    rng = Random(slop)
    texts = [rng.choices("abcde", [9, 5, 3, 2, 1], k=30) for _ in range(20)]
    phrases = [rng.choices("abcde", k=n % 5) for n in range(30)] + [["a", "absent"]]
    documents = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    build_index(create_documents_df(spark, documents[:12]), str(tmp_path))
    index_df = build_index(create_documents_df(spark, documents[10:]), str(tmp_path))

    def find_match_ends(text: list[str], phrase: list[str], start: int) -> list[int]:
        window = range(start, min(start + len(phrase) + slop, len(text)))
        candidates = (
            positions
            for positions in combinations(window, len(phrase))
            if positions[:1] == (start,)
        )
        return [
            positions[-1] + 1
            for positions in candidates
            if [text[p] for p in positions] == phrase
        ]

    phrases_df = create_small_df(
        spark, enumerate(phrases), "phrase_id long, terms array<string>"
    )
    actual = collect_row_counts(
        find_phrases(index_df, phrases_df, slop), "phrase_id", "doc_id", "start", "end"
    )
    assert actual == Counter(
        (phrase_id, doc_id, start, min(match_ends))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if (match_ends := find_match_ends(text, phrase, start))
    )


def test_selective_search_scans_small_fraction_of_persisted_index(spark, tmp_path):
    words_expr = "transform(sequence(id * 50, id * 50 + 99), n -> concat('w', n))"
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    index_df = build_index(docs_df, str(tmp_path))
    phrases_df = create_small_df(
        spark, [(0, ["w760", "w761"])], "phrase_id long, terms array<string>"
    )
    with measured(spark) as metrics:
        actual = collect_row_counts(
            find_phrases(index_df, phrases_df), "doc_id", "start"
        )
    assert (
        actual == {(14, 60): 1, (15, 10): 1}
        and metrics.rows_read < index_df.count() / 10
    )


def test_prunes_persisted_index_by_rare_terms_then_by_segment(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(phrase_index, "_SEGMENT_BYTES", 150_000)
    monkeypatch.setattr(phrase_index, "_PAGE_ROWS", 200)
    words_expr = "transform(sequence(id * 50, id * 50 + 49), n -> concat('the w', n % 100000, ' of'))"
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    index_df = build_index(docs_df, str(tmp_path / "index"))
    dictionary_df = build_dictionary(index_df, str(tmp_path / "dictionary"))
    # The terms in these phrases account for two thirds of all postings.
    phrases = [
        (n, ["the", f"w{50 * n}", "of", "the", f"w{50 * n + 1}"]) for n in range(4)
    ]
    phrases_df = create_small_df(spark, phrases, "phrase_id long, terms array<string>")
    with measured(spark) as metrics:
        actual = collect_row_counts(
            find_phrases(index_df, phrases_df, 0, dictionary_df),
            "phrase_id",
            "doc_id",
            "end",
        )
    assert actual == Counter(
        (n, doc_id, 5) for n in range(4) for doc_id in range(n, 8000, 2000)
    )
    assert metrics.rows_read < index_df.count() / 2


def test_stale_dictionary_does_not_affect_results(spark, tmp_path):
    documents = [
        (1, random_text(1, 40)),
        (2, "echo " * 20),
        (3, _ITEM),
        (4, "short Élan item"),
    ]
    initial_index_df = build_index(
        create_documents_df(spark, documents[:2]), str(tmp_path / "index")
    )
    dictionary_df = build_dictionary(initial_index_df, str(tmp_path / "dictionary"))
    assert collect_row_counts(dictionary_df.filter("term = 'echo'"), "count") == {
        (20,): 1
    }
    index_df = build_index(
        create_documents_df(spark, documents[1:]), str(tmp_path / "index")
    )
    index_kwargs = {"index": index_df, "dictionary": dictionary_df}
    rows = measure_contamination(
        create_documents_df(spark, documents),
        _create_benchmark_df(spark),
        **index_kwargs,
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in rows
    ]
    assert sorted(actual) == brute_force.contamination(documents, _ITEMS)


def test_slop_detects_padded_passage_and_preserves_clean_rows(spark):
    padded = " ".join(
        f"{word} um" if n % 8 == 7 else word for n, word in enumerate(_ITEM.split())
    )
    docs_df = create_documents_df(
        spark, [(1, padded), (2, random_text(70, 40)), (None, None)]
    )
    clean_df = drop_contaminated(
        docs_df, _create_benchmark_df(spark), ContaminationRule(slop=2)
    )
    assert collect_row_counts(clean_df) == collect_row_counts(
        docs_df.filter("NOT doc_id <=> 1")
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = measure_contamination(
        create_documents_df(spark, [(1, _ITEM)]), _create_benchmark_df(spark, [])
    )
    assert collect_row_counts(result_df, "n_words", "n_hit", "contaminated") == {
        (30, 0, False): 1
    }


def test_handles_prompt_shared_by_all_benchmark_items(spark):
    items = [(n, f"{_ITEM} {random_text(200 + n, 5)}") for n in range(300)]
    documents = [
        (1, items[7][1]),
        (2, " ".join(items[8][1].split()[-13:])),
        (3, random_text(9, 50)),
    ]
    rows = measure_contamination(
        create_documents_df(spark, documents), _create_benchmark_df(spark, items)
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in rows
    ]
    assert sorted(actual) == brute_force.contamination(documents, items)
    assert [len(row[3]) for row in sorted(actual)] == [300, 1, 0]
