"""Test covering LSH masks, connected components and near-duplicate groups against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    random_text,
    collect_row_counts,
)
from tickerloom.frames import create_small_df
from tickerloom.llm import queries
from tickerloom.llm.components import connected_components
from tickerloom.llm.covering_lsh import covering_masks, find_hamming_edges
from tickerloom.llm.simhash import drop_near_duplicates, fingerprint


def _covers_all_bit_combinations(
    masks: list[int], bits: list[int], radius: int
) -> bool:
    differences = np.array(
        [*map(sum, combinations([1 << bit for bit in bits], radius))], np.uint64
    )
    return np.any(
        [differences & np.uint64(mask % 2**64) == 0 for mask in masks], axis=0
    ).all()


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_radius(radius):
    assert _covers_all_bit_combinations(covering_masks(radius), list(range(64)), radius)


def test_refined_masks_cover_bucket_and_bound_sub_bucket_size():
    for mask in covering_masks(4):
        refined_masks = covering_masks(4, mask)
        assert _covers_all_bit_combinations(
            refined_masks, [bit for bit in range(64) if not mask >> bit & 1], 4
        )
        assert all(
            refined & mask == mask and (refined % 2**64).bit_count() >= 48
            for refined in refined_masks
        )


def test_fingerprint_uses_all_shingles_of_long_text():
    text = "a b c d e " * 30_000
    assert fingerprint(text.encode(), 4, 42) % 2**64 == brute_force.simhash(text)


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = brute_force.near_duplicates(corpus)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert collect_row_counts(
        queries.near_duplicate_components(spark, corpus_dir)
    ) == Counter(expected)


def test_oversized_buckets_preserve_connectivity(spark, as_at_scale):
    rng = Random(0)
    fingerprints = {
        (center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6))))
        - 2**63
        for center in (rng.getrandbits(64), rng.getrandbits(64))
        for _ in range(150)
    }
    nodes_df = create_small_df(spark, zip(fingerprints), "fingerprint long")
    result_df = connected_components(
        find_hamming_edges(nodes_df, radius=4, crowded_above=12)
    )
    components = [
        members
        for members in brute_force.hamming_components(fingerprints, 4)
        if len(members) > 1
    ]
    assert 100 < sum(map(len, components)) < len(fingerprints)
    assert collect_row_counts(result_df) == Counter(
        (node, min(members)) for members in components for node in members
    )


def test_long_chain_and_star_graph_form_two_components(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((999, n) for n in range(100, 200)),
        (7, 7),
        (100, 999),
        (500, 500),
    ]
    result_df = connected_components(create_small_df(spark, edges, "a long, b long"))
    expected = [*((n, 0) for n in chain), *((n, 100) for n in [*range(100, 200), 999])]
    assert collect_row_counts(result_df) == Counter(expected)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = random_text(9, 3000)
    duplicates = [
        (5, text),
        (3, f"{text} end"),
        (None, text.upper()),
        *[(None, random_text(8, 50))] * 2,
    ]
    docs_df = create_documents_df(spark, [*duplicates, *EDGE_CASE_DOCUMENTS])
    docs_df = docs_df.withColumn("tags", create_map(lit("k"), "doc_id"))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_ids = [3, None, 9001, 9004, 9005, 9006, 9007, 9008, 9008, None, -5]
    assert collect_row_counts(deduped_df, "doc_id") == Counter(zip(expected_ids))
