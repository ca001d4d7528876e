"""Near-duplicate detection using SimHash, Hamming distance and connected components."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from tickerloom.frames import top_n_per_group
from tickerloom.llm.batches import map_texts
from tickerloom.llm.components import connected_components
from tickerloom.llm.covering_lsh import find_hamming_edges
from tickerloom.llm.joins import (
    ROW_KEY,
    broadcast_if_small,
    join_null_safe,
    select_keyed_rows,
    select_keyed_texts,
    look_up,
)
from tickerloom.storage.scratch import keeping_result_only, stage

_HASHES_PER_SUM = 0xFFFF


@dataclass(frozen=True)
class SimHashSettings:
    """`radius` is the maximum Hamming distance of a match. `crowded_above` only balances load."""

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    crowded_above: int = 2048


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute the SimHash as a signed long: the bitwise strict majority of XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    `shingle_words` words forms a single shingle, and one with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [xxh64_intdigest(ngram, seed) for ngram in map(b" ".join, shingles)], "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_SUM):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_SUM].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


@keeping_result_only
def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `fingerprint` and near-duplicate group.

    `component_id` is the minimum `doc_id` in the connected component and `group_size` is its row
    count. `is_first` flags the row with that ID, with ties broken by text hash. Texts are never
    truncated, and null or empty texts share fingerprint zero. Each row is grouped by its own text,
    even if its ID is duplicated or null. A group with only null IDs has a null `component_id`.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = stage(_compute_fingerprints(documents, settings), "fingerprints")
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *ROW_KEY)
    # Collapse identical fingerprints into one node before the similarity search.
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("load")
    )
    nodes = stage(nodes, "distinct-fingerprints")
    roots = connected_components(
        find_hamming_edges(nodes, settings.radius, settings.crowded_above)
    )

    members = stage(
        nodes.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("root IS NOT NULL OR load > 1")
        .withColumn("root", coalesce("root", "fingerprint")),
        "grouped-fingerprints",
    )
    groups = members.groupBy("root").agg(
        F.min("first").alias("first"),
        F.sum("load").alias("group_size"),
        count("*").alias("load"),
    )
    members = look_up(
        members.drop("first"), stage(groups, "groups"), ["root"], ["fingerprint"]
    )
    canonical_key = coalesce("first", sort_key)
    return look_up(
        fingerprints, stage(members, "group-members"), ["fingerprint"], ROW_KEY
    ).select(
        *ROW_KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the minimum `doc_id` is retained. If that row is duplicated, only one copy is kept.
    """
    groups = near_duplicate_groups(documents, settings)
    counts = groups.filter("group_size > 1").groupBy(*ROW_KEY, "is_first").count()
    dup_keys = broadcast_if_small(
        stage(counts.filter("NOT is_first OR count > 1"), "surplus-rows")
    )
    keyed_df = select_keyed_rows(documents)
    result_df = join_null_safe(keyed_df, dup_keys, ROW_KEY, "left_anti")
    if not dup_keys.filter("is_first").isEmpty():
        tied_df = join_null_safe(
            keyed_df, dup_keys.filter("is_first"), ROW_KEY, "left_semi"
        )
        unique_df = top_n_per_group(
            tied_df, ROW_KEY, [xxhash64(col("row").cast("string"))], 1
        )
        result_df = result_df.unionByName(unique_df.drop("rank"))
    return result_df.select("row.*")


def _compute_fingerprints(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        fingerprints = [
            fingerprint(text, settings.shingle_words, settings.seed) for text in texts
        ]
        return [batch["doc_id"], batch["text_hash"], fingerprints]

    schema = "doc_id long, text_hash long, fingerprint long"
    return map_texts(select_keyed_texts(documents), fingerprint_batch, schema)
