"""Link all 64-bit fingerprints within a Hamming radius, with no false negatives.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit
position gets a non-zero label of radius + 1 bits. For each non-zero vector v of that size, one
mask selects the positions whose label has an odd dot product with v. The labels of at most
`radius` differing positions cannot span the whole space, so some v has an even dot product with
all of them, and the two fingerprints are equal under its mask.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, explode, lit

from tickerloom.frames import create_small_df
from tickerloom.llm.batches import run_bounds
from tickerloom.llm.joins import look_up
from tickerloom.storage.scratch import stage

MAX_RADIUS = 7
_BUCKET_KEY = ["mask", "key"]


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks that select the bits of `base_mask` and about half of the rest.

    For any `radius` of the remaining bits, at least one mask clears them all.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = (
        sum((labels[bit] & v).bit_count() % 2 << bit for bit in free_bits)
        for v in vectors
    )
    return [base_mask | (mask - (mask >> 63 << 64)) for mask in masks]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, crowded_above: int = 2048
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `radius`.

    `fingerprints` must be a materialized table of distinct `fingerprint` values. Buckets larger
    than `crowded_above` are split with covering masks over their masked-out bits, which loses no
    pairs. At radius 4 this leaves at most 16 free bits, capping buckets at 65,536 members
    regardless of the number of near-duplicates. Buckets emit a spanning forest, not all pairs.
    """
    masks = covering_masks(radius)
    key = col("fingerprint").bitwiseAND(col("mask"))
    entries = fingerprints.select(
        "fingerprint", explode(lit(np.array(masks))).alias("mask")
    )
    entries = entries.withColumn("key", key)

    sizes = entries.groupBy(*_BUCKET_KEY).agg(F.count("*").alias("load"))
    hot_buckets = sizes.filter(col("load") > crowded_above).withColumn(
        "split", col("mask")
    )
    refined_masks = create_small_df(
        fingerprints.sparkSession,
        [(mask, covering_masks(radius, mask)) for mask in set(masks)],
        "split long, finer array<long>",
    )

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, bounds in _iter_complete_buckets(batches):
            yield pa.record_batch(
                _spanning_forest(members, bounds, radius), names=["a", "b"]
            )

    return (
        look_up(
            entries, stage(hot_buckets, "crowded-buckets"), _BUCKET_KEY, ["fingerprint"]
        )
        .join(broadcast(refined_masks), "split", "left")
        .select("fingerprint", explode(coalesce("finer", array("mask"))).alias("mask"))
        .repartition(key, "mask")
        .sortWithinPartitions(key, "mask")
        .mapInArrow(emit_edges, "a long, b long")
    )


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket members and bounds from sorted batches, buffering each batch's last bucket."""
    members = masks = np.empty(0, np.int64)
    for batch in batches:
        members = np.concatenate([members, batch["fingerprint"].to_numpy()])
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        bounds = run_bounds(masks, members & masks)[:-1]
        if len(bounds) > 1:
            yield members[: bounds[-1]], bounds
            members = members[bounds[-1] :]
            masks = masks[bounds[-1] :]
    if len(members):
        yield members, np.array([0, len(members)])


def _spanning_forest(
    members: np.ndarray, bounds: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Compare each bucket's members at increasing offsets and union those within `radius`."""
    nodes, node_idx = np.unique(members, return_inverse=True)
    root, bits, sizes = np.arange(len(nodes)), members.view(np.uint64), np.diff(bounds)
    bucket_idx = np.repeat(np.arange(len(sizes)), sizes)
    active = np.arange(len(members))
    for offset in count(1):
        active = active[active + offset < bounds[bucket_idx[active] + 1]]
        if not len(active):
            break
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= radius
        ]
        root = _union_sets(root, node_idx[matches], node_idx[matches + offset])
        if offset.bit_count() == 1:
            # Prune buckets that already form one component, since they cannot add edges.
            low, high = (
                f.reduceat(root[node_idx], bounds[:-1])
                for f in (np.minimum, np.maximum)
            )
            active = active[(low != high)[bucket_idx[active]]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return [nodes[non_roots], nodes[root[non_roots]]]


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find. `root` maps each node to its set's minimum, on entry and exit."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root
