"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, octet_length, row_number

from tickerloom.frames import aggregate_by
from tickerloom.llm.joins import ROW_KEY, broadcast_if_small, select_keyed_texts
from tickerloom.storage.scratch import stage

_HASH_RANGES = 32


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on distinct texts and total bytes. Sampling stops once either is reached."""

    texts_per_label: int = 5_000
    bytes_per_label: int = 64 << 20


def labelled_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample each label's lowest-hash texts into a staged table of `label`, `text` and `weight`.

    `labels` has `doc_id` and `label`; rows with a null in either, and null texts, are dropped.
    Texts are deduplicated so that a heavily repeated text cannot dominate the sample. `weight` is
    the label's distinct text count divided by its sample size.
    """
    texts = select_keyed_texts(documents).filter(col("text").isNotNull())
    labelled = stage(
        texts.select(*ROW_KEY, octet_length("text").alias("n_bytes"))
        .join(labels.dropna().distinct(), "doc_id")
        .select("label", "text_hash", "n_bytes")
        .distinct(),
        "labelled-texts",
    )
    totals = stage(
        labelled.groupBy("label").agg(count("*").alias("n_texts")), "label-totals"
    )
    labelled = labelled.join(broadcast_if_small(totals), "label")
    hashes = stage(_sample_by_lowest_hash(labelled, limits), "sampled-hashes")
    weights = hashes.groupBy("label").agg(
        (F.max("n_texts") / count("*")).alias("weight")
    )
    sample = (
        texts.join(broadcast_if_small(hashes), "text_hash")
        .select("label", "text")
        .distinct()
    )
    return stage(
        sample.join(broadcast_if_small(stage(weights, "weights")), "label"), "sample"
    )


def _sample_by_lowest_hash(labelled: DataFrame, limits: SampleLimits) -> DataFrame:
    """Take each label's texts in hash order up to `limits`, without shuffling a label to one task.

    Hashes are uniformly distributed, so a hash approximates its text's rank and rows far past the
    limit can be pruned early. The rest are ranked within small hash ranges, then offset by the
    cumulative totals of the preceding ranges.
    """
    estimated_rank = (col("text_hash") / 2.0**64 + 0.5) * col("n_texts")
    texts_per_range = 2 * limits.texts_per_label / _HASH_RANGES + 4
    bucketed = labelled.withColumn("range", floor(estimated_rank / texts_per_range))
    bucketed = bucketed.filter(col("range") < _HASH_RANGES)
    sizes = aggregate_by(
        bucketed, ["label", "range"], {"n": "count(*)", "b": "sum(n_bytes)"}
    )
    offsets = sizes.selectExpr(
        "label",
        "range",
        "sum(n) OVER (PARTITION BY label ORDER BY range) - n AS earlier_texts",
        "sum(b) OVER (PARTITION BY label ORDER BY range) - b AS earlier_bytes",
    )
    window = Window.partitionBy("label", "range").orderBy("text_hash")
    rank = col("earlier_texts") + row_number().over(window)
    bytes_before = col("earlier_bytes") + F.sum("n_bytes").over(window) - col("n_bytes")
    within_limits = (rank <= limits.texts_per_label) & (
        bytes_before < limits.bytes_per_label
    )
    ranked = bucketed.join(offsets, ["label", "range"]).withColumn(
        "fits", within_limits
    )
    return ranked.filter("fits").select("label", "text_hash", "n_texts")
