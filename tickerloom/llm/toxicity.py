"""Toxicity scoring with multiple-instance learning: document labels train a sentence-level model.

A sentence's toxicity probability is a logistic function of the summed weights of its cues, where a
cue is a word or word-stem feature. The curve is rescaled to start at zero, so length alone never
makes a text toxic. Sentence probabilities are combined with a noisy-OR, whose small leak term
accounts for toxicity that the cues miss:

    P(document) = 1 - (1 - leak) * product of (1 - P(sentence))
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from tickerloom.llm.batches import (
    split_texts,
    extract_words,
    map_texts,
    lengths_to_offsets,
)
from tickerloom.llm.joins import select_keyed_texts
from tickerloom.llm.sampling import SampleLimits, labelled_sample
from tickerloom.storage.scratch import scratch_scope, stage

_STEM_CHARS = 5
_BAGS_SCHEMA = "label int, weight double, sentence array<int>, cue array<int>"
_SCORES_SCHEMA = "doc_id long, score double, offending array<struct<start long, end long, score double>>"
_INTERCEPT = -6.0
_INITIAL_LEAK = -4.0


@dataclass(frozen=True)
class ToxicityFitSettings:
    """Training settings. `sample` limits the labelled texts used per class.

    A cue is a candidate if it is associated with the toxic class with a G-test statistic of at
    least `min_evidence`, so the sample size also limits the number of cues. `l2` regularisation
    spreads the weight across co-occurring cues.
    """

    sample: SampleLimits = SampleLimits(texts_per_label=10_000)
    min_evidence: float = 10.83
    l2: float = 0.02
    steps: int = 300
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted cue weights. Stem cues end in a hyphen, and `leak` is a logit."""

    cues: list[str]
    weights: np.ndarray
    leak: float


class _Bags(NamedTuple):
    """Index arrays mapping cue matches to sentences, and matched sentences to documents."""

    document_of_sentence: np.ndarray
    sentence_of_hit: np.ndarray
    cue_of_hit: np.ndarray


@scratch_scope()
def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    fit: ToxicityFitSettings = ToxicityFitSettings(),
) -> ToxicityModel:
    """Train a model on the documents that appear in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null ids, labels and texts are ignored, duplicates count once, and a text with both labels
    counts for both classes. If either class has no examples, the model has no cues and gives every
    text a low score.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    sample = labelled_sample(documents, labels, fit.sample)
    cues = _select_candidate_cues(sample, fit)
    if not len(cues):
        return ToxicityModel([], np.zeros(0), _INITIAL_LEAK)

    def build_bags(batch: pa.RecordBatch) -> list:
        sentences, offsets = split_texts(batch["text"], _sentence_start_mask)
        sentence_idx, cue_idx = _match_cues(sentences, cues)
        hit_offsets = np.searchsorted(sentence_idx, offsets)
        idx_in_doc = sentence_idx - np.repeat(offsets[:-1], np.diff(hit_offsets))
        lists = [
            pa.LargeListArray.from_arrays(hit_offsets, idx)
            for idx in (idx_in_doc, cue_idx)
        ]
        return [batch["label"], batch["weight"], *lists]

    *weights, leak = _fit_noisy_or(
        map_texts(sample, build_bags, _BAGS_SCHEMA).toArrow(), len(cues), fit
    )
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(
        cues.take(nonzero_idx).to_pylist(), np.take(weights, nonzero_idx), leak
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.3
) -> DataFrame:
    """Return `doc_id`, the toxicity `score` and the `offending` sentences for each row.

    Offending sentences score at least `min_sentence_score` and have `start` and `end` offsets in
    code points. Texts are never truncated, and a null or empty text gets only the leak probability.
    Rows are scored independently, so null ids and duplicates are preserved. Other columns are
    ignored, and empty input returns no rows.
    """
    cues = pa.array(model.cues, pa.large_string())

    def score_batch(batch: pa.RecordBatch) -> list:
        sentences, offsets = split_texts(batch["text"], _sentence_start_mask)
        sentence_idx, cue_idx = _match_cues(sentences, cues)
        hazards = _hazard(
            np.bincount(sentence_idx, model.weights[cue_idx], len(sentences))
        )
        doc_idx = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        doc_hazards = _softplus(model.leak) + np.bincount(
            doc_idx, hazards, batch.num_rows
        )

        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(scores >= min_sentence_score)
        char_offsets = lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        start = char_offsets[flagged] - char_offsets[offsets[doc_idx[flagged]]]
        end = (
            start
            + pc.utf8_length(
                pc.utf8_rtrim_whitespace(sentences.take(flagged))
            ).to_numpy()
        )
        spans = pa.StructArray.from_arrays(
            [start, end, scores[flagged]], ["start", "end", "score"]
        )
        offending = pa.LargeListArray.from_arrays(
            np.searchsorted(flagged, offsets), spans
        )
        return [batch["doc_id"], -np.expm1(-doc_hazards), offending]

    return map_texts(
        select_keyed_texts(documents).drop("text_hash"), score_batch, _SCORES_SCHEMA
    )


def _sentence_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark bytes that follow a newline, or sentence-ending punctuation and a space."""
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    starts = np.zeros(len(data), bool)
    starts[1:] = data[:-1] == ord("\n")
    starts[2:] |= is_terminator[:-2] & (data[1:-1] == ord(" "))
    return starts


def _extract_cues(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the word and stem vocabulary, plus each occurrence's text and vocabulary indices."""
    words, text_idx = extract_words(texts.cast(pa.large_string()))
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary
    word_idx = encoded.indices.to_numpy()
    stems = pc.utf8_replace_slice(
        unique_words, _STEM_CHARS, 1 << 31, "-"
    ).dictionary_encode()
    has_stem = (pc.utf8_length(unique_words).to_numpy() > _STEM_CHARS)[word_idx]
    stem_idx = len(unique_words) + stems.indices.to_numpy()[word_idx[has_stem]]
    vocab = pa.concat_arrays([unique_words, stems.dictionary])
    return (
        vocab,
        np.concatenate([text_idx, text_idx[has_stem]]),
        np.concatenate([word_idx, stem_idx]),
    )


def _match_cues(sentences: pa.Array, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, cue index) matches, sorted by sentence."""
    vocab, sentence_idx, vocab_idx = _extract_cues(sentences)
    cue_idx = pc.index_in(vocab, cues).fill_null(-1).to_numpy()[vocab_idx]
    return _distinct_pairs(sentence_idx[cue_idx >= 0], cue_idx[cue_idx >= 0])


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)


def _select_candidate_cues(sample: DataFrame, fit: ToxicityFitSettings) -> pa.Array:
    def count_cues(batch: pa.RecordBatch) -> list:
        vocab, text_idx, vocab_idx = _extract_cues(batch["text"])
        text_idx, vocab_idx = _distinct_pairs(text_idx, vocab_idx)
        is_toxic = batch["label"].to_numpy()[text_idx] == 1
        return [
            vocab,
            *(
                np.bincount(vocab_idx[mask], minlength=len(vocab))
                for mask in (is_toxic, ~is_toxic)
            ),
        ]

    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    counts = map_texts(sample, count_cues, "cue string, toxic long, clean long")
    counts = stage(counts.groupBy("cue").agg(*sums), "cue-counts")
    total = counts.agg(*sums).first()
    if not (total.toxic and total.clean):
        return pa.array([], pa.large_string())
    toxic_rate = total.toxic / (total.toxic + total.clean)
    n_texts = col("toxic") + col("clean")

    def g_test_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, 2 * count * log(count / (n_texts * expected_rate))
        ).otherwise(0)

    g_stat = g_test_term(col("toxic"), toxic_rate) + g_test_term(
        col("clean"), 1 - toxic_rate
    )
    selected = counts.filter(
        (col("toxic") > n_texts * toxic_rate) & (g_stat >= fit.min_evidence)
    )
    return pa.array(sorted(row.cue for row in selected.collect()), pa.large_string())


def _fit_noisy_or(
    sample: pa.Table, n_cues: int, fit: ToxicityFitSettings
) -> np.ndarray:
    """Minimise document log loss with Adam. Returns the non-negative weights, then the leak."""
    doc_idx = pc.list_parent_indices(sample["sentence"].combine_chunks()).to_numpy()
    idx_in_doc, cue_idx = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("sentence", "cue")
    )
    keys, sentence_idx = np.unique(
        doc_idx.astype(np.int64) << 32 | idx_in_doc, return_inverse=True
    )
    bags = _Bags(keys >> 32, sentence_idx, cue_idx)
    is_toxic = sample["label"].to_numpy() == 1
    sample_weight = sample["weight"].to_numpy()

    params = np.append(np.zeros(n_cues), _INITIAL_LEAK)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, fit.steps + 1):
        gradient = _loss_gradient(
            params, bags, is_toxic, sample_weight / sample_weight.mean()
        )
        gradient[:n_cues] += fit.l2 * params[:n_cues]
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        bias_corr = 1 - 0.9**step
        params -= (
            fit.learning_rate
            * (moment1 / bias_corr)
            / (np.sqrt(moment2 / bias_corr) + 1e-8)
        )
        params[:n_cues] = params[:n_cues].clip(min=0)
    return params


def _loss_gradient(
    params: np.ndarray, bags: _Bags, is_toxic: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    weights, leak = params[:-1], params[-1]
    weight_sums = np.bincount(bags.sentence_of_hit, weights[bags.cue_of_hit])
    hazard = _softplus(leak) + np.bincount(
        bags.document_of_sentence, _hazard(weight_sums), len(is_toxic)
    )
    grad_hazard = sample_weight * np.where(
        is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1
    )
    grad_sums = grad_hazard[bags.document_of_sentence] * _sigmoid(
        _INTERCEPT + weight_sums
    )
    grad_weights = np.bincount(
        bags.cue_of_hit, grad_sums[bags.sentence_of_hit], len(weights)
    )
    return np.append(grad_weights, grad_hazard.sum() * _sigmoid(leak))


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return each sentence's -log(1 - P) from its summed weights. Hazards add under a noisy-OR."""
    return _softplus(_INTERCEPT + weight_sums) - _softplus(_INTERCEPT)


def _softplus(logit: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, logit)


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return -np.expm1(-_softplus(logit))
