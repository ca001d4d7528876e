"""Language identification using unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every subword piece. The likelihood of a text is the sum over
all its segmentations. Pieces never cross word boundaries, so it factorises over the words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    struct,
    try_element_at,
)
from sentencepiece import SentencePieceProcessor

from tickerloom.errors import JobError
from tickerloom.llm.batches import (
    WordCache,
    extract_words,
    map_texts,
    cache_per_worker,
    configure_arrow_batch_size,
    slice_text_batches,
)
from tickerloom.llm.lattice import PieceLattice
from tickerloom.llm.sampling import SampleLimits, labelled_sample
from tickerloom.storage.scratch import scratch_scope, stage

UNDETERMINED = "und"
_MAX_LANGUAGES = 500
_SMOOTHING = 0.1
# Roughly the negative log likelihood of one unseen piece, which a short text cannot average out.
_NLL_ALLOWANCE = 15.0


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model whose `probabilities` has one row per piece and one column per language.

    `limits` maps each language to the maximum mean negative log likelihood (NLL) per character
    at which a text is still accepted as that language.
    """

    languages: list[str]
    lattice: PieceLattice
    probabilities: np.ndarray
    limits: dict[str, float] = field(default_factory=dict)


def read_pieces(path: str) -> list[bytes]:
    """Read a SentencePiece vocabulary, lowercased and with a space as the word-start marker."""
    processor = SentencePieceProcessor(model_file=path)
    return [
        processor.id_to_piece(piece_id).replace("▁", " ").lower().encode()
        for piece_id in range(processor.get_piece_size())
        if not (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_byte(piece_id)
        )
    ]


@scratch_scope()
def train_language_model(
    labelled: DataFrame,
    pieces: Iterable[bytes],
    bound: SampleLimits = SampleLimits(),
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation on `doc_id`, `text` and `lang`.

    `bound` limits the sample size per language. Rows with a null in any of these columns are
    ignored, and duplicates count once. Without training data, the model has no languages.
    """
    labels = labelled.select("doc_id", col("lang").cast("string").alias("label"))
    word_counts = stage(
        _count_words(labelled_sample(labelled, labels, bound)), "language-words"
    )
    label_rows = (
        word_counts.select("label").distinct().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(label_rows) > _MAX_LANGUAGES:
        raise JobError(
            f"lang has over {_MAX_LANGUAGES} values, so it holds no language codes"
        )
    lattice = PieceLattice(pieces)
    uniform = np.full((len(lattice.pieces), len(label_rows)), 1 / len(lattice.pieces))
    model = LanguageModel(sorted(row.label for row in label_rows), lattice, uniform)
    for _ in range(iterations if label_rows else 0):
        counts = _expected_counts(word_counts, model) + _SMOOTHING
        model = LanguageModel(model.languages, lattice, counts / counts.sum(axis=0))
    return model


def calibrate_limits(
    model: LanguageModel, held_out: DataFrame, tolerance: float = 2.2
) -> LanguageModel:
    """Return the model with `limits` set to `tolerance` times the held-out NLL per character.

    Scores are relative to the model's languages, so text in an unsupported language often scores 1.
    The limits let `keep_languages` filter it out. Calibration uses all rows whose `lang` is
    predicted correctly; a language with no such rows falls back to the highest limit of the others.
    """
    prediction = _predict_language(held_out.sparkSession, model).alias("verdict")
    labelled = held_out.dropna(subset="lang").select(
        col("lang").cast("string"), prediction
    )
    correct_df = labelled.select("lang", "verdict.*").filter(
        "lang = lang_pred AND n_chars > 0"
    )
    mean_nll = dict(
        correct_df.groupBy("lang").agg(F.sum("surprise") / F.sum("n_chars")).collect()
    )
    if not mean_nll:
        return model
    limits = {
        lang: tolerance * mean_nll.get(lang, max(mean_nll.values()))
        for lang in model.languages
    }
    return replace(model, limits=limits)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (the posterior under uniform priors) for each row.

    Texts are never truncated. A text that is null or has no letters gets `und` and 0, as does
    every text if the model has no languages. Ties are broken by language name, ascending. Rows are
    scored independently, so null ids and duplicate rows pass through. Other columns are ignored,
    and empty input returns no rows.
    """
    prediction = _predict_language(documents.sparkSession, model).alias("verdict")
    scored_df = documents.select("doc_id", prediction)
    return scored_df.select("doc_id", "verdict.lang_pred", "verdict.score")


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted as one of `languages` with at least `min_score`, keeping all columns.

    `languages` defaults to all of the model's languages. Texts over their language's NLL limit are
    dropped. If the input has a `lang` column, its nulls are filled with the predicted language.
    """
    if unknown := set(languages or ()) - set(model.languages):
        raise JobError(f"the model knows {model.languages}, but not {sorted(unknown)}")
    limits = {
        lang: model.limits.get(lang, math.inf)
        for lang in languages or model.languages
        if lang != UNDETERMINED
    }
    prediction = col("verdict")
    prediction_expr = _predict_language(documents.sparkSession, model).alias("verdict")
    limit_map = create_map(*(lit(item) for pair in limits.items() for item in pair))
    limit = try_element_at(limit_map.cast("map<string, double>"), prediction.lang_pred)
    is_within_limit = prediction.surprise <= limit * prediction.n_chars + _NLL_ALLOWANCE
    row = col("row")
    if ("lang", "string") in documents.dtypes:
        row = row.withField("lang", coalesce(row.lang, prediction.lang_pred))
    scored_df = documents.select(struct("*").alias("row"), prediction_expr)
    filtered_df = scored_df.filter(is_within_limit & (prediction.score >= min_score))
    return filtered_df.select(row.alias("row")).select("row.*")


def _count_words(sample: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list:
        words, row_indices = extract_words(batch["text"])
        pairs = pa.table({"label": batch["label"].take(row_indices), "word": words})
        counts = pairs.group_by(["label", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        return [
            counts[name].combine_chunks() for name in ("label", "word", "count_all")
        ]

    partial_counts = map_texts(sample, count_batch, "label string, word string, n long")
    return partial_counts.groupBy("label", "word").agg(F.sum("n").alias("n"))


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run one E-step. The data collected to the driver is bounded by the model size."""

    def compute_partition_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(model.probabilities)
        for batch in batches:
            for language in batch["label"].unique().to_pylist():
                lang_index = model.languages.index(language)
                lang_batch = batch.filter(pc.equal(batch["label"], language))
                counts[:, lang_index] += model.lattice.expected_counts(
                    lang_batch["word"],
                    lang_batch["n"].to_numpy(),
                    model.probabilities[:, lang_index],
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": counts.ravel()[flat_indices]}
        )

    sorted_df = word_counts.sortWithinPartitions("label", octet_length("word"))
    partial_sums = sorted_df.mapInArrow(
        compute_partition_counts, "cell long, uses double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros_like(model.probabilities)
    counts.put(sums["cell"].to_numpy(), sums["uses"].to_numpy())
    return counts


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    configure_arrow_batch_size(spark)
    get_scorer = cache_per_worker(spark, partial(_TextScorer, model))

    @arrow_udf("lang_pred string, score double, surprise double, n_chars double")
    def identify(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [get_scorer().identify(batch["text"]) for batch in slices]
        )

    # Spark inlines a deterministic UDF into each filter on its result, which would evaluate it twice.
    return identify.asNondeterministic()(col("text").cast("string"))


class _TextScorer:
    """Scores texts, caching word scores so the forward algorithm runs once per distinct word."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._memo = WordCache(self._score_words) if model.languages else None

    def identify(self, texts: pa.Array) -> pa.StructArray:
        labels = [*self._model.languages, UNDETERMINED]
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        nll, (words, row_indices) = np.zeros(len(texts)), extract_words(texts)
        # Add 1 per word because its leading space is scored too.
        n_chars = np.bincount(
            row_indices, pc.utf8_length(words).to_numpy() + 1.0, len(texts)
        )
        scorable_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if self._memo is not None:
            log_probs = self._log_likelihoods(words, row_indices, len(texts))[
                scorable_rows
            ]
            label_ids[scorable_rows], nll[scorable_rows] = log_probs.argmax(
                axis=1
            ), -log_probs.max(axis=1)
            scores[scorable_rows] = 1 / np.exp(
                log_probs + nll[scorable_rows, None]
            ).sum(axis=1)
        fields = [pa.array(labels).take(label_ids), scores, nll, n_chars.astype(float)]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "surprise", "n_chars"]
        )

    def _log_likelihoods(
        self, words: pa.Array, row_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        cached_scores, cache_indices = self._memo.look_up(words)
        scores = (
            cached_scores.flatten().to_numpy().reshape(-1, len(self._model.languages))
        )
        return np.column_stack(
            [
                np.bincount(row_indices, column[cache_indices], n_texts)
                for column in scores.T
            ]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = self._model.lattice.log_likelihoods(words, self._model.probabilities)
        return pa.FixedSizeListArray.from_arrays(
            scores.astype("f4").ravel(), scores.shape[1]
        )
