"""Tests for toxicity classification on held-out documents and toxic sentence detection."""

from __future__ import annotations

import re
import shutil
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import create_documents_df, random_text, read_rows
from tickerloom.frames import create_small_df
from tickerloom.llm import queries, toxicity
from tickerloom.llm.model_files import load_toxicity_model, save_toxicity_model
from tickerloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

# Synthetic insults used as test data.
_INSULTS = ["snarg", "grobnik", "Blörp"]


def _make_sentences(seed: int, count: int) -> list[str]:
    return [f"{random_text(seed * 10_000 + n, 8)}." for n in range(count)]


def _create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def _noisy_or(sentence_scores: list[float], leak: float) -> float:
    def sigmoid(logit):
        return 1 / (1 + np.exp(-logit))

    probabilities = [
        (sigmoid(score - 6) - sigmoid(-6)) / (1 - sigmoid(-6))
        for score in sentence_scores
    ]
    return 1 - (1 - sigmoid(leak)) * np.prod(
        [1 - probability for probability in probabilities]
    )


def _reference_score(text: str, model: ToxicityModel) -> float:
    weights = dict(zip(model.cues, model.weights))
    sentence_scores = []
    for sentence in re.split(r"\n|[.!?] ", text.lower()):
        words = re.findall(r"[^\W\d_]+", sentence)
        features = {*words, *(f"{word[:5]}-" for word in words if len(word) > 5)}
        sentence_scores.append(sum(weights.get(feature, 0) for feature in features))
    return _noisy_or(sentence_scores, model.leak)


def test_classifies_held_out_documents(spark, corpus_dir, corpus):
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    labels = dict(read_rows(corpus_dir, "labels", "doc_id", "toxic"))
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in corpus
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    labeled_rows = [row for row in rows if row.doc_id in labels]
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in labeled_rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in labeled_rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 1.5 * confusion[1, 0]
        and confusion[0, 1] < 0.02 * confusion[0, 0]
    )


def test_scores_match_reference_regardless_of_held_out_labels(
    spark, sample_dir, tmp_path
):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    labels = read_rows(sample_dir, "labels", "doc_id", "toxic")
    flipped = [
        (n, 1 - toxic if crc32(b"%d" % n) % 4 == 2 else toxic) for n, toxic in labels
    ]
    _create_labels_df(spark, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    scores = dict(
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )

    train_labels_df = _create_labels_df(
        spark, [row for row in labels if row in flipped]
    )
    model = train_toxicity_model(
        queries.read_corpus_table(spark, sample_dir, "documents"), train_labels_df
    )
    texts = read_rows(sample_dir, "documents", "doc_id", "text")
    assert scores == pytest.approx(
        {n: _reference_score(text, model) for n, text in texts}, abs=0.02
    )


def test_log_loss_gradient_matches_finite_differences():
    documents = [[[0, 1], [2]], [[1]], [], [[0], [0, 2], [1, 2]]]
    labels = np.array([True, False, True, False])
    sample_weights = np.array([1, 2, 0.5, 3])

    def loss(parameters):
        *weights, leak = parameters
        scores_by_doc = (
            [sum(weights[feature] for feature in features) for features in bag]
            for bag in documents
        )
        probabilities = np.array([_noisy_or(scores, leak) for scores in scores_by_doc])
        return -sample_weights @ np.log(
            np.where(labels, probabilities, 1 - probabilities)
        )

    sentences = [(n, features) for n, bag in enumerate(documents) for features in bag]
    occurrences = [
        (n, feature)
        for n, (_, features) in enumerate(sentences)
        for feature in features
    ]
    bags = toxicity._Bags(np.array([n for n, _ in sentences]), *np.array(occurrences).T)
    point = np.array([4.0, 2.5, 1.0, -2.0])
    expected = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    np.testing.assert_allclose(
        toxicity._loss_gradient(point, bags, labels, sample_weights), expected, 1e-5
    )


def test_model_trained_on_document_labels_locates_toxic_sentence(
    spark, as_at_scale, tmp_path
):
    texts = [_make_sentences(n, 3 + n % 9) for n in range(200)]
    for n in range(0, 200, 5):
        texts[n][n % 3] = f"{_INSULTS[n % 3]} {texts[n][n % 3]}"
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    documents_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    path = str(tmp_path / "model.json")
    save_toxicity_model(
        spark,
        train_toxicity_model(documents_df, _create_labels_df(spark, labels)),
        path,
    )
    model = load_toxicity_model(spark, path)

    toxic_sentence = "Koba 🙂 BLÖRP, timu!"
    long_clean_text = " ".join(_make_sentences(900, 3000))
    unseen_texts = [
        f"Éé. {long_clean_text}\n{toxic_sentence} Ba ko.",
        long_clean_text,
        "",
        None,
    ]
    toxic_row, *clean_rows = score_toxicity(
        create_documents_df(spark, enumerate(unseen_texts)), model
    ).collect()
    assert toxic_row.score > 0.8
    assert [unseen_texts[0][span.start : span.end] for span in toxic_row.offending] == [
        toxic_sentence
    ]
    assert all(row.score < 0.1 and not row.offending for row in clean_rows)


def test_combines_sentence_scores_with_noisy_or(spark):
    def probability_to_weight(probability):
        baseline = 1 / (1 + np.exp(6))
        return 6 - np.log(1 / (baseline + (1 - baseline) * probability) - 1)

    model = ToxicityModel(
        ["snarg", "grobn-"], probability_to_weight(np.array([0.5, 0.8])), np.log(1 / 4)
    )
    texts = ["", "Fine.", "Snarg snarg! Fine?\nGrobniks"]
    rows = score_toxicity(create_documents_df(spark, enumerate(texts)), model).collect()
    non_toxic_probabilities = [0.8, 0.8, 0.8 * 0.5 * 0.2]
    assert [1 - row.score for row in rows] == pytest.approx(non_toxic_probabilities)
    np.testing.assert_allclose(rows[2].offending, [(0, 12, 0.5), (19, 27, 0.8)])


def test_single_class_training_data_yields_low_scores(spark):
    documents_df = create_documents_df(spark, [(1, "Snarg."), (2, None)])
    model = train_toxicity_model(documents_df, _create_labels_df(spark, [(1, 1)]))
    assert all(row.score < 0.1 for row in score_toxicity(documents_df, model).collect())
