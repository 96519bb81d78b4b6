"""Test hypervectors against reference bipolar arithmetic and predictions against held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenlake.llm import language
from listenlake.llm.language import (
    HypervectorEncoder,
    identify_languages,
    learn_profiles,
)
from tests.llm.corpora import documents, edge_case_rows, make_document_rows, sample_rows


def collect_predictions(spark, profiles, texts) -> list[tuple]:
    predictions = identify_languages(
        documents(spark, make_document_rows(texts)), profiles
    ).collect()
    return [(row.lang_pred, row.score) for row in sorted(predictions)]


def test_repeated_trigrams_do_not_overflow_counters():
    encoder = HypervectorEncoder(64, seed=0)
    trigram = np.array([97])
    repeated_bundle = encoder.bundle(trigram.repeat(1000), np.ones(1000))
    assert (
        repeated_bundle.tolist() == encoder.bundle(trigram, np.array([1000.0])).tolist()
    )


@pytest.mark.parametrize("different_weights", [1, 7, 100_000])
def test_bundle_is_weighted_sum_of_bound_letter_vectors(different_weights):
    encoder = HypervectorEncoder(250, seed=3)
    rng = np.random.default_rng(0)
    trigrams = rng.choice([32, 97, 98, 233, 0x20000], (700, 3))
    weights = rng.choice(rng.random(different_weights), 700)
    signs = {
        code_point: 1 - 2 * encoder.letter(code_point)
        for code_point in set(trigrams.flat)
    }
    bound_vectors = [
        np.roll(signs[a], 2) * np.roll(signs[b], 1) * signs[c] for a, b, c in trigrams
    ]
    packed = trigrams @ [2**42, 2**21, 1]
    assert encoder.bundle(packed, weights) == pytest.approx(weights @ bound_vectors)


def test_held_out_accuracy_is_robust_to_duplicate_training_rows(spark, sample_dir):
    rows = sample_rows(sample_dir)
    profiles = learn_profiles(documents(spark, rows[:500] + [rows[2]] * 250))
    predictions = collect_predictions(
        spark, profiles, [text for _, text, *_ in rows[500:]]
    )
    assert (
        np.mean([lang == row[2] for (lang, _), row in zip(predictions, rows[500:])])
        >= 0.97
    )
    assert all(0 <= score <= 1 for _, score in predictions)


def test_identifies_non_latin_scripts_and_does_not_truncate_long_text(spark):
    examples = {
        "el": "καλημέρα σας",
        "hi": "नमस्ते दुनिया",
        "ja": "こんにちは世界",
        "ru": "добрый день",
    }
    rows = [(1, text, lang, None) for lang, text in examples.items()]
    texts = ["ΚΑΛΗΜΈΡΑ", "नमस्ते", "こんにちは", "1 " * 200_000 + "день"]
    predictions = collect_predictions(
        spark, learn_profiles(documents(spark, rows)), texts
    )
    assert [lang for lang, _ in predictions] == list(examples)


def test_edge_case_rows_get_a_learned_language_or_undetermined(spark):
    docs = documents(
        spark, [*edge_case_rows(), (1, "12 ½ _ ́ \U0001f600", "letterless", "web")]
    )
    profiles = learn_profiles(docs)
    assert profiles.languages == ["de", "en", "fr"]
    has_letter = F.col("text").rlike(r"\p{L}").alias("has_letter")
    predictions = identify_languages(docs, profiles, has_letter).collect()
    assert len(predictions) == docs.count()
    for row in predictions:
        assert row.lang_pred in (profiles.languages if row.has_letter else ["und"])
        assert row.has_letter or row.score == 0


def test_ties_are_broken_alphabetically(spark):
    rows = [(1, "same words", "b", "web"), (2, "same words", "a", "web")]
    predictions = collect_predictions(
        spark, learn_profiles(documents(spark, rows)), ["Same... WORDS!"]
    )
    assert predictions == [("a", pytest.approx(1))]


def test_empty_training_and_prediction_inputs(spark):
    profiles = learn_profiles(documents(spark, []))
    assert collect_predictions(spark, profiles, ["words"]) == [("und", 0)]
    assert collect_predictions(spark, profiles, []) == []


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="distinct values"):
        learn_profiles(documents(spark, [(1, "text", lang, "web") for lang in "abc"]))
