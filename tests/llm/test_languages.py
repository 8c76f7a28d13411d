import random

import numpy as np
import pytest

from shelfcast.errors import InvalidParameterError
from shelfcast.llm.languages import train_language_model
from shelfcast.llm.queries import language_predictions, read_documents
from tests.llm import corpora

# Three synthetic languages, two of which share most of their alphabet.
ALPHABETS = {"aa": "aeikmnpt", "bb": "aeikmnrs", "cc": "öüßzwchg"}


def make_random_text(rng, **word_counts):
    word_lists = (
        corpora.make_random_words(rng, n, ALPHABETS[lang])
        for lang, n in word_counts.items()
    )
    return " ".join(word for words in word_lists for word in words)


@pytest.fixture(scope="module")
def training_docs(spark):
    rng = random.Random(0)
    rows = [
        (None, make_random_text(rng, **{lang: 800}), lang)
        for lang in ALPHABETS
        for _ in range(5)
    ]
    return corpora.documents(spark, [*rows, rows[0], (1, "xyz", None), (2, None, "dd")])


@pytest.fixture(scope="module")
def identify(spark, training_docs):
    prediction_col = train_language_model(training_docs).identify("text")
    return lambda texts: [
        row[0]
        for row in corpora.documents(spark, enumerate(texts))
        .select(prediction_col)
        .collect()
    ]


def test_detects_languages_and_their_proportions(identify):
    rng = random.Random(1)
    mixes = [{"bb": 300}, {"aa": 140, "bb": 60}, {"aa": 60, "bb": 90, "cc": 150}]
    mixes += [{"cc": 3}, {"aa": 30_000, "cc": 40_000}]
    for mix, prediction in zip(
        mixes, identify([make_random_text(rng, **mix) for mix in mixes])
    ):
        expected_proportions = {
            lang: count / sum(mix.values()) for lang, count in mix.items()
        }
        assert prediction.proportions == pytest.approx(expected_proportions, abs=0.05)
        assert (prediction.lang, prediction.score) == (
            max(mix, key=mix.get),
            max(prediction.proportions.values()),
        )


def test_handles_text_without_letters_or_in_unknown_script(identify):
    *no_letters, unknown_script = identify(
        [None, "", " \n", "12 ?! 😀 ́", "чужой язык " * 9]
    )
    assert no_letters == [("und", 0.0, {})] * 4
    assert unknown_script.lang in ALPHABETS and unknown_script[1:] == (0.0, {})
    assert all(
        0 <= prediction.score <= 1 for prediction in identify(corpora.EDGE_CASE_TEXTS)
    )


def test_model_is_independent_of_partitioning(training_docs):
    model_a, model_b = (
        train_language_model(training_docs.repartition(n)) for n in (1, 3)
    )
    assert model_a.languages == model_b.languages == tuple(ALPHABETS)
    assert np.array_equal(model_a.log_odds, model_b.log_odds)
    with pytest.raises(InvalidParameterError, match="more than 2"):
        train_language_model(training_docs, max_languages=2)


def test_held_out_accuracy(spark, sample_corpus):
    labels_df = read_documents(spark, sample_corpus).select("doc_id", "lang")
    predictions_pdf = (
        language_predictions(spark, sample_corpus).join(labels_df, "doc_id").toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        len(predictions_pdf) == labels_df.count()
        and 0.2 < predictions_pdf.held_out.mean() < 0.3
    )
    assert (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    # ID 3 hashes to bucket 3 (training) and ID 7 to bucket 2 (held out).
    data_dir = corpora.write_corpus(
        tmp_path, [(3, "aaa aaa", "seen"), (7, "zzz zzz", "unseen")]
    )
    predictions_df = language_predictions(spark, data_dir).select(
        "doc_id", "held_out", "lang_pred"
    )
    assert sorted(predictions_df.collect()) == [(3, False, "seen"), (7, True, "seen")]
