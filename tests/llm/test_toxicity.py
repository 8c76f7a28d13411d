import os
import random
import zlib

import pytest

from shelfcast.llm.queries import toxicity_scores
from shelfcast.llm.toxicity import ToxicitySettings, train_toxicity_model
from shelfcast.sources.scratch import create_small_df
from tests.llm import corpora

# Made-up insults.
INSULTS = ["zorfwhix", "quaxjyv"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_rows(count):
    rng = random.Random(9)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)]
    word_lists = (
        corpora.make_random_words(rng, 30) + [rng.choice(INSULTS)] * toxic
        for _, toxic in labels
    )
    return list(enumerate(map(" ".join, word_lists))), labels


def score_texts(spark, model, texts):
    docs_df = corpora.documents(spark, [(None, text) for text in texts])
    return [row[0] for row in docs_df.select(model.score("text")).collect()]


def test_detects_insults_regardless_of_position_case_or_suffix(spark):
    rows, labels = make_labelled_rows(200)
    docs_df = corpora.documents(
        spark, [*rows, *rows[:5], (None, "x"), (500, None), (501, "")]
    )
    labels_df = create_small_df(
        spark, [*labels, *labels[:9], (None, 1), (1, None), (500, 0)], LABELS_SCHEMA
    )
    model = train_toxicity_model(docs_df, labels_df)
    filler = " ".join(corpora.make_random_words(random.Random(1), 20_000))
    assert (
        min(
            score_texts(
                spark, model, [f"{filler} zorfwhix", "QUAXJYV!", "you zorfwhixes"]
            )
        )
        > 0.5
    )
    null_score, empty_score, *other_scores = score_texts(
        spark, model, [*corpora.EDGE_CASE_TEXTS, filler]
    )
    assert 0 < null_score == empty_score < 0.3 and max(other_scores) < 0.3


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([(1, 0)], False), ([(0, 1)], True)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, is_toxic):
    docs_df = corpora.documents(spark, make_labelled_rows(4)[0])
    model = train_toxicity_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))
    [score] = set(score_texts(spark, model, [None, "zorfwhix", "fine"]))
    assert (score >= 0.3) == is_toxic


def test_respects_max_training_rows(spark):
    rows, labels = make_labelled_rows(200)
    settings = ToxicitySettings(max_training_rows=1)
    docs_df = corpora.documents(spark, rows)
    labels_df = create_small_df(spark, labels, LABELS_SCHEMA)
    assert not len(train_toxicity_model(docs_df, labels_df, settings).weights)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, labels = make_labelled_rows(400)
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _ in rows
    }
    labels = [(doc_id, toxic * is_held_out[doc_id]) for doc_id, toxic in labels]
    scored_rows = toxicity_scores(
        spark, corpora.write_corpus(tmp_path, rows, labels)
    ).collect()
    assert {row.doc_id: row.held_out for row in scored_rows} == is_held_out
    assert not any(row.predicted for row in scored_rows)


def test_held_out_precision_and_recall(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_pdf = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.9
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.85
