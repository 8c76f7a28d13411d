import random
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import InvalidParameterError
from shelfcast.llm.mixing import (
    MixSettings,
    compute_source_mix,
    replicate_documents,
    allocate_with_caps,
)
from shelfcast.llm.queries import source_mix
from tests.llm import corpora


def test_allocation_above_cap_is_redistributed():
    weights = np.array([3.0, 1, 2, 0])
    caps = np.array([10.0, 100, 44, 50])
    assert allocate_with_caps(90, weights, caps).tolist() == [10, 36, 44, 0]
    assert allocate_with_caps(900, weights, caps).tolist() == [10, 100, 44, 0]
    with pytest.raises(InvalidParameterError):
        allocate_with_caps(1, -weights, caps)


@pytest.mark.parametrize("corpus", ["awkward_corpus", "sample_corpus"])
def test_each_source_is_within_half_a_document_of_target_size(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    docs_pdf = pd.read_parquet(f"{data_dir}/documents.parquet")
    mix_pdf = source_mix(spark, data_dir).toPandas().merge(docs_pdf, validate="1:1")
    assert len(mix_pdf) == len(docs_pdf)
    assert list(mix_pdf["size"]) == [len(corpora.split(text)) for text in mix_pdf.text]
    assert (
        mix_pdf.copies.between(0, 2).all()
        and (mix_pdf.taken == mix_pdf.copies * mix_pdf["size"]).all()
    )
    assert ((mix_pdf.copies - mix_pdf.rate).abs()[mix_pdf["size"] > 0] < 1).all()

    source_groups = [group for _, group in mix_pdf.groupby("source", dropna=False)]
    sizes = np.array([group["size"].sum() for group in source_groups])
    targets = allocate_with_caps(
        1.5 * sizes.sum(), np.resize([3.0, 1, 2], len(sizes)), 2 * sizes
    )
    for group, size, target in zip(source_groups, sizes, targets):
        assert set(group.source_size) == {size} and set(group.target) == {target}
        assert (group.rate * group["size"]).sum() == pytest.approx(target, rel=1e-3)
        assert abs(group.taken.sum() - target) <= group["size"].max() / 2


def test_short_documents_offset_rounding_error_from_long_documents(spark):
    sizes = [3_000] * 4 + [30] * 150
    weights = dict.fromkeys("abcdef", 1)
    pairs = enumerate(product(weights, sizes))
    rows = [(doc_id, "word " * size, "en", source) for doc_id, (source, size) in pairs]
    mix_df = compute_source_mix(
        corpora.documents(spark, rows), weights, MixSettings(volume=1.5), []
    )
    totals_df = mix_df.groupBy("document.source").agg(
        F.sum(F.col("copies") * F.col("size"))
    )
    assert dict(totals_df.collect()) == pytest.approx(
        dict.fromkeys(weights, 1.5 * sum(sizes)), 0.01
    )


def test_sampling_rates_are_calibrated_to_preserve_feature_distribution(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(3000):
        source, english_share = rng.choice(
            [("web", 0.7), ("books", 0.3), ("unlisted", 0.5)]
        )
        lang = "en" if rng.random() < english_share else "de"
        rows.append((doc_id, "word " * rng.randint(5, 40), lang, source))

    def collect_mix(docs_df):
        is_english = (F.col("document.lang") == "en").cast("int")
        weights = {"web": 9, "books": 1}
        settings = MixSettings(volume=0.4)
        mix_df = compute_source_mix(docs_df, weights, settings, [is_english])
        columns = (
            "document.doc_id",
            "document.lang",
            "document.source",
            "size",
            "rate",
            "copies",
        )
        return (
            mix_df.select(*columns).toPandas().sort_values("doc_id", ignore_index=True)
        )

    mix_pdf = collect_mix(corpora.documents(spark, rows))
    sampled_words = mix_pdf.copies * mix_pdf["size"]
    is_english = mix_pdf.lang == "en"
    shares = sampled_words.groupby(mix_pdf.source).sum() / mix_pdf["size"].sum()
    assert dict(shares) == pytest.approx(
        {"web": 0.36, "books": 0.04, "unlisted": 0}, abs=1e-3
    )
    before, after = (
        np.average(is_english, weights=words)
        for words in (mix_pdf["size"], sampled_words)
    )
    assert after == pytest.approx(before, abs=0.03)
    rates = mix_pdf.groupby(["source", "lang"]).rate.mean()
    rate_ratio = rates["web", "de"] / rates["web", "en"]
    assert rate_ratio > 1.5 and rate_ratio == pytest.approx(
        rates["books", "de"] / rates["books", "en"]
    )
    assert mix_pdf.equals(
        collect_mix(corpora.documents(spark, rows[::-1]).repartition(3))
    )


def test_replication_preserves_schema_and_handles_null_and_duplicate_ids(spark):
    docs_df = corpora.documents(
        spark, [(None, "a b"), (1, "c"), (1, "c"), (2, None, "en", "empty")]
    )
    replicated_df = replicate_documents(
        compute_source_mix(docs_df, {None: 1, "empty": 1}, MixSettings(volume=2), [])
    )
    assert replicated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in replicated_df.collect()) == {
        (None, "a b"): 2,
        (1, "c"): 4,
    }
    with pytest.raises(InvalidParameterError, match="more than 1 source"):
        compute_source_mix(docs_df, {}, MixSettings(max_sources=1))
