import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm.host_quality import (
    extract_domain,
    fit_beta_prior,
    evaluate_host_quality,
    compute_text_stats,
)
from shelfcast.llm.queries import quality_verdicts
from shelfcast.sources.scratch import create_small_df
from tests.llm import corpora


def compute_reference_counts(text):
    words = corpora.split(text)
    lines = [line for line in text.split("\n") if corpora.split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        *(len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))),
        *(
            len(lines) - len(set(lines)),
            num_repeated,
            len(words) < 50 or 2 * num_repeated > len(words),
        ),
    )


def test_counts_match_python_reference(spark, tmp_path):
    rng = random.Random(6)
    fragments = ["a ", "b ", "ab ", "A ", "😀 ", "#|", "\n", "\n", "\r\n", " \n", "c\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts += [row[1] for row in corpora.make_edge_case_rows()]
    rows = quality_verdicts(
        spark, corpora.write_corpus(tmp_path, enumerate(texts))
    ).collect()
    assert sorted(row[:7] for row in rows) == [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert all(row.kept != row.base_failed for row in rows)


def test_drops_low_quality_host_but_keeps_host_with_few_documents(spark):
    words = corpora.make_random_words(random.Random(1), 60)
    good_text = " ".join(words)
    bad_text = "$$$ ".join(words)
    host_counts = {f"https://site{n}.example/": (40 - n, n) for n in range(10)}
    host_counts |= {
        "http://WWW.Spam.example/a?b": (4, 36),
        "https://tiny.example": (0, 1),
        "?": (1, 5),
    }
    rows = [
        (None, text, "en", url)
        for url, (num_good, num_bad) in host_counts.items()
        for text in [good_text] * num_good + [bad_text] * num_bad
    ]
    results = evaluate_host_quality(
        corpora.documents(spark, rows), extract_domain("source")
    ).collect()
    assert len(results) == len(rows)
    assert Counter(row.host for row in results if not row.kept) == {"spam.example": 40}
    rates = {row.host: row.host_failure_rate for row in results}
    assert (
        0
        < rates["site0.example"]
        < rates["tiny.example"]
        < 0.5
        < rates["spam.example"]
        < 0.9
    )
    assert rates[None] is None


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 60, 8000)
    failures = rng.binomial(counts, rng.beta(3, 9, len(counts)))
    hosts = create_small_df(
        spark, zip(counts, failures), "count bigint, failures bigint"
    )
    assert fit_beta_prior(hosts) == pytest.approx((3, 9), rel=0.1)


def test_text_stats_plan_sorts_once_without_python_udfs_or_shuffles(
    spark, sample_corpus
):
    docs = spark.read.parquet(f"{sample_corpus}/documents.parquet")
    text_stats = compute_text_stats(docs.withColumnRenamed("source", "host"))
    plan = text_stats._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("sort_array") == 1
