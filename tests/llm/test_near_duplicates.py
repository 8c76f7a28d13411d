import random

import numpy as np
import pytest

from shelfcast.errors import InvalidParameterError
from shelfcast.llm import frames
from shelfcast.llm.min_max_hashing import MinMaxHasher
from shelfcast.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from shelfcast.llm.queries import near_duplicate_groups
from tests.comparing import assert_matches_reference_sql
from tests.llm import corpora


def make_borderline_rows():
    """Build near-threshold variants, a chain of overlapping texts and boilerplate-heavy texts."""
    rng = random.Random(5)
    base, boilerplate, chain = (
        corpora.make_random_words(rng, size) for size in (120, 100, 300)
    )
    texts = [
        corpora.apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(80)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 7)]
    for _ in range(40):
        words = boilerplate + corpora.make_random_words(rng, rng.randint(8, 60))
        texts += [
            " ".join(words),
            corpora.apply_random_edits(rng, words, rng.randint(1, 3)),
        ]
    # Sharing 17 of 20 shingles gives a Jaccard similarity of exactly 85%.
    boundary_words = corpora.make_random_words(rng, 24)
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:21]).upper(),
        " ".join(boundary_words[4:]),
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("corpus", ["awkward_corpus", "sample_corpus"])
def test_groups_match_reference_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_matches_reference_sql(
        near_duplicate_groups(spark, data_dir), "near_duplicate_groups", data_dir
    )


def test_no_matches_are_missed_when_all_documents_share_one_bucket(
    spark, tmp_path, monkeypatch
):
    def assign_single_bucket(self, signatures):
        return np.zeros((len(signatures), 1), np.int64)

    monkeypatch.setattr(MinMaxHasher, "buckets", assign_single_bucket)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ENTRIES", 0)
    data_dir = corpora.write_corpus(tmp_path, make_borderline_rows())
    assert_matches_reference_sql(
        near_duplicate_groups(spark, data_dir), "near_duplicate_groups", data_dir
    )


def test_near_threshold_pairs_match_reference_sql(spark, tmp_path):
    data_dir = corpora.write_corpus(tmp_path, make_borderline_rows())
    assert_matches_reference_sql(
        near_duplicate_groups(spark, data_dir), "near_duplicate_groups", data_dir
    )


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    hasher = MinMaxHasher(0.8, band_width=6, miss_chance=1e-6)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (2000, 10), np.uint64)
    left, right = (
        np.array([hasher.signature(u[subset]) for u in unions])
        for subset in np.s_[1:, :-1]
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.8 * 0.2 / left.shape[1]
    collisions = hasher.buckets(left) == hasher.buckets(right)
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.01)
    assert collisions.any(axis=1).all()


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "b"), (1, "a"), (1, "b"), (2, "B"), (2, "B"), (3, "a")]
    groups_df = find_near_duplicates(
        corpora.documents(spark, rows), SimilaritySettings(percent=100)
    )
    assert sorted(groups_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
    ]


def test_rejects_out_of_range_similarity_threshold():
    with pytest.raises(InvalidParameterError):
        SimilaritySettings(percent=0)
