import pytest
from pyspark.sql import functions as F

from shelfcast.llm import frames
from shelfcast.llm.exact_duplicates import (
    build_index,
    find_exact_duplicates,
    find_exact_duplicates_within,
)
from shelfcast.llm.queries import exact_duplicate_groups
from tests.comparing import assert_matches_reference_sql
from tests.llm.corpora import documents


def length_only(text):
    return F.unhex(F.lpad(F.hex(F.length(text)), 16, "0"))


def collect_dedup_results(result):
    return sorted(result.select("doc_id", "keep_id", "group_size", "kept").collect())


@pytest.mark.parametrize("corpus", ["awkward_corpus", "sample_corpus"])
def test_duplicate_groups_match_reference_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_matches_reference_sql(
        exact_duplicate_groups(spark, data_dir), "exact_duplicate_groups", data_dir
    )


def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    history = documents(spark, [(100 + n, f"old {n % 40}") for n in range(80)])
    build_index(history, per_shard=4).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert index.agg(F.max("shard_count"), F.sum(F.length("slot_digests"))).first() == (
        10,
        40 * 32,
    )
    batch = documents(
        spark, [(1, "old\t7"), (2, "new"), (3, "new"), (4, "old 7"), (5, "old 7 ")]
    )
    assert collect_dedup_results(find_exact_duplicates(batch, history, index)) == [
        (1, 107, 2, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 107, 2, False),
        (5, 5, 1, True),
    ]


def test_hash_collisions_do_not_drop_distinct_documents(spark):
    docs = documents(
        spark, enumerate(["ab", "cd", "ab", "cd", "ef", "xyz", "uvw", "uvw"])
    )
    results = collect_dedup_results(
        find_exact_duplicates_within(docs, digest=length_only)
    )
    assert [row.keep_id for row in results] == [0, 1, 0, 1, 4, 5, 6, 6]
    assert [row.group_size for row in results] == [2, 2, 2, 2, 1, 1, 2, 2]


def test_detects_hash_collisions_with_history_when_broadcast_is_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ENTRIES", 0)
    history = documents(spark, [(1, "ab"), (2, "four")])
    batch = [
        (1, "ab"),
        (3, "ab"),
        (4, "cd"),
        (5, "five"),
        (6, "xyz"),
        (7, "uvw"),
        (8, "xyz"),
    ]
    results = collect_dedup_results(
        find_exact_duplicates(documents(spark, batch), history, digest=length_only)
    )
    assert [row.keep_id for row in results] == [1, 1, 4, 5, 6, 7, 6]


def test_handles_null_and_duplicate_ids(spark):
    docs = documents(
        spark, [(None, "b"), (1, "a"), (1, "b"), (2, "b"), (2, "b"), (3, "a")]
    )
    expected = [(1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True)]
    assert collect_dedup_results(find_exact_duplicates_within(docs)) == expected
