import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.queries import token_shard_contents
from shelfcast.llm.token_shards import TokenShards, write_token_shards
from shelfcast.llm.tokenizing import TextEncoder
from shelfcast.llm.wavelet_matrix import WaveletMatrix, build_bit_planes
from tests.llm import corpora


def as_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text() | st.text("aAsStÉÿßµİΣ́'.,!<|1 \n\x1c\x85 ")))
def test_per_word_encoding_matches_tokenizer(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(as_ids, encoded)) == list(map(plain_ids, texts))


def test_whitespace_sensitive_tokenizer_disables_per_word_encoding(spark, encoder):
    path = corpora.get_tokenizer_path("byte_bpe_50k.json")
    bpe_encoder = TextEncoder(spark, path, end_id=7)
    tokenizer = Tokenizer.from_file(path)
    assert encoder._by_word and not bpe_encoder._by_word
    for text, ids in zip(
        corpora.EDGE_CASE_TEXTS,
        bpe_encoder.encode(pa.array(corpora.EDGE_CASE_TEXTS)).to_pylist(),
    ):
        assert as_ids(ids) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 255, 256]) | st.integers(0, 2**32 - 1), max_size=200
    )
)
def test_wavelet_matrix_queries_match_original_sequence(values):
    ids = np.array(values, np.uint32)
    matrix = WaveletMatrix(build_bit_planes(ids), len(ids))
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == values
    )
    for token in {-1, 0, 3, 256, 2**40, *values[:3]}:
        positions = [
            position for position, value in enumerate(values) if value == token
        ]
        assert matrix.occurrences(token).tolist() == positions
        assert matrix.count(token) == len(positions)


@pytest.mark.parametrize("corpus", ["awkward_corpus", "sample_corpus"])
def test_shards_round_trip_every_document(spark, request, plain_ids, corpus):
    data_dir = request.getfixturevalue(corpus)
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    encoded = [np.array(plain_ids(text), "<u4") for text in table["text"].to_pylist()]
    lengths = list(map(len, encoded))
    columns = accumulate(lengths, initial=0), lengths, map(zlib.crc32, encoded)
    expected = list(zip(table["doc_id"].to_pylist(), *columns))
    assert sorted(token_shard_contents(spark, data_dir).collect()) == expected


def test_reads_counts_and_searches_across_multiple_shards(
    spark, configure, encoder, plain_ids, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "first"),
        *((n // 2, f"the cat {n % 2} " * (n // 2)) for n in range(60)),
    ]
    shard_dir = tmp_path / "shards"
    write_token_shards(
        corpora.documents(spark, rows[::-1]), str(shard_dir), encoder, shard_tokens=150
    )
    shard_metadata = [
        pq.read_metadata(path) for path in shard_dir.glob("*.zstd.parquet")
    ]
    assert len(shard_metadata) > 10 and {
        metadata.num_rows for metadata in shard_metadata
    } == {1}

    doc_tokens = [
        (doc_id, offset, token)
        for doc_id, text in rows
        for offset, token in enumerate(plain_ids(text))
    ]
    stream = [(position, *entry) for position, entry in enumerate(doc_tokens)]
    shards, [cat_id, _] = TokenShards(spark, str(shard_dir)), plain_ids("cat")
    stored = shards.documents().orderBy("start").collect()
    assert [(row.doc_id, as_ids(row.ids)) for row in stored] == [
        (doc_id, plain_ids(text)) for doc_id, text in rows
    ]
    assert sorted(shards.tokens_between(100, 900).collect()) == stream[100:900]
    assert sorted(shards.occurrences(cat_id).collect()) == [
        entry[:3] for entry in stream if entry[3] == cat_id
    ]
    assert (shards.count(1), shards.count(5)) == (len(rows), 0)
