import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.errors import InvalidParameterError
from shelfcast.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_sequences,
)
from shelfcast.llm.queries import packed_pieces
from shelfcast.sources.scratch import create_small_df
from tests.llm import corpora


def get_sequence_lengths(chunks):
    """Return each sequence's token count, asserting contiguous sequence IDs and chunk offsets."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id].append(chunk.length)
    assert sorted(sequences) == list(range(len(sequences)))
    return list(map(sum, sequences.values()))


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_sequence_minimizes_padding_given_remaining_chunks(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in plan_sequences(Counter(lengths), 20):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subsets = (
                s for size in range(len(others) + 1) for s in combinations(others, size)
            )
            best_total = max(
                total for s in subsets if (total := longest + sum(s)) <= 20
            )
            assert sum(pattern.elements()) == best_total and pattern <= remaining
            remaining -= pattern
    assert not remaining


def test_plan_size_does_not_grow_with_chunk_count():
    histogram = {length: 10**12 // length for length in range(1, 257)}
    assert len(list(plan_sequences(histogram, 256))) < 4 * 256


@pytest.mark.parametrize("corpus", ["awkward_corpus", "sample_corpus"])
def test_every_token_is_packed_once_with_little_padding(
    spark, request, plain_ids, corpus
):
    data_dir = request.getfixturevalue(corpus)
    chunks = packed_pieces(spark, data_dir).collect()
    expected = [
        (
            row["doc_id"],
            start,
            len(chunk_ids := ids[start : start + 2048]),
            zlib.crc32(chunk_ids),
            len(ids),
        )
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        for ids in [np.array(plain_ids(row["text"]), "<u4")]
        for start in range(0, len(ids), 2048)
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) / 2048 + 2


def test_packs_duplicate_rows_and_null_ids_into_padded_sequences(
    spark, encoder, plain_ids
):
    rows = [(None, "a b c d e f g h i j"), (1, None), *[(2, "x y")] * 9, (2, "z z")]
    packed_df = pack_chunks(
        tokenize_and_chunk(corpora.documents(spark, rows), encoder, 8), 8
    )
    actual = []
    for _, data, lengths in assemble_sequences(packed_df, 8, pad_id=9).collect():
        ids, offsets = np.frombuffer(data, "<u4").tolist(), list(
            accumulate(lengths, initial=0)
        )
        assert ids[offsets[-1] :] == [9] * (8 - offsets[-1])
        actual += [ids[start:end] for start, end in zip(offsets, offsets[1:])]
    encoded = [plain_ids(text) for _, text in rows]
    expected = [
        ids[start : start + 8] for ids in encoded for start in range(0, len(ids), 8)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(InvalidParameterError, match="from 1 to 8"):
        pack_chunks(create_small_df(spark, [(3,), (length,)], "length int"), 8)
