"""Test sequence packing against a sequential reference and by unpacking the output."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhaul.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    shortest_pack_first,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, table

PIECES_DDL = "doc_id long, start long, length long"


@given(st.lists(st.integers(1, 24)))
def test_histogram_packing_matches_sequential_packing(lengths):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if sequence_lengths and min(sequence_lengths) + length <= 24:
            sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
        else:
            sequence_lengths.append(length)
    patterns = shortest_pack_first(Counter(lengths), 24)
    sequences = [pattern for pattern in patterns for _ in range(pattern.sequences)]
    assert sorted(pattern.used for pattern in sequences) == sorted(sequence_lengths)
    assert sum(
        (Counter(dict(pattern.lengths)) for pattern in sequences), Counter()
    ) == Counter(lengths)


def test_unpacking_sequences_recovers_all_token_ids(documents, word_bpe, many_tasks):
    (vocabulary, tokenizer), rng = word_bpe, random.Random(1)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(n, "word " * rng.randrange(150)) for n in range(10, 300)],
    ]
    packed_df = pack_chunks(
        chunk_documents(documents(rows), vocabulary, 2, capacity=64), capacity=64
    )
    sequences = assemble_sequences(packed_df, pad_id=7, capacity=64).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))

    actual = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<i4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            offset += chunk.length
            actual[chunk.doc_id, chunk.start, *ids[chunk.offset : offset]] += 1
        assert ids[offset:] == [7] * (64 - offset) and len(ids) == 64
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert actual == expected


def test_many_short_equal_length_chunks_fill_sequences(spark, many_tasks):
    chunks_df = table(spark, [(n % 7, 0, 10) for n in range(1000)], PIECES_DDL)
    packed_rows = pack_chunks(chunks_df, capacity=100).collect()
    placements = sorted((row.sequence_id, row.offset) for row in packed_rows)
    assert placements == [
        (sequence_id, offset)
        for sequence_id in range(100)
        for offset in range(0, 100, 10)
    ]
    assert {row.position for row in packed_rows} == {"extra"}


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        pack_chunks(
            table(spark, [(1, 0, length) for length in (None, 0, 8, 9)], PIECES_DDL), 8
        )


def test_empty_input_returns_no_chunks(documents, word_bpe):
    assert pack_chunks(chunk_documents(documents([]), word_bpe[0], 2)).isEmpty()
