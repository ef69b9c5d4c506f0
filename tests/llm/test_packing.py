"""Sequence packing preserves every token, never overlaps pieces, and keeps padding low."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.builders import load_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from trackside.llm import plans
from trackside.llm.inputs import resolve_tokenizer_path
from trackside.llm.packing import (
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)


@pytest.fixture(scope="module")
def packed_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))

    def encode(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 0], "<u4").tobytes()

    return encode


def sequence_lengths(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_best_fit_closes_the_fullest_window():
    pieces = (Piece(None, 0, length, length, b"") for length in (6, 7, 2, 5, 10, 4, 3))
    windows = [
        ([piece.length for piece in window], closed)
        for window, closed in pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [([7, 2], True), ([10], True), ([6, 4], True), ([5, 3], False)]


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary, packed_ids):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(0, 30_000)),
    ]
    rows += [
        (5, " a" * 31),
        (6, " a" * 32),
        *((n, generate_text(n, n % 13)) for n in range(10, 90)),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = pack_documents(input_df, vocabulary, sequence_length=32, open_windows=3)
    pieces = packed_df.collect()
    assert max(sequence_lengths(pieces)) == 32

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 32, pad_id=7).collect()
    }
    for row in sequences.values():
        assert row.ids[4 * sum(row.lengths) :] == b"\7\0\0\0" * (32 - sum(row.lengths))
    actual = defaultdict(bytes)
    expected = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = sequences[piece.sequence_id].ids
        actual[piece.doc_id] += ids[4 * piece.offset :][: 4 * piece.length]
    for doc_id, text in rows:
        expected[doc_id] += packed_ids(text)
    assert actual == expected


def test_partial_sequences_are_merged_across_partitions(spark, vocabulary):
    half_length_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS doc_id", "repeat(' a', 511) AS text"
    )
    assert (
        sequence_lengths(pack_documents(half_length_df, vocabulary).collect())
        == [1024] * 4
    )


def test_empty_table(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).collect() == []


def test_sample_corpus(spark, system_dir, packed_ids):
    ids_by_doc = {
        row["doc_id"]: packed_ids(row["text"])
        for row in load_rows(system_dir, "documents")
    }
    pieces = plans.packed_pieces(spark, system_dir).collect()
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_bytes = ids_by_doc[piece.doc_id]
        assert (piece.start, 4 * piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_bytes),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start :][: 4 * piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024
    assert sum(lengths) > 0.99 * 1024 * len(lengths)
