"""Byte-level BPE encoding and decoding as column functions.

Texts are encoded in chunks. The pre-tokenizer splits each chunk into pieces, each distinct piece
is looked up in a per-task cache, and BPE merges run only on cache misses. No shuffle is required.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column
from trackside.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_chunks,
    list_lengths,
    lengths_to_offsets,
)
from trackside.llm.pretokenizer import PreTokenizer
from trackside.llm.text import to_valid_utf8
from trackside.llm.vocabulary import Vocabulary

CHUNK_BYTES = 2 << 20

# Vectorized merging is quadratic in the piece length, so longer pieces use a heap.
_SHORT_PIECE_LENGTH = 48
_NO_MERGE = np.iinfo(np.int64).max


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode text as a struct of token ``ids`` and their UTF-8 byte end offsets (``ends``).

    Null is encoded as an empty string, and invalid bytes as U+FFFD. There are no special tokens.
    """
    pretokenizer = PreTokenizer.build()

    @F.arrow_udf("ids array<int>, ends array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, pretokenizer)
        for texts in iter_chunks(batches, CHUNK_BYTES):
            ids = encoder.encode(texts)
            yield pa.StructArray.from_arrays([ids, encoder.ends(ids)], ["ids", "ends"])

    return encode_texts(to_valid_utf8(text))


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null arrays, null ids and unknown ids decode to empty bytes."""
    vocab_tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array([*vocab_tokens, b""], pa.binary())
        token_sizes = pc.binary_length(tokens).to_numpy()
        for id_lists in iter_chunks(batches, CHUNK_BYTES):
            flat_ids = np.minimum(
                id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32),
                len(vocab_tokens),
            )
            offsets = lengths_to_offsets(token_sizes[flat_ids])[
                lengths_to_offsets(list_lengths(id_lists))
            ]
            yield to_binary_array(tokens.take(flat_ids).buffers()[2], offsets)

    return decode_ids(as_column(ids).cast("array<int>"))


def decode_span(
    text: ColumnOrName, ends: ColumnOrName, start: Column, stop: Column
) -> Column:
    """Return the bytes of the tokens in ``[start, stop)`` by slicing the text at their offsets."""

    def get_byte_offset(n_tokens: Column) -> Column:
        return F.coalesce(F.get(ends, F.least(n_tokens, F.size(ends)) - 1), F.lit(0))

    start_offset = get_byte_offset(start)
    return F.substring(
        to_valid_utf8(text).cast("binary"),
        start_offset + 1,
        get_byte_offset(stop) - start_offset,
    )


class Encoder:
    """Per-task BPE encoder that caches the ids of the first ``cache_pieces`` distinct pieces."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        pretokenizer: PreTokenizer,
        cache_pieces: int = 100_000,
    ) -> None:
        left, right, merged, rank = vocabulary.merges.T
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.tokens)
        }
        self._pretokenizer = pretokenizer
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int64
        )
        self._sizes = np.array([len(token) for token in vocabulary.tokens], np.int32)
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged
        self._rank = np.append(rank, _NO_MERGE)
        self._merge_of: dict[int, tuple[int, int]] = {}

        preloaded = vocabulary.tokens if vocabulary.whole_pieces else []
        self._cached = pa.array(preloaded, pa.binary())
        self._cached_ids = to_list_array(
            np.arange(len(preloaded), dtype=np.int32), np.ones(len(preloaded), int)
        )
        self._cache_limit = len(preloaded) + cache_pieces

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        pieces, piece_counts = self._pretokenizer.split(texts.to_pylist())
        encoded = pc.dictionary_encode(pieces)
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(piece_counts)), ids.values
        )

    def ends(self, ids: pa.ListArray) -> pa.ListArray:
        """Return the exclusive end offset of each token within its text, in bytes."""
        lengths = list_lengths(ids)
        offsets = lengths_to_offsets(self._sizes[ids.flatten().to_numpy()]).astype(
            np.int32
        )
        text_starts = np.repeat(offsets[lengths_to_offsets(lengths)[:-1]], lengths)
        return to_list_array(offsets[1:] - text_starts, lengths)

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        indices = pc.index_in(pieces, self._cached).fill_null(-1).to_numpy().copy()
        is_miss = indices < 0
        is_short = pc.binary_length(pieces).to_numpy() <= _SHORT_PIECE_LENGTH
        short_misses = np.flatnonzero(is_miss & is_short)
        long_misses = np.flatnonzero(is_miss & ~is_short)
        long_ids = [
            self._merge_long(piece) for piece in pieces.take(long_misses).to_pylist()
        ]
        new_ids = [
            self._merge_short(pieces.take(short_misses)),
            pa.array(long_ids, pa.list_(pa.int32())),
        ]
        ids = pa.concat_arrays([self._cached_ids, *new_ids])
        indices[np.concatenate([short_misses, long_misses])] = np.arange(
            len(self._cached), len(ids)
        )

        to_cache = short_misses[: self._cache_limit - len(self._cached)]
        if len(to_cache):
            self._cached = pa.concat_arrays([self._cached, pieces.take(to_cache)])
            self._cached_ids = ids[: len(self._cached)]
        return ids.take(indices)

    def _merge_short(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Apply vectorized BPE merges, batching pieces with equal token counts into a matrix.

        Each iteration merges the lowest-ranked pair in every row, shrinking the matrix by a column.
        Pieces are added when the width equals their byte length, and removed once no merge applies.
        """
        sizes = pc.binary_length(pieces).to_numpy()
        starts = lengths_to_offsets(sizes)
        flat_ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2], np.uint8, starts[-1])
        ]
        token_counts = np.ones(len(pieces), np.int64)
        max_width = int(sizes.max(initial=1))
        piece_indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int64)
        for width in range(max_width, 1, -1):
            columns = np.arange(width)
            new_indices = np.flatnonzero(sizes == width)
            piece_indices = np.concatenate([piece_indices, new_indices])
            tokens = np.concatenate(
                [tokens, flat_ids[starts[new_indices, None] + columns]]
            )
            pair_keys = tokens[:, :-1] << 32 | tokens[:, 1:]
            merge_indices = self._pairs.get_indexer(pair_keys.ravel()).reshape(
                pair_keys.shape
            )
            best_cols = self._rank[merge_indices].argmin(axis=1)
            best_merges = merge_indices[np.arange(len(best_cols)), best_cols]

            is_done = best_merges < 0
            is_active = best_merges >= 0
            token_counts[piece_indices[is_done]] = width
            flat_ids[starts[piece_indices[is_done], None] + columns] = tokens[is_done]
            piece_indices = piece_indices[is_active]
            tokens = tokens[is_active]
            best_cols = best_cols[is_active]
            tokens = np.where(
                columns[:-1] < best_cols[:, None], tokens[:, :-1], tokens[:, 1:]
            )
            tokens[np.arange(len(best_cols)), best_cols] = self._merged[
                best_merges[is_active]
            ]
        flat_ids[starts[piece_indices]] = tokens[:, 0]
        is_used = np.arange(len(flat_ids)) < np.repeat(
            starts[:-1] + token_counts, sizes
        )
        return to_list_array(flat_ids[is_used].astype(np.int32), token_counts)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a piece of any length, using a min-heap over a linked list of tokens."""
        if not self._merge_of:
            merges = zip(self._rank.tolist(), self._merged.tolist())
            self._merge_of = dict(zip(self._pairs.tolist(), merges))
        tokens = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def get_merge(pos: int) -> tuple[int, int] | None:
            if pos < 0 or tokens[pos] is None or next_pos[pos] == end:
                return None
            return self._merge_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if merge := get_merge(pos):
                heapq.heappush(heap, (merge, pos))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            merge, pos = heapq.heappop(heap)
            if get_merge(pos) == merge:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = merge[1], None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in tokens if token is not None]
