"""Dictionary-encoded text: each row is a chunk, with its distinct words and its token ids.

For counts and lookups, a chunk's words are hash-partitioned into blocks and shuffled as one packed
list per block. Each word is therefore shuffled once per chunk, however frequent it is, and never
as a separate row.
"""

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.arrays import (
    to_list_array,
    encode_binary_lists,
    decode_binary_lists,
    list_lengths,
    pack_arrays,
    unpack_arrays,
)

_BLOCK_WORDS = 500_000
_LOW_BITS = 16
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def encode_tokens(
    texts: DataFrame, tokenise: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Array]]
) -> DataFrame:
    """Encode each array from ``tokenise`` as a row of packed ``words``, ``counts`` and ``tokens``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in map(pc.dictionary_encode, tokenise(batches)):
            tokens = encoded.indices.to_numpy()
            packed = {
                "counts": [pack_arrays(np.bincount(tokens))],
                "tokens": [pack_tokens(tokens)],
            }
            yield pa.record_batch(build_word_columns(encoded.dictionary) | packed)

    return texts.mapInArrow(
        encode_batches, "n_words long, words binary, counts binary, tokens binary"
    )


def read_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield each chunk's distinct words, and its tokens as indices into those words."""
    for chunk in _iter_rows(batches):
        yield unpack_words(chunk["words"])[0], unpack_tokens(
            chunk["tokens"][0].as_buffer()
        )


def count_words(chunks: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``word`` in the materialized ``chunks``."""
    n_blocks = _estimate_block_count(chunks)

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_rows(batches):
            word_lists, order, sizes = partition_words(
                unpack_words(chunk["words"])[0], n_blocks
            )
            counts = unpack_arrays(chunk["counts"][0].as_buffer())[0].astype(np.int32)
            yield word_lists.append_column(
                "counts", encode_binary_lists(counts.take(order), sizes)
            )

    def sum_counts(word_lists: pa.Table) -> pa.Table:
        encoded = pc.dictionary_encode(unpack_words(word_lists["words"])[0])
        sums = np.bincount(
            encoded.indices.to_numpy(),
            decode_binary_lists(word_lists["counts"], np.int32)[0],
        )
        return pa.table({"word": encoded.dictionary, "n": sums.astype(np.int64)})

    partial_counts = chunks.select("words", "counts").mapInArrow(
        partition_counts, "block int, words binary, counts binary"
    )
    return partial_counts.groupBy("block").applyInArrow(
        sum_counts, "word string, n long"
    )


def look_up_words(
    chunks: DataFrame, lookup_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Look up each ``word`` of the materialized ``chunks`` in ``lookup_df``.

    Returns packed rows keyed by ``chunk``. The ``columns`` must hold integers. Use
    ``get_lookup_values`` to decode them from the rows of one chunk.
    """
    n_blocks = _estimate_block_count(chunks, lookup_df.count())

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_rows(batches):
            word_lists, order, sizes = partition_words(
                unpack_words(chunk["words"])[0], n_blocks
            )
            word_lists = word_lists.append_column(
                "chunk", pa.repeat(chunk["chunk"][0], len(word_lists))
            )
            yield word_lists.append_column(
                "places", encode_binary_lists(order.astype(np.int32), sizes)
            )

    def look_up_block(word_lists: pa.Table, lookup_table: pa.Table) -> pa.Table:
        (words, sizes), results = unpack_words(word_lists["words"]), word_lists.select(
            ["chunk", "places"]
        )
        row_indices = pc.index_in(words, lookup_table["word"].cast(pa.string()))
        for name in columns:
            values = (
                lookup_table[name]
                .cast(pa.int64())
                .take(row_indices)
                .fill_null(0)
                .to_numpy()
            )
            results = results.append_column(name, encode_binary_lists(values, sizes))
        return results

    non_empty_chunks = chunks.filter(F.col("n_words") > 0).select("chunk", "words")
    requests = non_empty_chunks.mapInArrow(
        build_requests, "block int, words binary, chunk long, places binary"
    )
    block = (
        (F.crc32(F.col("word").cast("binary")) % n_blocks).cast("int").alias("block")
    )
    cogrouped = requests.groupBy("block").cogroup(
        lookup_df.select(block, "word", *columns).groupBy("block")
    )
    value_schema = ", ".join(f"{name} binary" for name in columns)
    return cogrouped.applyInArrow(
        look_up_block, f"chunk long, places binary, {value_schema}"
    )


def get_lookup_values(results: pa.Table, column: str) -> np.ndarray:
    """Return the looked-up ``column`` value for each word of a chunk, or 0 if it had no match."""
    indices = decode_binary_lists(results["places"], np.int32)[0]
    values = np.empty(len(indices), np.int64)
    values[indices] = decode_binary_lists(results[column], np.int64)[0]
    return values


def partition_words(
    words: pa.Array, n_blocks: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Hash-partition the words into blocks.

    Returns the packed ``words`` of each non-empty ``block``, the words' original indices, and the
    size of each of those blocks.
    """
    hashes = map(zlib.crc32, words.cast(pa.binary()).to_numpy(zero_copy_only=False))
    block_ids = (np.fromiter(hashes, np.int64) % n_blocks).astype(
        np.min_scalar_type(n_blocks)
    )
    order = np.argsort(block_ids, kind="stable")
    sizes = np.bincount(block_ids)
    non_empty_blocks = np.flatnonzero(sizes).astype(np.int32)
    columns = {
        "block": non_empty_blocks,
        "words": _pack_words(words.take(order), sizes[non_empty_blocks]),
    }
    return pa.record_batch(columns), order, sizes[non_empty_blocks]


def build_word_columns(words: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """Build the ``n_words`` and packed ``words`` columns for one chunk."""
    size = np.array([len(words)], np.int64)
    return {"n_words": size, "words": _pack_words(words, size)}


def unpack_words(packed: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and the length of each packed list. Lists must be non-empty."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    word_lists = pc.split_pattern(packed, _SEPARATOR)
    return word_lists.flatten().cast(pa.string()), list_lengths(word_lists)


def pack_tokens(tokens: np.ndarray) -> bytes:
    """Pack token ids into two bytes each, plus as many bit planes as the largest id needs."""
    high_bits = range(_LOW_BITS, int(tokens.max()).bit_length())
    bit_planes = (np.packbits(tokens & (1 << bit) > 0) for bit in high_bits)
    return pack_arrays(tokens.astype(np.uint16), *bit_planes)


def unpack_tokens(data: bytes | pa.Buffer) -> np.ndarray:
    """Decode the token ids packed by ``pack_tokens``."""
    low_bits, *bit_planes = unpack_arrays(data)
    tokens = low_bits.astype(np.uint32)
    for bit, plane in enumerate(bit_planes, _LOW_BITS):
        tokens |= np.unpackbits(plane, count=len(low_bits)) * np.uint32(1 << bit)
    return tokens


def _pack_words(words: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(words.cast(pa.binary()), sizes), _SEPARATOR)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _estimate_block_count(chunks: DataFrame, n_extra_words: int = 0) -> int:
    n_chunk_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    return max(1, math.ceil((n_chunk_words + n_extra_words) / _BLOCK_WORDS))
