"""Compute the signatures defined in ``line_signatures`` on Arrow batches.

Spark interprets array functions one word at a time. This backend vectorizes splitting, hashing and
sorting over whole chunks, which uses less CPU but requires Python on the executors. Every line must
contain at least one word.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.arrays import (
    to_list_array,
    iter_chunks,
    list_lengths,
    lengths_to_offsets,
)
from trackside.llm.line_signatures import (
    HASH_BITS,
    SignatureBackend,
    compute_frequency_classes,
)

_CHUNK_BYTES = 2 << 20

# A token has an 8-bit frequency class above its hash. Higher sort key bits hold the line index.
_TOKEN_BITS = HASH_BITS + 8
_LINES_PER_SORT = 1 << 12


def _to_word_sets(lines: DataFrame) -> DataFrame:
    @F.arrow_udf("array<int>")
    def word_sets_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_compute_word_sets, iter_chunks(batches, _CHUNK_BYTES))

    return lines.withColumn("words", word_sets_udf("content")).drop("content")


def _to_signatures(
    word_sets: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    classes_df = compute_frequency_classes(word_sets, counter_bits)
    unshifted_classes = F.transform("classes", lambda x: F.shiftright(x, HASH_BITS))
    frequency_classes = np.array(
        classes_df.select(unshifted_classes).first()[0], np.uint8
    )

    @F.arrow_udf("size int, parity long, half_parity long, prefix array<long>")
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _LINES_PER_SORT):
                chunk = batch.slice(start, _LINES_PER_SORT)
                yield _compute_signatures(
                    chunk, frequency_classes, counter_bits, 1 - threshold
                )

    signatures_df = word_sets.withColumn("signature", signature_udf("words"))
    return signatures_df.select(*word_sets.drop("words").columns, "signature.*")


def _compute_word_sets(lines: pa.Array) -> pa.ListArray:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines))
    encoded = pc.dictionary_encode(words.flatten().cast(pa.binary()))
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, distinct_words), np.uint32, len(distinct_words)
    )
    # Deduplicate words within each line: one sort by (line, word) makes duplicates adjacent.
    line_keys = np.repeat(np.arange(len(lines)) << 32, list_lengths(words))
    keys = np.sort(line_keys | encoded.indices.to_numpy())
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return to_list_array(
        hashes.view(np.int32)[keys & 0xFFFFFFFF], np.bincount(keys >> 32)
    )


def _compute_signatures(
    word_sets: pa.ListArray,
    frequency_classes: np.ndarray,
    counter_bits: int,
    max_distance: Fraction,
) -> pa.StructArray:
    words = word_sets.flatten().to_numpy()
    sizes = list_lengths(word_sets).astype(np.int64)
    word_classes = frequency_classes[
        words.view(np.uint32) >> (HASH_BITS - counter_bits)
    ].astype(np.int64)
    line_keys = np.repeat(np.arange(len(word_sets)) << _TOKEN_BITS, sizes)
    sorted_keys = np.sort(line_keys + (word_classes << HASH_BITS) + words)

    starts = lengths_to_offsets(sizes)[:-1]
    bit_masks = np.int64(1) << (words & 63)
    prefix_lengths = sizes * max_distance.numerator // max_distance.denominator + 1
    in_prefix = np.arange(len(words)) < np.repeat(starts + prefix_lengths, sizes)
    fields = {
        "size": sizes.astype(np.int32),
        "parity": np.bitwise_xor.reduceat(bit_masks, starts),
        "half_parity": np.bitwise_xor.reduceat(bit_masks * (words < 0), starts),
        "prefix": to_list_array(
            sorted_keys[in_prefix] & ((1 << _TOKEN_BITS) - 1), prefix_lengths
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


ARROW_BACKEND = SignatureBackend(_to_word_sets, _to_signatures)
