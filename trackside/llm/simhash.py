"""Group and remove near-duplicate documents by their SimHash fingerprints.

Exact duplicates share a fingerprint, so fingerprints are deduplicated before any comparison. The
``gray_index`` module finds edges between similar fingerprints, and the connected components of
that graph are the duplicate groups.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName
from trackside.llm.gray_index import find_near_duplicate_edges
from trackside.llm.text import null_to_empty
from trackside.primitives.graphs import connected_components
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import get_top_n_per_group
from trackside.workspace import materialize

_SEED = 42
_SHINGLES_PER_STEP = (1 << 16) - 1


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle
    is treated as a single shingle. Null text or text without words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
            )

    return fingerprint_udf(null_to_empty(text).cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest ``doc_id`` in the row's connected component. All texts without words form one
    group. Duplicate rows are preserved. A null ``doc_id`` is grouped like any other, but becomes
    the ``component_id`` only if the group has no other id. Other columns are ignored.
    """
    grouped = _with_duplicate_group(documents, shingle_words, max_distance)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return skew_safe_join(grouped, component_ids, "group").drop("group")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ``doc_id``, with all its columns.

    Null ids sort last. Ties on the id are broken by the smallest text hash.
    """
    row_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    grouped = _with_duplicate_group(documents, shingle_words, max_distance)
    canonical_keys = (
        grouped.groupBy("group")
        .agg(F.min(row_key).alias("identity"))
        .select("identity")
    )
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    # Deduplicate repeated rows before the shuffle.
    keyed_rows = rows.select(row_key.alias("identity"), "row")
    deduplicated = get_top_n_per_group(keyed_rows, ["identity"], ["identity"], 1)
    return deduplicated.join(canonical_keys, "identity", "left_semi").select("row.*")


def _with_duplicate_group(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Fingerprint each row and add ``group``, the smallest fingerprint in its component."""
    fingerprints = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    groups = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    joined = skew_safe_join(fingerprints, groups, "fingerprint", "left")
    return joined.withColumn("group", F.coalesce("group", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(itertools.islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )
