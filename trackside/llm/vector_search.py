"""Exact top-k inner-product search over vector-approximation files (Weber et al., 1998).

Vectors are hash-partitioned into blocks. Each block quantizes its vectors on a grid and stores the
cell of each. A query first scans the cells to get lower and upper bounds on every vector's score.
It then scores exact vectors, highest bound first, and stops once no bound can beat its k-th result.
Query blocks are cross-joined with vector blocks and searched in separate tasks, and only each
block's top k results are merged.

Components are integers, so scores and ties are the same on every machine.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName
from trackside.llm.arrays import list_lengths
from trackside.primitives.ordered import get_top_n_per_group
from trackside.workspace import materialize

_BOUNDS_PER_STEP = 1 << 20
_READS_PER_STEP = 32
_BLOCK_SCHEMA = "block int, ids array<long>, width int, vectors binary"


@dataclass(frozen=True)
class ApproximationFile:
    """A vector index with one row per ``block``.

    Each row holds the block's ``ids``, exact ``vectors``, grid ``marks`` (origin and step per
    dimension) and quantized ``cells``.
    """

    blocks: DataFrame
    n_blocks: int


def to_fixed_point(vector: ColumnOrName, scale: int = 1024) -> Column:
    """Convert each component x to the integer ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or has a squared norm
    that would overflow a long.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    return F.when(
        squared_norm_bound < 2.0**63, F.transform(scaled, lambda x: F.floor(x))
    )


def build_approximation_file(
    vectors: DataFrame, cell_bits: int = 6, block_rows: int = 8192
) -> ApproximationFile:
    """Index rows of ``vec_id`` and an integer ``vector``, using ``cell_bits`` bits per component.

    Duplicate rows and rows with a null in either column are dropped.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("cell_bits must lie between 1 and 8")

    def quantize_block(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        matrix = _as_matrix(rows["vector"].combine_chunks())
        origin = matrix.min(axis=0)
        step = (matrix.max(axis=0) - origin >> cell_bits) + 1
        cells = ((matrix - origin) // step).astype(np.uint8)
        grid = {
            "marks": [np.stack([origin, step]).tobytes()],
            "cells": [cells.tobytes()],
        }
        return pa.table(_build_block_row(key, rows, matrix) | grid)

    partitioned, n_blocks = _partition_vectors(vectors, block_rows)
    schema = f"{_BLOCK_SCHEMA}, marks binary, cells binary"
    return ApproximationFile(
        partitioned.groupBy("block").applyInArrow(quantize_block, schema), n_blocks
    )


def search_top_k(
    index: ApproximationFile,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query.

    ``queries`` has the same columns as the indexed vectors and is cleaned the same way. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    Shorter vectors are zero-padded. Different queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def pack_block(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return pa.table(
            _build_block_row(key, rows, _as_matrix(rows["vector"].combine_chunks()))
        )

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, index_block in zip(batch["asked"], batch["stored"]):
                yield from _search_block(query_block, index_block, k, skip_own_id)

    def replicate(blocks: DataFrame, name: str, n_replicas: int) -> DataFrame:
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        return blocks.select("block", replica_id, F.struct("*").alias(name))

    partitioned, n_query_blocks = _partition_vectors(queries, block_rows)
    query_blocks = replicate(
        partitioned.groupBy("block").applyInArrow(pack_block, _BLOCK_SCHEMA),
        "asked",
        index.n_blocks,
    )
    index_blocks = replicate(index.blocks, "stored", n_query_blocks).toDF(
        "block", "query_block", "stored"
    )
    block_pairs = query_blocks.toDF("query_block", "block", "asked").join(
        index_blocks, ["query_block", "block"]
    )
    candidates = block_pairs.mapInArrow(
        search_block_pairs, "query_id long, vec_id long, score long"
    )
    top_k = get_top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _partition_vectors(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Hash-partition the distinct non-null rows into blocks of about ``block_rows`` rows.

    Returns the rows with a ``block`` column, and the number of blocks.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    rows = materialize(rows.distinct(), "vectors").dropna()
    n_blocks = max(1, math.ceil(rows.count() / block_rows))
    return (
        rows.withColumn("block", F.pmod(F.hash("vec_id", "vector"), F.lit(n_blocks))),
        n_blocks,
    )


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_block_row(
    key: tuple[pa.Scalar], rows: pa.Table, matrix: np.ndarray
) -> dict[str, list]:
    return {
        "block": [key[0]],
        "ids": [rows["vec_id"].to_numpy()],
        "width": [np.int32(matrix.shape[1])],
        "vectors": [matrix.tobytes()],
    }


def _search_block(
    query_block: pa.StructScalar,
    index_block: pa.StructScalar,
    k: int,
    skip_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    width = min(query_block["width"].as_py(), index_block["width"].as_py())

    def read_matrix(block: pa.StructScalar, name: str, dtype: type) -> np.ndarray:
        values = np.frombuffer(block[name].as_buffer(), dtype)
        return values.reshape(-1, block["width"].as_py())[:, :width]

    query_ids = query_block["ids"].values.to_numpy()
    queries = read_matrix(query_block, "vectors", np.int64)
    ids = index_block["ids"].values.to_numpy()
    vectors = read_matrix(index_block, "vectors", np.int64)
    origin, step = read_matrix(index_block, "marks", np.int64)
    centres = (
        origin + read_matrix(index_block, "cells", np.uint8) * step + (step - 1) / 2
    )
    # Maximum distance of a component from its cell's centre, plus a floating-point tolerance.
    radius = (step - 1) / 2 + 1e-9 * np.abs(centres).max(axis=0)

    batch_size = max(1, _BOUNDS_PER_STEP // len(ids))
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_queries = queries[start : start + batch_size]
        results = []
        for query_id, query, estimates in zip(
            batch_ids, batch_queries, batch_queries @ centres.T
        ):
            rows = (
                np.flatnonzero(ids != query_id) if skip_own_id else np.arange(len(ids))
            )
            rows, scores = _rerank_candidates(
                query, rows, estimates, np.abs(query) @ radius, ids, vectors, k
            )
            results.append((np.full(len(rows), query_id), ids[rows], scores))
        columns = [np.concatenate(column) for column in zip(*results)]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _rerank_candidates(
    query: np.ndarray,
    candidates: np.ndarray,
    estimates: np.ndarray,
    max_error: float,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices among ``candidates``, and their exact scores.

    Each exact score must be within ``max_error`` of its value in ``estimates``.
    """
    if len(candidates) > k:
        candidate_estimates = estimates[candidates]
        candidates = candidates[
            candidate_estimates + max_error
            >= np.partition(candidate_estimates, -k)[-k] - max_error
        ]
    pending = candidates[np.argsort(-estimates[candidates])]
    top_k = candidates[:0]
    scores = np.empty(0, np.int64)
    batch_size = max(k, _READS_PER_STEP)
    while len(pending) and (
        len(top_k) < k or estimates[pending[0]] + max_error >= scores[-1]
    ):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
        top_k = np.append(top_k, batch)
        scores = np.append(scores, vectors[batch] @ query)
        order = np.lexsort((ids[top_k], -scores))[:k]
        top_k, scores = top_k[order], scores[order]
    return top_k, scores
