"""Find near-duplicate 64-bit fingerprints by Hamming distance with a Gray-order hierarchical index.

Neighbours in Gray order share most of their leading bits. The index sorts fingerprints in that
order and builds a tree over them. Each node stores a ``mask`` of the bits common to its subtree and
their values as a ``pattern``. The search traverses node pairs top-down and prunes a pair's subtrees
once their masked patterns differ by more than the maximum distance (Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

The upper levels are a DataFrame traversed with joins. Its leaves are fixed-size blocks of
fingerprints that tasks search with NumPy, so a dense near-duplicate cluster is spread across tasks.

Fingerprints within distance d match exactly on at least one of d + 1 segments. The index is
therefore built once per segment, with the bits rotated so that this segment comes first and any
mismatch in it prunes the pair immediately. This keeps the number of comparisons per block from
growing with the corpus.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.primitives.ordered import Ordering, with_position
from trackside.workspace import materialize

_FAN_OUT = 64
_PAIRS_PER_STEP = 1 << 16


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 4096
) -> DataFrame:
    """Return ``(source, target)`` edges that connect near-duplicate ``fingerprint`` values.

    Two fingerprints are in the same connected component if and only if there is a path between them
    with a Hamming distance of at most ``max_distance`` at each step. Redundant edges are omitted.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    segment_bits = 64 // (max_distance + 1)
    blocks = materialize(
        _build_sorted_blocks(fingerprints, max_distance, segment_bits, block_size),
        "gray-blocks",
    )
    ordering = Ordering(["turn"], ["block"], F.shiftright("block", 16))
    nodes = with_position(blocks.drop("members"), ordering)
    nodes = materialize(nodes.withColumn("node", F.col("position") - 1), "gray-nodes")

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, left_block, right_block in zip(
                batch["turn"].to_pylist(), batch["own"], batch["other"]
            ):
                segment_mask = ((1 << segment_bits) - 1) << (
                    64 - segment_bits - rotation
                )
                members = (
                    block.values.to_numpy().view(np.uint64)
                    for block in (left_block, right_block)
                )
                endpoints = _link_blocks(
                    *members, np.uint64(segment_mask), max_distance
                )
                yield pa.record_batch(
                    [column.view(np.int64) for column in endpoints],
                    ["source", "target"],
                )

    members = blocks.select("turn", "block", "members")
    return (
        _find_candidate_block_pairs(nodes, max_distance, segment_bits)
        .join(members.toDF("turn", "left", "own"), ["turn", "left"])
        .join(members.toDF("turn", "right", "other"), ["turn", "right"])
        .select("turn", "own", "other")
        .mapInArrow(search_block_pairs, "source long, target long")
    )


def _rotate_left(bits: Column, rotation: Column) -> Column:
    """Rotate a 64-bit value left by ``rotation`` bits."""
    wrapped = F.call_function("shiftrightunsigned", bits, 64 - rotation)
    return F.call_function("shiftleft", bits, rotation).bitwiseOR(wrapped)


def _build_sorted_blocks(
    fingerprints: DataFrame, max_distance: int, segment_bits: int, block_size: int
) -> DataFrame:
    """Split the distinct fingerprints into ascending Gray-order blocks per rotation (``turn``)."""
    rotations = F.lit([segment * segment_bits for segment in range(max_distance + 1)])
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("turn", F.explode(rotations))
    )
    entries = entries.withColumn(
        "rank", _rotate_left(F.col("fingerprint"), F.col("turn"))
    )
    # Convert the Gray code to its rank: each rank bit is the XOR of the code bits at or above it.
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        entries = entries.withColumn("rank", prefix_xor)

    # The entries are distinct and sorted, so block ids are deterministic across task retries.
    bits_and = F.bit_and("fingerprint")
    bits_or = F.bit_or("fingerprint")
    return (
        entries.repartitionByRange("turn", "rank")
        .sortWithinPartitions("turn", "rank")
        .withColumn("block", F.expr(f"monotonically_increasing_id() DIV {block_size}"))
        .groupBy("turn", "block")
        .agg(
            F.bitwise_not(bits_and.bitwiseXOR(bits_or)).alias("mask"),
            bits_and.alias("pattern"),
            F.sort_array(F.collect_list(F.struct("rank", "fingerprint"))).alias(
                "members"
            ),
        )
        .withColumn("members", F.col("members.fingerprint"))
    )


def _find_candidate_block_pairs(
    nodes: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Traverse the upper levels to find candidate ``(turn, left, right)`` block pairs."""
    max_blocks = nodes.select(F.max("node") + 1).first()[0] or 1
    height = max(1, math.ceil((max_blocks - 1).bit_length() / math.log2(_FAN_OUT)))

    common_mask = F.col("a.mask").bitwiseAND(F.col("b.mask"))
    diff_bits = (
        F.col("a.pattern").bitwiseXOR(F.col("b.pattern")).bitwiseAND(common_mask)
    )
    segment_diff = F.shiftrightunsigned(
        _rotate_left(diff_bits, F.col("turn")), 64 - segment_bits
    )
    is_candidate = (F.col("a.id") <= F.col("b.id")) & (segment_diff == 0)
    is_candidate &= F.bit_count(diff_bits) <= max_distance

    pairs = (
        nodes.filter("node = 0")
        .select("turn", "node", "node")
        .toDF("turn", "left", "right")
    )
    for level in reversed(range(height)):
        children = _get_nodes_at_level(nodes, level)
        pairs = (
            pairs.join(children.toDF("turn", "left", "a"), ["turn", "left"])
            .join(children.toDF("turn", "right", "b"), ["turn", "right"])
            .filter(is_candidate)
            .select("turn", F.col("a.id").alias("left"), F.col("b.id").alias("right"))
        )
    return pairs


def _get_nodes_at_level(nodes: DataFrame, level: int) -> DataFrame:
    """Return the rotation, parent id and node struct of each node at ``level`` (0 for blocks)."""
    id_col = "block"
    if level:
        id_col, bits_and = "node", F.bit_and("pattern")
        common_mask = F.bit_and("mask").bitwiseAND(
            F.bitwise_not(bits_and.bitwiseXOR(F.bit_or("pattern")))
        )
        grouped = nodes.groupBy(
            "turn", F.expr(f"node DIV {_FAN_OUT**level}").alias("node")
        )
        nodes = grouped.agg(common_mask.alias("mask"), bits_and.alias("pattern"))
    node_struct = F.struct(F.col(id_col).alias("id"), "mask", "pattern")
    return nodes.select("turn", F.expr(f"node DIV {_FAN_OUT}"), node_struct)


def _link_blocks(
    left_block: np.ndarray,
    right_block: np.ndarray,
    segment_mask: np.uint64,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on cross-block matches and link each fingerprint to its component minimum."""
    near_pairs = _iter_near_pairs(left_block, right_block, segment_mask, max_distance)
    values, inverse = np.unique(
        np.concatenate([left_block, right_block]), return_inverse=True
    )
    roots = np.arange(len(values))
    for left, right in near_pairs:
        left = inverse[left]
        right = inverse[len(left_block) + right]
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(values))
    return values[has_parent], values[roots[has_parent]]


def _iter_near_pairs(
    left_block: np.ndarray,
    right_block: np.ndarray,
    segment_mask: np.uint64,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield near-duplicate index pairs by traversing the blocks' binary trees in bounded batches."""
    height = max(1, (max(len(left_block), len(right_block)) - 1).bit_length())
    left_tree = _build_tree_levels(left_block, height)
    right_tree = _build_tree_levels(right_block, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left, right = stack.pop()
        if not level:
            in_bounds = (left < len(left_block)) & (right < len(right_block))
            yield left[in_bounds], right[in_bounds]
            continue
        left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
        left_masks, left_patterns = left_tree[level - 1]
        right_masks, right_patterns = right_tree[level - 1]
        diff_bits = (
            (left_patterns[left] ^ right_patterns[right])
            & left_masks[left]
            & right_masks[right]
        )
        is_candidate = (diff_bits & segment_mask == 0) & (
            np.bitwise_count(diff_bits) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        for start in range(0, len(left), _PAIRS_PER_STEP):
            batch_slice = slice(start, start + _PAIRS_PER_STEP)
            stack.append((level - 1, left[batch_slice], right[batch_slice]))


def _build_tree_levels(
    members: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the masks and patterns of each tree level, from the leaves up, excluding the root."""
    patterns = np.pad(members, (0, (1 << height) - len(members)), mode="edge")
    masks = ~np.zeros_like(patterns)
    levels = []
    for _ in range(height):
        levels.append((masks, patterns))
        masks = masks[::2] & masks[1::2] & ~(patterns[::2] ^ patterns[1::2])
        patterns = patterns[::2]
    return levels
