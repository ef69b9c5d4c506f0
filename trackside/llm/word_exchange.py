"""Distributed exchange clustering of a full vocabulary (after Uszkoreit and Brants, 2008).

Bigrams are read from chunks of token ids, and words are hash-partitioned into blocks. Each block
stores the contexts of its words: their neighbour counts by class. In each step, the blocks choose
class moves and send them to the chunks, the chunks compute count deltas for the neighbours of the
moved words, and the blocks apply those deltas to their contexts. However frequent a word is, a
chunk sends at most two counts per class for it. Only the class bigram matrix is collected to the
driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from trackside.llm.arrays import (
    to_list_array,
    encode_binary_lists,
    decode_binary_lists,
    lengths_to_offsets,
    pack_arrays,
    unpack_arrays,
)
from trackside.llm.exchange import Contexts, find_best_moves, log_likelihood
from trackside.llm.token_chunks import (
    partition_words,
    pack_tokens,
    read_chunks,
    unpack_tokens,
    unpack_words,
)
from trackside.schemas import BINARY, INT, LONG, build_schema
from trackside.workspace import IterationCheckpoint, materialize

_BLOCK_TOKENS = 4 << 20
_BLOCK_CELLS = 4 << 20
_SEED_WORDS = 2048
# Counts are stored in one byte each. The few at or above this value go in an overflow array.
_LARGE_COUNT = 255

_MOVES_SCHEMA = build_schema(block=INT, chunk=LONG, old=BINARY, new=BINARY)
_CHANGES_SCHEMA = build_schema(
    block=INT, chunk=LONG, new=BINARY, keys=BINARY, changes=BINARY
)
_BLOCKS_SCHEMA = build_schema(
    block=INT, classes=BINARY, routes=BINARY, contexts=BINARY, pairs=ArrayType(LONG)
)


@dataclass(frozen=True)
class _Block:
    """The current classes, initial classes (``start``) and contexts of a block's words.

    Chunk ``chunks[i]`` contains ``sizes[i]`` of the block's words. ``places`` holds the indices of
    those words within the block, concatenated in chunk order.
    """

    number: int
    classes: np.ndarray
    start: np.ndarray
    chunks: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    contexts: Contexts

    @classmethod
    def from_row(cls, rows: pa.Table | pa.RecordBatch, row: int = 0) -> "_Block":
        classes, routes, (lengths, cells, capped_counts, overflow_counts) = (
            unpack_arrays(rows[name][row].as_buffer())
            for name in ("classes", "routes", "contexts")
        )
        counts = capped_counts.astype(np.int64)
        counts[capped_counts == _LARGE_COUNT] = overflow_counts
        return cls(
            rows["block"][row].as_py(),
            *classes,
            *routes,
            Contexts(lengths, cells, counts)
        )

    def to_row(self, n_classes: int) -> pa.Table:
        (lengths, cells, counts), width = self.contexts, 2 * n_classes + 1
        keys = np.repeat(self.classes.astype(np.int64) * width, lengths) + cells
        class_contexts = (
            np.bincount(keys, counts, n_classes * width)
            .reshape(-1, width)
            .astype(np.int64)
        )
        pairs = (class_contexts[:, :n_classes] + np.diag(class_contexts[:, -1])).ravel()
        capped_counts = np.minimum(counts, _LARGE_COUNT)
        overflow_counts = counts[counts >= _LARGE_COUNT]
        columns = {
            "block": [self.number],
            "classes": [pack_arrays(self.classes, self.start)],
            "routes": [pack_arrays(self.chunks, self.sizes, self.places)],
            "contexts": [pack_arrays(lengths, cells, capped_counts, overflow_counts)],
            "pairs": to_list_array(pairs, np.array([len(pairs)])),
        }
        return pa.table(columns, to_arrow_schema(_BLOCKS_SCHEMA))


def estimate_block_count(n_tokens: int, n_words: int, n_classes: int) -> int:
    """Estimate the number of blocks needed for each one's incoming and stored counts to fit a task."""
    blocks_for_contexts = n_words * (2 * n_classes + 1) / _BLOCK_CELLS
    return math.ceil(max(1, n_tokens / _BLOCK_TOKENS, blocks_for_contexts))


def partition_chunk_words(chunks: DataFrame, n_blocks: int) -> DataFrame:
    """Hash-partition each ``chunk``'s words into one entry of ``lists`` per block.

    ``chunks`` is the output of ``encode_tokens``. The ``tokens`` are remapped to indices into the
    concatenated lists. Materialize the result to make the chunk ids stable.
    """

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_chunk(words, tokens, n_blocks)
            for words, tokens in read_chunks(batches)
        )

    partitioned = chunks.select("words", "tokens").mapInArrow(
        partition_batches,
        "tokens binary, lists array<struct<block: int, words: binary>>",
    )
    return partitioned.withColumn("chunk", F.monotonically_increasing_id())


def cluster_words(
    chunks: DataFrame,
    init_classes: Callable[[pa.Array], np.ndarray],
    n_classes: int,
    n_blocks: int,
    max_sweeps: int = 10,
    min_gain: float = 1e-3,
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Cluster the vocabulary into word classes.

    Returns the count ``n`` and ``word_class`` of every ``word``, the class bigram count matrix, and
    the same matrix with singletons (words seen only once) reset to their initial classes.
    ``chunks`` is the materialized output of ``partition_chunk_words``. Bigrams wrap around, so a
    chunk's first token follows its last. Class 0 is frozen: no word moves into or out of it.

    Each sweep visits every word once, in two random batches. Simultaneous moves can conflict, so a
    batch that lowers the likelihood is rolled back, split in half and retried. The search stops
    when a sweep gains less than ``min_gain`` nats per token.
    """

    def build_initial_row(word_lists: pa.Table) -> pa.Table:
        return _init_block(word_lists.sort_by("chunk"), init_classes).to_row(n_classes)

    def reset_singletons(block: _Block) -> np.ndarray:
        return np.where(
            block.contexts.totals(n_classes) == 1, block.start, block.classes
        )

    def build_word_rows(word_lists: pa.Table, block_row: pa.Table) -> pa.Table:
        block = _Block.from_row(block_row)
        words = unpack_words(word_lists["words"])[0].unique().sort()
        counts = block.contexts.totals(n_classes)
        classes = block.classes.astype(np.int32)
        return pa.table([words, counts, classes], ["word", "n", "word_class"])

    run_step = partial(_run_exchange_step, chunks.select("chunk", "tokens"), n_classes)
    lists_by_block = chunks.select("chunk", F.inline("lists")).groupBy("block")
    checkpoint, trial_checkpoint = (
        IterationCheckpoint(chunks.sparkSession, "word-classes") for _ in range(2)
    )
    blocks = trial_checkpoint.save(
        lists_by_block.applyInArrow(build_initial_row, _BLOCKS_SCHEMA)
    )
    blocks = checkpoint.save(run_step(blocks, lambda block: block.start))
    pairs = _count_class_bigrams(blocks, n_classes)

    for sweep in range(max_sweeps):
        prev_log_likelihood = log_likelihood(pairs)
        pending_ranges = [(0.5, 1.0), (0.0, 0.5)]
        while pending_ranges:
            low, high = pending_ranges.pop()
            trial_blocks = trial_checkpoint.save(
                run_step(
                    blocks,
                    partial(_reassign_classes, n_blocks, pairs, sweep, low, high),
                )
            )
            trial_pairs = _count_class_bigrams(trial_blocks, n_classes)
            if log_likelihood(trial_pairs) >= log_likelihood(pairs):
                blocks, pairs, checkpoint, trial_checkpoint = (
                    trial_blocks,
                    trial_pairs,
                    trial_checkpoint,
                    checkpoint,
                )
            else:
                pending_ranges += [((low + high) / 2, high), (low, (low + high) / 2)]
        if log_likelihood(pairs) - prev_log_likelihood <= min_gain * pairs.sum():
            break

    reset_blocks = trial_checkpoint.save(
        run_step(blocks, reset_singletons).select("pairs")
    )
    cogrouped = lists_by_block.cogroup(blocks.drop("pairs").groupBy("block"))
    words = cogrouped.applyInArrow(
        build_word_rows, "word string, n long, word_class int"
    )
    return (
        materialize(words, "classed-words"),
        pairs,
        _count_class_bigrams(reset_blocks, n_classes),
    )


def _partition_chunk(
    words: pa.Array, tokens: np.ndarray, n_blocks: int
) -> pa.RecordBatch:
    word_lists, order, _ = partition_words(words, n_blocks)
    new_indices = np.empty(len(order), np.uint32)
    new_indices[order] = np.arange(len(order))
    lists_column = to_list_array(
        word_lists.to_struct_array(), np.array([len(word_lists)])
    )
    return pa.record_batch(
        {"tokens": [pack_tokens(new_indices.take(tokens))], "lists": lists_column}
    )


def _init_block(
    word_lists: pa.Table, init_classes: Callable[[pa.Array], np.ndarray]
) -> _Block:
    """Build a block with empty contexts from the chunks' word lists."""
    all_words, sizes = unpack_words(word_lists["words"])
    words = all_words.unique().sort()
    empty_array = np.zeros(0, np.int64)
    routes = (
        word_lists["chunk"].to_numpy(),
        sizes,
        pc.index_in(all_words, words).to_numpy(),
    )
    classes = init_classes(words)
    empty_contexts = Contexts(np.zeros(len(words), np.int64), empty_array, empty_array)
    return _Block(
        word_lists["block"][0].as_py(), classes, classes, *routes, empty_contexts
    )


def _run_exchange_step(
    chunks: DataFrame,
    n_classes: int,
    blocks: DataFrame,
    assign_classes: Callable[[_Block], np.ndarray],
) -> DataFrame:
    """Apply ``assign_classes`` to each block and update the contexts to match the new classes."""

    def emit_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block.from_row(batch, row)
                yield _build_move_messages(block, assign_classes(block), n_classes)

    def compute_deltas(chunk: pa.Table, moves: pa.Table) -> pa.Table:
        return _count_context_changes(chunk, moves.sort_by("block"), n_classes)

    def apply_deltas(block_row: pa.Table, updates: pa.Table) -> pa.Table:
        block = _apply_context_changes(
            _Block.from_row(block_row), updates.sort_by("chunk"), n_classes
        )
        return block.to_row(n_classes)

    blocks = blocks.drop("pairs")
    moves = blocks.mapInArrow(emit_moves, _MOVES_SCHEMA).groupBy("chunk")
    updates = (
        chunks.groupBy("chunk")
        .cogroup(moves)
        .applyInArrow(compute_deltas, _CHANGES_SCHEMA)
    )
    cogrouped = blocks.groupBy("block").cogroup(updates.groupBy("block"))
    return cogrouped.applyInArrow(apply_deltas, _BLOCKS_SCHEMA)


def _reassign_classes(
    n_blocks: int, pairs: np.ndarray, sweep: int, low: float, high: float, block: _Block
) -> np.ndarray:
    """Return the classes after moving the words whose random draw this sweep is in ``[low, high)``."""
    classes = block.classes.astype(np.int64)
    rng = np.random.default_rng([sweep, block.number])
    draws = rng.random(len(classes))
    selected = (low <= draws) & (draws < high)
    if selected.any():
        # Seed words come from one slice of one block, so a small class gets at most one per step.
        seed_offset = rng.choice(range(0, selected.sum(), _SEED_WORDS))
        seed_mask = np.zeros(selected.sum(), bool)
        seed_mask[seed_offset : seed_offset + _SEED_WORDS] = (
            block.number == sweep % n_blocks
        )
        contexts = block.contexts.of_words(selected)
        classes[selected] = find_best_moves(
            contexts, classes[selected], pairs, seed_mask
        )[0]
    return classes


def _build_move_messages(
    block: _Block, new_classes: np.ndarray, n_classes: int
) -> pa.RecordBatch:
    """Build one message per chunk with the old and new classes of its words.

    The old classes are empty if no contexts have been counted yet.
    """

    def encode_per_chunk(classes: np.ndarray) -> pa.Array:
        return encode_binary_lists(
            classes.astype(np.min_scalar_type(n_classes)).take(block.places),
            block.sizes,
        )

    n_chunks = len(block.chunks)
    has_contexts = len(block.contexts.cells) > 0
    columns = {
        "block": np.full(n_chunks, block.number, np.int32),
        "chunk": block.chunks.astype(np.int64),
        "old": (
            encode_per_chunk(block.classes)
            if has_contexts
            else pa.repeat(b"", n_chunks)
        ),
        "new": encode_per_chunk(new_classes),
    }
    return pa.record_batch(columns)


def _count_context_changes(
    chunk: pa.Table, moves: pa.Table, n_classes: int
) -> pa.Table:
    """Return one row per block with the context count deltas for its words in this chunk."""
    class_dtype = np.min_scalar_type(n_classes)
    width = 2 * n_classes + 1
    (old_classes, _), (new_classes, sizes) = (
        decode_binary_lists(moves[name], class_dtype) for name in ("old", "new")
    )
    tokens = unpack_tokens(chunk["tokens"][0].as_buffer())
    keys, deltas = compute_context_changes(
        tokens, old_classes if len(old_classes) else None, new_classes, n_classes
    )
    block_offsets = (lengths_to_offsets(sizes) * width).astype(keys.dtype)
    lengths = np.diff(np.searchsorted(keys, block_offsets))
    keys = (keys - np.repeat(block_offsets[:-1], lengths)).astype(np.uint32)
    updates = moves.drop_columns("old").append_column(
        "keys", encode_binary_lists(keys, lengths)
    )
    return updates.append_column(
        "changes", encode_binary_lists(deltas.astype(np.int32), lengths)
    )


def compute_context_changes(
    tokens: np.ndarray,
    old_classes: np.ndarray | None,
    new_classes: np.ndarray,
    n_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the context count deltas from assigning ``new_classes`` to the words of ``tokens``.

    Returns sorted keys and their deltas. The keys are indices into the flattened word-by-context
    matrix. Only tokens adjacent to a moved word are counted. If ``old_classes`` is None, all
    contexts are counted from scratch.
    """
    width = 2 * n_classes + 1
    key_dtype = np.promote_types(
        np.min_scalar_type(len(new_classes) * width), np.uint32
    )
    if old_classes is None:
        right = tokens.astype(key_dtype)
        left = np.roll(right, 1)
        words_differ = left != right
        successor_keys = left * width + np.where(
            words_differ, new_classes.take(right), key_dtype.type(width - 1)
        )
        predecessor_keys = (right * width + n_classes + new_classes.take(left))[
            words_differ
        ]
        return np.unique(
            np.concatenate([successor_keys, predecessor_keys]), return_counts=True
        )

    positions = np.flatnonzero((old_classes != new_classes).take(tokens))
    moved = np.tile(tokens[positions], 2)
    neighbours = tokens.take(
        np.concatenate([positions - 1, positions + 1]), mode="wrap"
    )
    offsets = neighbours.astype(key_dtype) * width
    words_differ = neighbours != moved
    offsets[len(positions) :] += n_classes
    offsets = offsets[words_differ]
    moved = moved[words_differ]
    new_keys, increments = np.unique(
        offsets + new_classes.take(moved), return_counts=True
    )
    old_keys, decrements = np.unique(
        offsets + old_classes.take(moved), return_counts=True
    )
    return _sum_by_key(
        np.concatenate([new_keys, old_keys]), np.concatenate([increments, -decrements])
    )


def _apply_context_changes(block: _Block, updates: pa.Table, n_classes: int) -> _Block:
    """Return the block after applying ``updates`` from all its chunks, sorted by chunk."""
    (lengths, cells, counts), width = block.contexts, 2 * n_classes + 1
    classes = np.zeros(len(lengths), np.min_scalar_type(n_classes))
    classes[block.places] = decode_binary_lists(updates["new"], classes.dtype)[0]
    keys, n_keys = decode_binary_lists(updates["keys"], np.uint32)
    list_indices, changed_cells = np.divmod(keys, width)
    word_indices = block.places.take(
        list_indices + np.repeat(lengths_to_offsets(block.sizes)[:-1], n_keys)
    )
    row_offsets = np.arange(len(classes)) * width
    keys, counts = _sum_by_key(
        np.concatenate(
            [
                np.repeat(row_offsets, lengths) + cells,
                row_offsets.take(word_indices) + changed_cells,
            ]
        ),
        np.concatenate([counts, decode_binary_lists(updates["changes"], np.int32)[0]]),
    )
    lengths = np.diff(np.searchsorted(keys, row_offsets), append=len(keys))
    contexts = Contexts(lengths, keys - np.repeat(row_offsets, lengths), counts)
    return replace(block, classes=classes, contexts=contexts)


def _count_class_bigrams(blocks: DataFrame, n_classes: int) -> np.ndarray:
    sums = blocks.select(F.posexplode("pairs")).groupBy("pos").sum("col").toArrow()
    pairs = np.bincount(*(column.to_numpy() for column in sums.columns), n_classes**2)
    return pairs.reshape(n_classes, n_classes).astype(float)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts by key, and return the sorted keys and sums, omitting zero sums."""
    # The keys arrive in sorted runs, so a stable sort only has to merge them.
    order = np.argsort(keys, kind="stable")
    keys, is_last = keys.take(order), np.ones(len(keys), bool)
    is_last[:-1] = keys[:-1] != keys[1:]
    last_indices = np.flatnonzero(is_last)
    sums = np.diff(counts.take(order).cumsum().take(last_indices), prepend=0)
    is_nonzero = sums != 0
    return keys.take(last_indices[is_nonzero]), sums[is_nonzero]
