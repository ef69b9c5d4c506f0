"""Exchange clustering of a bigram count matrix (Kneser and Ney, 1993)."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from trackside.llm.arrays import lengths_to_offsets

# Gains below this fraction of the largest log-likelihood term are within floating-point error.
_ROUNDING_TOLERANCE = 1e-14
# A class is considered small if its size is below this fraction of the mean class size.
_SMALL_CLASS_THRESHOLD = 0.25
# Batch size chosen so that the per-word sums fit in the CPU cache.
_WORDS_PER_BATCH = 512


class Contexts(NamedTuple):
    """Sparse matrix of neighbour counts by class, with one row per word.

    A row holds the word's successor counts by class, then its predecessor counts by class (both
    excluding the word itself), and finally its self-loop count. ``cells`` holds the column indices
    (ascending within a row), ``counts`` the values, and ``lengths`` the number of entries per row.
    """

    lengths: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "Contexts":
        return cls(
            np.count_nonzero(matrix, axis=1), np.nonzero(matrix)[1], matrix[matrix != 0]
        )

    def of_words(self, row_mask: np.ndarray) -> "Contexts":
        """Return the rows selected by the boolean ``row_mask``."""
        entry_mask = np.repeat(row_mask, self.lengths)
        return Contexts(
            self.lengths[row_mask], self.cells[entry_mask], self.counts[entry_mask]
        )

    def totals(self, n_classes: int) -> np.ndarray:
        """Return the total occurrence count of each word."""
        is_successor = (self.cells < n_classes) | (self.cells == 2 * n_classes)
        return np.diff(
            lengths_to_offsets(self.counts * is_successor)[
                lengths_to_offsets(self.lengths)
            ]
        )


def fit_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int = 10, min_gain: float = 1e-3
) -> np.ndarray:
    """Cluster the rows of the square ``bigrams`` matrix to maximize class bigram likelihood.

    Each sweep greedily reassigns every row to the class with the largest likelihood gain, so the
    likelihood never decreases. Iteration stops when a sweep gains less than ``min_gain`` nats per
    token. Class 0 is reserved for row 0, the end-of-text token.
    """
    totals = bigrams.sum(axis=1)
    rows_by_frequency = 1 + np.argsort(-totals[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[rows_by_frequency] = 1 + np.arange(len(rows_by_frequency)) % (n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)

    for _ in range(max_sweeps):
        sweep_gain = 0.0
        for row in rows_by_frequency[totals[rows_by_frequency] > 0]:
            sweep_gain += _move_to_best_class(row, bigrams, classes, class_bigrams)
        if sweep_gain <= min_gain * totals.sum():
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate ``bigrams`` into a class bigram count matrix."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def witten_bell(class_bigrams: np.ndarray) -> np.ndarray:
    """Return smoothed transition probabilities. More distinct successors mean more backoff."""
    unigram_probs = (class_bigrams.sum(axis=0) + 1) / (
        class_bigrams.sum() + len(class_bigrams)
    )
    n_successors = np.maximum(np.count_nonzero(class_bigrams, axis=1, keepdims=True), 1)
    return (class_bigrams + n_successors * unigram_probs) / (
        class_bigrams.sum(axis=1, keepdims=True) + n_successors
    )


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood, in nats."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()


def find_best_moves(
    contexts: Contexts | np.ndarray,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    can_seed: bool | np.ndarray = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's best class and the exact log-likelihood gain of moving only that word.

    ``contexts`` may also be a dense matrix. No word moves into or out of class 0.

    Any single word gains from moving to a nearly empty class, so all words would move there at
    once. To prevent this, a small class only accepts words that fit its current transitions better
    than those of their own class, plus one seed: the highest-gain word where ``can_seed`` is true.
    """
    if isinstance(contexts, np.ndarray):
        contexts = Contexts.from_dense(contexts)
    lengths, cells, counts = contexts = Contexts(
        *(np.asarray(field, np.int64) for field in contexts)
    )
    n_classes = len(class_bigrams)
    rows = np.arange(len(classes))
    starts = lengths_to_offsets(lengths)[:-1]
    class_sizes = class_bigrams.sum(axis=1)
    totals = contexts.totals(n_classes)
    width = 2 * n_classes + 1

    # Most counts are small, so compute the per-class gains once per distinct (count, cell) pair.
    codes, unique_keys = pd.factorize(counts * width + cells)
    unique_counts = unique_keys[:, None] // width
    unique_cells = unique_keys % width
    class_contexts = np.vstack([class_bigrams.T, class_bigrams, np.zeros(n_classes)])
    entry_gains = (
        _n_log_n(class_contexts[unique_cells] + unique_counts)
        - _n_log_n(class_contexts)[unique_cells]
    )
    entry_gains[unique_cells == width - 1] = 0
    gains = _segment_row_sums(entry_gains, codes, starts, lengths)
    total_codes, unique_totals = pd.factorize(totals)
    gains -= (2 * _n_log_n_delta(class_sizes, unique_totals[:, None])).take(
        total_codes, axis=0
    )
    removal_delta = _apply_intersection_corrections(
        gains, contexts, classes, class_bigrams
    )
    gains += (removal_delta - 2 * _n_log_n_delta(class_sizes[classes], -totals))[
        :, None
    ]
    gains[rows, classes] = gains[:, 0] = gains[classes == 0] = 0

    best_classes = gains.argmax(axis=1)
    is_small = class_sizes < _SMALL_CLASS_THRESHOLD * class_sizes.mean()
    small_move_rows = np.flatnonzero(is_small[best_classes] & (best_classes > 0))
    if len(small_move_rows):
        log_probs = np.log(witten_bell(class_bigrams) / (class_sizes + 1))
        entry_scores = (
            np.vstack([log_probs.T, log_probs, np.diagonal(log_probs)])[unique_cells]
            * unique_counts
        )
        scores = _segment_row_sums(
            entry_scores, codes, starts[small_move_rows], lengths[small_move_rows]
        )
        is_blocked = np.zeros(gains.shape, bool)
        is_blocked[small_move_rows] = is_small & (
            scores <= np.take_along_axis(scores, classes[small_move_rows, None], axis=1)
        )
        seed_rows = np.flatnonzero(np.broadcast_to(can_seed, len(rows)))
        if len(seed_rows):
            is_blocked[
                seed_rows[gains[seed_rows].argmax(axis=0)], np.arange(n_classes)
            ] = False
        best_classes[small_move_rows] = np.where(
            is_blocked[small_move_rows], 0, gains[small_move_rows]
        ).argmax(axis=1)
    best_gains = gains[rows, best_classes]
    should_move = best_gains > _ROUNDING_TOLERANCE * _n_log_n(class_sizes.sum())
    return np.where(should_move, best_classes, classes), np.where(
        should_move, best_gains, 0
    )


def _segment_row_sums(
    table: np.ndarray, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the ``table`` rows indexed by each segment of ``codes``. Segments must be non-empty."""
    sums = np.empty((len(starts), table.shape[1]))
    longest_first = np.argsort(-lengths)
    for batch_offset in range(0, len(starts), _WORDS_PER_BATCH):
        batch = longest_first[batch_offset : batch_offset + _WORDS_PER_BATCH]
        segment_starts = starts[batch]
        n_longer = len(batch) - np.bincount(lengths[batch]).cumsum()
        batch_sums = table.take(codes[segment_starts], axis=0)
        for pos, n_words in enumerate(n_longer[1:-1].tolist(), 1):
            batch_sums[:n_words] += table.take(
                codes[pos:].take(segment_starts[:n_words]), axis=0
            )
        sums[batch] = batch_sums
    return sums


def _apply_intersection_corrections(
    gains: np.ndarray,
    contexts: Contexts,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
) -> np.ndarray:
    """Correct ``gains`` in place where the rows and columns of the old and new classes intersect.

    Those cells receive several count updates at once. Returns the change in the bigram term of the
    log-likelihood from removing each word from ``class_bigrams``.
    """
    (lengths, cells, counts), n_classes = contexts, len(class_bigrams)
    rows = np.arange(len(classes))
    width = 2 * n_classes + 1
    diagonal = np.diagonal(class_bigrams)
    entry_rows = np.repeat(rows, lengths)
    old_classes = np.repeat(classes, lengths)
    dense = np.zeros((len(rows), width), np.min_scalar_type(int(counts.max())))
    dense.put(entry_rows * width + cells, counts)
    successors = dense[:, :n_classes]
    predecessors = dense[:, n_classes:-1]
    self_loops = dense[:, -1]

    has_overlap = (np.minimum(successors, predecessors) > 0) | (self_loops > 0)[:, None]
    overlap_rows, new_classes = np.divmod(np.flatnonzero(has_overlap), n_classes)
    updated_diagonal = diagonal[new_classes] + successors[overlap_rows, new_classes]
    in_counts = predecessors[overlap_rows, new_classes]
    gains[overlap_rows, new_classes] += _n_log_n_delta(
        updated_diagonal, in_counts + self_loops[overlap_rows].astype(float)
    ) - (_n_log_n(diagonal[new_classes] + in_counts) - _n_log_n(diagonal)[new_classes])

    intra_class_out = successors[rows, classes]
    intra_class_in = predecessors[rows, classes]
    class_contexts = np.hstack([class_bigrams, class_bigrams.T, diagonal[:, None]])
    flat_indices = old_classes * width + cells
    current = class_contexts.take(flat_indices)
    remaining = current - counts
    for offset, intra_class_counts in (
        (0, intra_class_in),
        (n_classes, intra_class_out),
    ):
        added = np.repeat(intra_class_counts, lengths)
        affected = np.flatnonzero(
            (added > 0) & (offset <= cells) & (cells < offset + n_classes)
        )
        correction = _n_log_n_delta(
            remaining[affected], added[affected]
        ) - _n_log_n_delta(current[affected], added[affected])
        gains[entry_rows[affected], cells[affected] - offset] += correction

    is_off_diagonal = (
        (cells != old_classes)
        & (cells != old_classes + n_classes)
        & (cells != width - 1)
    )
    removal_delta = np.bincount(
        entry_rows,
        (_n_log_n(remaining) - _n_log_n(class_contexts).take(flat_indices))
        * is_off_diagonal,
    )
    return removal_delta + _n_log_n_delta(
        diagonal[classes],
        -(self_loops.astype(float) + intra_class_out + intra_class_in),
    )


def _move_to_best_class(
    row: int, bigrams: np.ndarray, classes: np.ndarray, class_bigrams: np.ndarray
) -> float:
    """Move a row to its best class, update ``class_bigrams`` and return the log-likelihood gain."""
    old_class = classes[row]
    self_loops = bigrams[row, row]
    successors = np.bincount(classes, bigrams[row], len(class_bigrams))
    predecessors = np.bincount(classes, bigrams[:, row], len(class_bigrams))
    class_sizes = class_bigrams.sum(axis=1)
    row_total = successors.sum()
    successors[old_class] -= self_loops
    predecessors[old_class] -= self_loops
    class_sizes[old_class] -= row_total

    def update_counts(target_class: int, sign: int) -> None:
        class_bigrams[target_class] += sign * successors
        class_bigrams[:, target_class] += sign * predecessors
        class_bigrams[target_class, target_class] += sign * self_loops

    update_counts(old_class, -1)
    baseline = _n_log_n(class_bigrams)
    diagonal = np.diagonal(class_bigrams)
    cell_gains = (
        _n_log_n(class_bigrams + successors)
        - baseline
        + (_n_log_n(class_bigrams + predecessors[:, None]) - baseline).T
    )
    np.fill_diagonal(
        cell_gains,
        _n_log_n(diagonal + successors + predecessors + self_loops)
        - _n_log_n(diagonal),
    )
    gains = cell_gains.sum(axis=1) - 2 * (
        _n_log_n(class_sizes + row_total) - _n_log_n(class_sizes)
    )
    classes[row] = new_class = 1 + np.argmax(gains[1:])
    update_counts(new_class, 1)
    return gains[new_class] - gains[old_class]


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
