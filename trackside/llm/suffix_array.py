"""Find token n-grams shared by multiple pages, using a suffix array over their tokens."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio, odd with well-distributed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenStream:
    """The concatenated 32-bit tokens of a sequence of pages.

    A run is an n-gram of ``run_tokens`` consecutive tokens within one page. A longer repeated
    substring is exactly the union of the repeated runs it contains.
    """

    def __init__(self, pages: Sequence[np.ndarray], run_tokens: int) -> None:
        self.n_pages = len(pages)
        self.run_tokens = run_tokens
        self.tokens = np.concatenate([*pages, np.zeros(run_tokens, np.uint32)]).astype(
            np.uint64
        )
        lengths = [len(page) for page in pages] + [1] * run_tokens
        self.page_of = np.repeat(np.arange(len(lengths)), lengths)

        n_tokens = len(self.tokens) - run_tokens
        self.starts_run = self.page_of[:n_tokens] == self.page_of[run_tokens - 1 : -1]
        self.run_hashes = np.zeros(n_tokens, np.uint64)
        for offset in range(run_tokens):
            self.run_hashes *= _MULTIPLIER
            self.run_hashes += self.tokens[offset : offset + n_tokens]
        self.run_hashes = self.run_hashes.view(np.int64)

    def repeated_runs(self, min_pages: int) -> np.ndarray:
        """Return the hashes of the runs that occur on at least ``min_pages`` pages.

        Suffixes that start with the same run form one interval of the suffix array.
        """
        suffixes, intervals = build_suffix_array(self.tokens, self.run_tokens)
        is_candidate = np.append(self.starts_run, np.zeros(self.run_tokens, bool))[
            suffixes
        ]
        is_candidate &= np.bincount(intervals)[intervals] >= min_pages
        suffixes = suffixes[is_candidate]
        intervals = intervals[is_candidate]
        is_shared = self._count_pages(intervals, suffixes)[intervals] >= min_pages
        return np.unique(self.run_hashes[suffixes[is_shared]])

    def pages_with(self, hashes: np.ndarray) -> np.ndarray:
        """Count the pages that contain each run in ``hashes``, which must be distinct."""
        return self._count_pages(*self._occurrences(hashes), len(hashes))

    def cover(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each token's maximum weight over the runs in ``hashes`` that cover it, or zero."""
        run_indices, starts = self._occurrences(hashes)
        max_weights = np.zeros(len(self.tokens), weights.dtype)
        for offset in range(self.run_tokens):
            max_weights[starts + offset] = np.maximum(
                max_weights[starts + offset], weights[run_indices]
            )
        return max_weights

    def _occurrences(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run_indices = pd.Index(hashes).get_indexer(self.run_hashes)
        starts = np.flatnonzero((run_indices >= 0) & self.starts_run)
        return run_indices[starts], starts

    def _count_pages(
        self, labels: np.ndarray, starts: np.ndarray, n_labels: int = 0
    ) -> np.ndarray:
        label_page_keys = pd.unique(labels * (self.n_pages + 1) + self.page_of[starts])
        return np.bincount(label_page_keys // (self.n_pages + 1), minlength=n_labels)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by their first ``depth`` tokens, using prefix doubling (Manber and Myers).

    Returns the start position and rank of each sorted suffix. Suffixes with the same first
    ``depth`` tokens share a rank. Tokens are 32-bit, and the input is zero-padded at the end.
    """
    ranks = np.append(tokens, np.zeros(depth, tokens.dtype)).astype(np.uint64)
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << np.uint64(32)
        keys[: len(keys) - step] |= ranks[step:]
        suffixes = np.argsort(keys)
        keys = keys[suffixes]
        intervals = np.append(0, np.cumsum(keys[1:] != keys[:-1]))
        prefix_length += step
        if prefix_length == depth:
            in_bounds = suffixes < len(tokens)
            return suffixes[in_bounds], intervals[in_bounds]
        ranks[suffixes] = intervals
