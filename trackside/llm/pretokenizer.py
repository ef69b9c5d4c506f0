r"""Pre-tokenize text into the pieces that bound BPE merges, without using a regular expression.

The splits match the standard pattern for byte-level tokenizers,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

implemented as a finite automaton over character classes, with lookahead encoded in the classes.
Each class defines a state transition function. Because function composition is associative, a
prefix scan computes the state at every character in a logarithmic number of array operations.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trackside.llm.arrays import to_binary_array, lengths_to_offsets

# Character classes. Whitespace directly before non-whitespace is LEADING_SPACE if it is a space and
# LAST_BLANK otherwise. QUOTE_1 and QUOTE_2 are apostrophes before a one- or two-letter contraction.
LETTER, NUMBER, OTHER, BLANK, LEADING_SPACE, LAST_BLANK, QUOTE_1, QUOTE_2, TEXT_END = (
    range(9)
)

# Automaton states. The first four classes also serve as the states inside a run of that class.
AFTER_SPACE, ONE_TO_GO, TWO_TO_GO, BETWEEN = range(4, 8)
_CLASSES, _STATES = range(9), range(8)

# Code points with the Unicode White_Space property that are outside the separator categories.
_CONTROL_WHITESPACE = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85]
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a character of ``char_class`` starts a new piece."""
    if char_class == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (QUOTE_1, QUOTE_2):
        if state in (OTHER, AFTER_SPACE):
            return OTHER, False
        return (ONE_TO_GO if char_class == QUOTE_1 else TWO_TO_GO), True
    if char_class == LEADING_SPACE:
        return AFTER_SPACE, True
    if char_class in (LAST_BLANK, TEXT_END):
        return BETWEEN, True
    return char_class, state not in (char_class, AFTER_SPACE)


@dataclass(frozen=True)
class PreTokenizer:
    """Automaton lookup tables. Transition functions are numbered, single-class functions first."""

    class_of: np.ndarray
    composition: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> "PreTokenizer":
        class_by_category = {"L": LETTER, "N": NUMBER, "Z": BLANK}
        categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        class_of = np.fromiter(
            (class_by_category.get(name[0], OTHER) for name in categories), np.uint8
        )
        class_of[_CONTROL_WHITESPACE] = BLANK

        transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        for first in transitions:
            for second in transitions[: len(_CLASSES)]:
                if (
                    composed := tuple(second[state] for state in first)
                ) not in transitions:
                    transitions.append(composed)

        # Both tables are indexed by two adjacent bytes, read as a little-endian uint16.
        composition = np.zeros((256, 256), np.uint8)
        starts_piece = np.zeros((256, 256), bool)
        for first_id, first in enumerate(transitions):
            for second_id, second in enumerate(transitions):
                composition[second_id, first_id] = transitions.index(
                    tuple(second[s] for s in first)
                )
            for char_class in _CLASSES:
                starts_piece[char_class, first_id] = _transition(
                    first[BETWEEN], char_class
                )[1]
        return cls(class_of, composition.ravel(), starts_piece.ravel())

    def split(self, texts: Sequence[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of the UTF-8 pieces of all texts, and the piece count per text."""
        joined = "\0".join(["", *texts, ""])
        boundaries = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        char_classes = self._classify(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), boundaries
        )

        # Pair each character's class with the composed transition of all preceding characters.
        pairs = np.empty((len(char_classes), 2), np.uint8)
        pairs[0, 0], pairs[1:, 0], pairs[:, 1] = (
            TEXT_END,
            self._scan(char_classes)[:-1],
            char_classes,
        )
        starts = np.flatnonzero(self.starts_piece.take(pairs.view("<u2").ravel()))

        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        byte_starts = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[starts]
        pieces = to_binary_array(utf8_bytes, np.append(byte_starts, len(utf8_bytes)))
        counts = np.diff(np.searchsorted(starts, boundaries)) - 1
        return pieces.filter(char_classes[starts] != TEXT_END), counts

    def _classify(self, code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        char_classes = self.class_of.take(code_points)
        char_classes[boundaries] = TEXT_END

        last_blanks = np.flatnonzero(
            (char_classes[:-1] == BLANK) & (char_classes[1:] < BLANK)
        )
        char_classes[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), LEADING_SPACE, LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix by recursive halving, with linear work and logarithmic depth."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(self._compose_pairs(transitions))
        prefixes[2::2] = self._compose_pairs(prefixes[1:])
        return prefixes

    def _compose_pairs(self, transitions: np.ndarray) -> np.ndarray:
        return self.composition.take(
            transitions[: len(transitions) // 2 * 2].view("<u2")
        )
