"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's reference text. The phrase
count times the bits needed to encode a phrase estimates the cross entropy, and the language with
the lowest estimate is predicted. A suffix automaton per reference finds the phrases in one
transition per byte.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName
from trackside.llm.arrays import iter_chunks, lengths_to_offsets
from trackside.llm.text import to_valid_utf8
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import get_top_n_per_group
from trackside.workspace import materialize

UNDETERMINED = "und"

_CHUNK_BYTES = 8 << 20

# Texts are split into fixed-length lanes for vectorized parsing. A lane boundary splits a phrase,
# which penalizes all languages equally. Lanes are padded with a byte absent from normalized text.
_LANE_BYTES = 256
_PAD_BYTE = 0

# Non-letter ASCII characters carry little language signal, so they are mapped to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Automaton accepting all substrings of a reference text.

    Each row of ``edges`` is a ``(state, byte, target)`` transition.
    """

    edges: np.ndarray
    n_states: int
    n_bytes: int

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton using the online algorithm of Blumer et al. (1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last_state = 0

        def add_state(
            max_length: int, suffix_link: int, outgoing: dict[int, int]
        ) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            max_lengths.append(max_length)
            return len(transitions) - 1

        for byte in reference:
            state, last_state = last_state, add_state(
                max_lengths[last_state] + 1, 0, {}
            )
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last_state
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last_state] = target = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = add_state(
                    max_lengths[state] + 1,
                    suffix_links[target],
                    dict(transitions[target]),
                )
                suffix_links[target] = suffix_links[last_state] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, *transition)
            for state, outgoing in enumerate(transitions)
            for transition in outgoing.items()
        ]
        return cls(
            np.array(edges, np.int32).reshape(-1, 3), len(transitions), len(reference)
        )

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode a phrase: its offset in the reference plus a length byte."""
        return float(np.log2(self.n_bytes + 1)) + 8

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each lane (a column of bytes in ``lanes``)."""
        source_states, edge_bytes, target_states = self.edges.T
        alphabet = np.unique(edge_bytes)
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[_PAD_BYTE], byte_to_column[alphabet] = 0, np.arange(
            2, len(alphabet) + 2
        )
        n_columns = len(alphabet) + 2

        # Each entry packs the next state's row offset with a low bit that flags a new phrase.
        # Leaving the root always starts a phrase, and missing transitions fall back to the root's.
        transition_table = np.ones((self.n_states, n_columns), np.int32)
        is_root_edge = source_states == 0
        (
            transition_table[:, 0],
            transition_table[:, byte_to_column[edge_bytes[is_root_edge]]],
        ) = (0, target_states[is_root_edge] * n_columns * 2 + 1)
        transition_table[
            source_states[~is_root_edge], byte_to_column[edge_bytes[~is_root_edge]]
        ] = (target_states[~is_root_edge] * n_columns * 2)

        transition_table = transition_table.ravel()
        row_offsets, phrase_counts = (
            np.zeros(lanes.shape[1], np.int32) for _ in range(2)
        )
        for input_bytes in lanes:
            entries = transition_table.take(
                row_offsets + byte_to_column.take(input_bytes)
            )
            phrase_counts += entries & 1
            row_offsets = entries >> 1
        return phrase_counts


def fit_language_models(
    labelled_df: DataFrame,
    sample_documents: int = 500,
    sample_passages: int = 256,
    passage_characters: int = 128,
    max_languages: int = 500,
) -> dict[str, SuffixAutomaton]:
    """Build an automaton for each ``lang`` from a bounded sample of its ``text``.

    Up to ``sample_documents`` distinct texts per language are sampled by hash and split into
    passages, of which up to ``sample_passages`` form the reference text. Rows with a null language
    or no letters are ignored, and duplicates count once. Raises ``ValueError`` for more than
    ``max_languages`` labels, since all references are sent to every task.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts_df = valid_df.select("lang", F.xxhash64("text").alias("draw"), "text")
    sampled_hashes_df = get_top_n_per_group(
        texts_df.select("lang", "draw").distinct(), ["lang"], ["draw"], sample_documents
    )
    sampled_hashes_df = materialize(sampled_hashes_df, "language-sample")
    if sampled_hashes_df.filter("position = 1").count() > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    passage_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{passage_characters}}}"), 0
    )
    passages_df = (
        skew_safe_join(texts_df, sampled_hashes_df, ["lang", "draw"], "left_semi")
        .select("lang", F.explode(passage_array).alias("passage"))
        .distinct()
    )
    sampled_passages_df = get_top_n_per_group(
        passages_df, ["lang"], [F.xxhash64("passage"), "passage"], sample_passages
    )
    references_df = sampled_passages_df.groupBy("lang").agg(
        F.sort_array(F.collect_list("passage"))
    )
    return {
        language: SuffixAutomaton.of(b" ".join(_normalize_texts(pa.array(passages))))
        for language, passages in sorted(references_df.collect())
    }


def predict_language(
    text: ColumnOrName, automata: Mapping[str, SuffixAutomaton]
) -> Column:
    """Return a struct of the whole text's language, ``lang_pred``, and a ``score`` from 0 to 1.

    The score is the fraction of bits saved relative to the second-best language, or to a no-match
    baseline if that needs fewer bits. Ties resolve to the first language, with a score of 0. Null
    texts and texts without letters get ``und`` and 0, as do all texts if ``automata`` is empty.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _predict_batch(texts, automata)
            for texts in iter_chunks(batches, _CHUNK_BYTES)
        )

    return predict(to_valid_utf8(text))


def filter_identified_documents(
    documents_df: DataFrame,
    automata: Mapping[str, SuffixAutomaton],
    min_score: float = 0.02,
) -> DataFrame:
    """Keep rows whose ``text`` matches a fitted language with a score of at least ``min_score``.

    Rows are returned unchanged. If ``automata`` is empty, there is no reference to compare
    against, so every row whose text contains a letter is kept.
    """
    if not automata:
        return documents_df.filter(F.col("text").rlike(r"\p{L}"))
    prediction = predict_language("text", automata)
    return documents_df.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and put a single space before and after each word."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""])
        for text in lowercased
    ]


def _predict_batch(
    texts: pa.Array, automata: Mapping[str, SuffixAutomaton]
) -> pa.StructArray:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if automata and has_letter.any():
        normalized = _normalize_texts(texts.filter(has_letter))
        text_lengths = np.array([len(text) for text in normalized])
        padded = b"".join(
            text + bytes([_PAD_BYTE]) * (-len(text) % _LANE_BYTES)
            for text in normalized
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        lane_offsets = lengths_to_offsets(-(-text_lengths // _LANE_BYTES))[:-1]

        bits_per_phrase = np.array(
            [automaton.phrase_bits for automaton in automata.values()]
        )
        phrase_counts = [
            np.add.reduceat(automaton.count_phrases(lanes), lane_offsets)
            for automaton in automata.values()
        ]
        total_bits = np.array(phrase_counts) * bits_per_phrase[:, None]
        best_indices = total_bits.argmin(axis=0)
        best_bits, second_best_bits = np.sort(
            np.vstack([total_bits, text_lengths * bits_per_phrase[best_indices]]),
            axis=0,
        )[:2]
        languages[has_letter] = np.array(list(automata), object)[best_indices]
        scores[has_letter] = 1 - best_bits / second_best_bits
    columns = [pa.array(languages, pa.string()), scores]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])
