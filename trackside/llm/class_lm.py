"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Exact counts of all training words are stored in a distributed vocabulary table that grows with the
corpus. Distributed exchange clustering then assigns each word a class based on its contexts. The
classes are initialized from a small model that buckets all but the most frequent words by suffix.
After initialization, suffixes are only used to classify out-of-vocabulary (OOV) words.

Each task keeps a bounded in-memory lexicon with the counts and classes of the most frequent words.
Scoring joins only the remaining words to the vocabulary table, so hot keys are never shuffled.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.arrays import (
    to_list_array,
    iter_slices_by_size,
    iter_chunks,
    list_lengths,
    lengths_to_offsets,
    pack_arrays,
    unpack_arrays,
)
from trackside.llm.exchange import fit_exchange_clustering, witten_bell
from trackside.llm.text import to_valid_utf8
from trackside.llm.token_chunks import (
    get_lookup_values,
    look_up_words,
    encode_tokens,
    read_chunks,
    build_word_columns,
    count_words,
)
from trackside.llm.word_exchange import (
    estimate_block_count,
    cluster_words,
    partition_chunk_words,
)
from trackside.workspace import IterationCheckpoint, materialize

# End-of-text marker. It cannot collide with a word because words are lowercased.
END_TOKEN = "END"

# Additive smoothing constant for word counts, so that OOV words have a nonzero probability.
_SMOOTHING = 0.5

_CHUNK_BYTES = 8 << 20
_SUFFIX_LENGTH = 3
_MAX_LEXICON_WORD_LENGTH = 64
# Number of units whose bigram counts are shuffled and aggregated as one group.
_UNITS_PER_BATCH = 16


@dataclass(frozen=True)
class Lexicon:
    """The end token and the most frequent ``words`` by descending frequency, with their ``counts``.

    Each word maps to a unit, which is a row of the initial model's bigram matrix. The first
    ``n_single`` words get a unit each. All others are hashed by suffix into ``n_endings`` units.
    """

    words: pa.Array
    counts: np.ndarray
    n_single: int
    n_endings: int

    @property
    def n_units(self) -> int:
        return self.n_single + self.n_endings

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (-1 if absent) and its unit."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        suffixes = pc.dictionary_encode(pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH))
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()]
        )
        suffix_units = (
            self.n_single + hashes[suffixes.indices.to_numpy()] % self.n_endings
        )
        return indices, np.where(
            (indices >= 0) & (indices < self.n_single), indices, suffix_units
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram language model.

    ``vocabulary`` has the count ``n`` and ``word_class`` of every training ``word``. All other
    fields are bounded in size. ``held_classes`` has the classes of the lexicon words. An OOV word
    gets the ``class_of_unit`` of its suffix, which is the initial class of training words with that
    suffix. ``transitions`` holds P(class | previous class). P(word | class) is the word's smoothed
    count divided by the ``class_mass`` of its class, which reserves mass for one OOV word.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    held_classes: np.ndarray
    class_of_unit: np.ndarray
    transitions: np.ndarray
    class_mass: np.ndarray


def fit_class_model(
    documents: DataFrame,
    n_classes: int = 64,
    single_words: int = 1536,
    endings: int = 512,
    held_words: int = 200_000,
) -> ClassModel:
    """Fit the model on ``text``, tokenized into ASCII-lowercased words followed by an end token.

    Null text is treated as empty, duplicate rows all count, and empty input gives a uniform model.
    ``single_words`` and ``endings`` set the initial model's number of word and suffix units.
    ``held_words`` sets the size of the in-memory lexicon and only affects performance.
    """
    if n_classes < 2 or endings < 1:
        raise ValueError("the model needs at least two classes and one ending")
    texts = documents.select(to_valid_utf8("text").alias("text"))
    checkpoint = IterationCheckpoint(documents.sparkSession, "token-chunks")
    chunks = checkpoint.save(encode_tokens(texts, _iter_token_chunks))
    vocabulary = materialize(count_words(chunks), "vocabulary")
    unit_lexicon = _build_lexicon(
        _get_most_frequent_words(vocabulary, single_words), single_words, endings
    )
    bigrams = _count_unit_bigrams(chunks, unit_lexicon)
    initial_classes = fit_exchange_clustering(bigrams, n_classes)

    n_blocks = estimate_block_count(int(bigrams.sum()), vocabulary.count(), n_classes)
    chunks = checkpoint.save(partition_chunk_words(chunks, n_blocks))
    vocabulary, class_bigrams, oov_bigrams = cluster_words(
        chunks,
        lambda words: initial_classes[unit_lexicon.look_up(words)[1]],
        n_classes,
        n_blocks,
    )
    top_words = _get_most_frequent_words(vocabulary, max(held_words, single_words))
    words_per_class = np.zeros(n_classes)
    for word_class, n_words in vocabulary.groupBy("word_class").count().collect():
        words_per_class[word_class] = n_words
    return ClassModel(
        vocabulary,
        int(class_bigrams.sum()),
        int(words_per_class.sum()),
        _build_lexicon(top_words, single_words, endings),
        top_words["word_class"].to_numpy(),
        initial_classes,
        # Words seen only once overfit their classes, so half of their weight goes to OOV words.
        witten_bell((class_bigrams + oov_bigrams) / 2),
        class_bigrams.sum(axis=0) + _SMOOTHING * (words_per_class + 1),
    )


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the log probability and perplexity of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of ``text`` including its end token, and ``base_score`` is
    the same under a smoothed unigram model. ``n_known`` counts the in-vocabulary tokens.
    Null text is treated as empty and so has one token. Every input row produces an output row,
    even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    class_dtype = np.min_scalar_type(len(model.transitions))
    lexicon = model.lexicon
    lexicon_classes = model.held_classes.astype(class_dtype)
    unit_classes = model.class_of_unit.astype(class_dtype)
    class_log_probs = np.log10(model.transitions / model.class_mass)

    def score_with_lexicon(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices_by_size(batch["text"], _CHUNK_BYTES):
                yield _score_lexicon_words(
                    batch[row_slice], lexicon, lexicon_classes, unit_classes
                )

    def score_transitions(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _score_class_transitions(
            chunk, lookup_results, class_dtype, class_log_probs
        )

    stats_schema = "doc_id long, n_tokens long, n_held long, held_log double"
    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    chunks = texts.mapInArrow(
        score_with_lexicon,
        f"n_words long, words binary, texts array<struct<{stats_schema}>>, tokens binary",
    )
    # Materialize so that the nondeterministic chunk ids become stable, unique keys.
    chunks = materialize(
        chunks.withColumn("chunk", F.monotonically_increasing_id()), "held-scores"
    )

    lookups = look_up_words(chunks, model.vocabulary, ["n", "word_class"])
    cogrouped = (
        chunks.select("chunk", "texts", "tokens")
        .groupBy("chunk")
        .cogroup(lookups.groupBy("chunk"))
    )
    scored = cogrouped.applyInArrow(
        score_transitions, f"{stats_schema}, n_found long, log double, class_log double"
    )
    n_known = F.col("n_held") + F.col("n_found")
    oov_log_sum = (F.col("n_tokens") - n_known) * math.log10(_SMOOTHING)
    log_count_sum = F.col("held_log") + F.col("log") + oov_log_sum
    total_mass = model.n_tokens + _SMOOTHING * (model.n_distinct + 1)
    score = log_count_sum + F.col("class_log")
    return scored.select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_count_sum - F.col("n_tokens") * math.log10(total_mass)).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _tokenise(texts: pa.Array) -> pa.ListArray:
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), END_TOKEN, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for texts in iter_chunks((batch["text"] for batch in batches), _CHUNK_BYTES):
        yield _tokenise(texts).flatten()


def _get_most_frequent_words(vocabulary: DataFrame, held_words: int) -> pa.Table:
    candidates = vocabulary.filter(F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
    # Derive a minimum count from a log2 histogram to filter out rare words before the final sort.
    histogram = candidates.groupBy(F.floor(F.log2("n")).alias("bits")).count().collect()
    min_count, n_words = 0, 0
    for bits, count in sorted(histogram, reverse=True):
        if n_words <= held_words:
            min_count, n_words = 1 << bits, n_words + count
    candidates = candidates.filter(
        (F.col("n") >= min_count) | (F.col("word") == END_TOKEN)
    )
    top_words = (
        candidates.orderBy(F.col("word") != END_TOKEN, F.desc("n"), "word")
        .limit(1 + held_words)
        .toArrow()
    )
    return (
        top_words
        if top_words.num_rows
        else pa.table({"word": [END_TOKEN], "n": [0], "word_class": [0]})
    )


def _build_lexicon(top_words: pa.Table, single_words: int, endings: int) -> Lexicon:
    words = top_words["word"].combine_chunks().cast(pa.string())
    return Lexicon(
        words, top_words["n"].to_numpy(), min(1 + single_words, len(words)), endings
    )


def _count_unit_bigrams(chunks: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Return the unit bigram count matrix. The end token precedes the first word of each text."""
    n_units = lexicon.n_units
    n_parts = math.ceil(lexicon.n_units / _UNITS_PER_BATCH)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_units * n_units, np.int64)
        for words, tokens in read_chunks(batches):
            units = lexicon.look_up(words)[1].take(tokens)
            np.add.at(counts, np.roll(units, 1) * n_units + units, 1)
        groups = (
            counts.reshape(n_units, n_units)[part::n_parts].ravel()
            for part in range(n_parts)
        )
        packed = [
            pack_arrays(np.flatnonzero(group), group[group > 0]) for group in groups
        ]
        yield pa.record_batch(
            {"part": np.arange(n_parts, dtype=np.int32), "counts": packed}
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        part = partial_counts["part"][0].as_py()
        sums = np.zeros(len(range(part, n_units, n_parts)) * n_units, np.uint64)
        for indices, counts in (
            unpack_arrays(packed.as_buffer()) for packed in partial_counts["counts"]
        ):
            sums[indices] += counts
        return pa.table(
            {"part": partial_counts["part"][:1], "counts": [pack_arrays(sums)]}
        )

    schema = "part int, counts binary"
    bigrams = np.zeros((n_units, n_units))
    grouped = (
        chunks.select("words", "tokens")
        .mapInArrow(count_partition, schema)
        .groupBy("part")
    )
    for part, sums in grouped.applyInArrow(merge_counts, schema).collect():
        bigrams[part::n_parts] = unpack_arrays(sums)[0].reshape(-1, n_units)
    return bigrams


def _score_lexicon_words(
    batch: pa.RecordBatch,
    lexicon: Lexicon,
    lexicon_classes: np.ndarray,
    unit_classes: np.ndarray,
) -> pa.RecordBatch:
    """Return one row with the lexicon's partial scores for ``texts`` and the unmatched ``words``.

    ``tokens`` packs three arrays: the class of every token (treating unmatched words as OOV), the
    positions of the unmatched tokens, and their indices into ``words``.
    """
    token_lists = _tokenise(batch["text"])
    lengths = list_lengths(token_lists).astype(np.int64)
    tokens = pc.dictionary_encode(token_lists.flatten())
    codes = tokens.indices.to_numpy()
    lexicon_indices, units = lexicon.look_up(tokens.dictionary)
    counts = np.where(lexicon_indices < 0, 0, lexicon.counts[lexicon_indices])
    classes = np.where(
        lexicon_indices < 0, unit_classes[units], lexicon_classes[lexicon_indices]
    )[codes]
    in_lexicon = (counts > 0)[codes]
    offsets = lengths_to_offsets(lengths)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    stats = {
        "doc_id": batch["doc_id"],
        "n_tokens": lengths,
        "n_held": sum_per_text(in_lexicon.astype(np.int64)),
        "held_log": sum_per_text(
            np.where(counts > 0, np.log10(counts + _SMOOTHING), 0)[codes]
        ),
    }
    unmatched_positions = np.flatnonzero(~in_lexicon)
    unmatched_codes = lengths_to_offsets(counts == 0)
    columns = {
        "texts": to_list_array(
            pa.record_batch(stats).to_struct_array(), np.array([len(lengths)])
        ),
        "tokens": [
            pack_arrays(
                classes,
                unmatched_positions,
                unmatched_codes[codes[unmatched_positions]],
            )
        ],
    }
    return pa.record_batch(
        build_word_columns(tokens.dictionary.filter(counts == 0)) | columns
    )


def _score_class_transitions(
    chunk: pa.Table,
    lookup_results: pa.Table,
    class_dtype: np.dtype,
    class_log_probs: np.ndarray,
) -> pa.Table:
    """Fill in token classes from the vocabulary lookup and sum the transition scores per text."""
    texts = pa.Table.from_struct_array(chunk["texts"][0].values)
    classes, positions, codes = unpack_arrays(chunk["tokens"][0].as_buffer())
    classes, counts = (
        classes.astype(class_dtype),
        get_lookup_values(lookup_results, "n")[codes],
    )
    positions, codes, counts = (
        values[counts > 0] for values in (positions, codes, counts)
    )
    classes[positions] = get_lookup_values(lookup_results, "word_class")[codes]
    starts = lengths_to_offsets(texts["n_tokens"].to_numpy())[:-1]
    text_indices = np.searchsorted(starts, positions, side="right") - 1
    stats = {
        "n_found": np.bincount(text_indices, minlength=len(texts)),
        "log": np.bincount(
            text_indices, np.log10(counts + _SMOOTHING), len(texts)
        ).astype(float),
        "class_log": np.add.reduceat(
            class_log_probs[np.roll(classes, 1), classes], starts
        ),
    }
    return pa.table(dict(zip(texts.column_names, texts.columns)) | stats)
