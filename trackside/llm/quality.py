"""Filter out documents whose character or word distribution fits no language in the corpus.

Each language has a reference distribution over character classes and over its most common words.
All-caps text, symbol noise, tables and keyword lists all have a large Jensen-Shannon distance from
these, so they need no dedicated rules. Texts that are too short to assess or mostly repetitive fail
the base rules first. Every step is a DataFrame operation, and scoring requires no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.text import null_to_empty, split_lines, split_words
from trackside.primitives.ordered import get_top_n_per_group

# Character classes other than whitespace and lowercase or caseless letters.
_CLASS_PATTERNS = {
    "upper": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r"[\p{P}&&[^#%&*/@\\_]]",
    "symbol": r"#%&*/@\\_\p{S}\p{C}",
}
_REFERENCES_SCHEMA = (
    "array<struct<lang string, documents long, characters array<double>, "
    "words array<string>, word_shares array<double>>>"
)
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_VERDICT_COLUMNS = [
    "base_failed",
    "kept",
    "reference_lang",
    "character_distance",
    "word_distance",
]


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class distribution and the relative frequency of its common words."""

    lang: str | None
    documents: int
    characters: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 for identical histograms to 1 for disjoint ones.

    Short texts have too few common words for a reliable histogram, so the word distance threshold
    applies only to texts with at least ``min_words_for_word_distance`` words. A reference fitted on
    fewer than ``min_reference_documents`` documents applies only to those with the same ``lang``.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.3
    min_words_for_word_distance: int = 100
    min_reference_documents: int = 20


def fit_references(
    documents: DataFrame, common_words: int = 20, max_languages: int = 500
) -> list[LanguageReference]:
    """Fit one reference per ``lang``, including null, from every ``text`` with at least one word.

    Character class frequencies are medians across documents, making them robust to junk text.
    Raises ``ValueError`` for more than ``max_languages`` labels, since every task receives all
    references.
    """
    stats_df = _with_character_stats(documents.select("lang", "text"))
    # Rounding to three decimals limits the distinct values, keeping the exact median cheap.
    medians = [
        F.median(F.when(F.col("word_chars") > 0, F.round(F.col("characters")[i], 3)))
        for i in range(len(_CLASS_PATTERNS) + 2)
    ]
    language_stats = stats_df.groupBy("lang").agg(
        F.count_if(F.col("word_chars") > 0), F.sum("n_words"), F.array(*medians)
    )
    language_stats = language_stats.limit(max_languages + 1).collect()
    if len(language_stats) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    word_counts = (
        documents.select("lang", F.explode(split_words("text")).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        # Referencing the count blocks predicate pushdown, so the regex runs once per distinct word.
        .filter(
            F.when(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.col("n")).isNotNull()
        )
    )
    top_words = get_top_n_per_group(
        word_counts, ["lang"], [F.desc("n"), "word"], common_words
    ).collect()
    top_words.sort(key=lambda row: row.position)
    return [
        LanguageReference(
            lang,
            n_documents,
            [freq / (sum(char_freqs) or 1) for freq in char_freqs],
            [row.word for row in top_words if row.lang == lang],
            [row.n / n_words for row in top_words if row.lang == lang],
        )
        for lang, n_documents, n_words, char_freqs in language_stats
        if n_documents
    ]


def assess_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and filter results for each ``text``, overwriting same-named columns.

    The metrics are ``n_words``; ``word_chars``, the characters in those words; ``n_symbols``, the
    occurrences of ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that duplicate an earlier
    line; and ``n_repeat_words``, the words covered by a repeated word trigram. ``base_failed``
    flags text that is too short or too repetitive. ``kept`` additionally requires a reference
    within both distance thresholds. The nearest such reference, or else the nearest overall,
    supplies ``reference_lang``, ``character_distance`` and ``word_distance``, so a wrong or null
    ``lang`` does not by itself reject a document.

    Null text is treated as empty and fails. With no words or no applicable reference, the distances
    are null and only the base rules apply. Duplicate rows get identical results.
    """
    # Nest the input columns in a struct to avoid name collisions with the metric columns.
    input_row = (
        F.struct("*").dropFields(*_COUNT_COLUMNS, *_VERDICT_COLUMNS).alias("row")
    )
    stats_df = _with_repetition_counts(
        _with_character_stats(documents.select(input_row, "lang", "text"))
    )
    n_words = F.col("n_words")
    nearest = F.col("nearest")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return _with_nearest_reference(stats_df, references, rules).select(
        "row.*",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~nearest["too_far"].eqNullSafe(True)).alias("kept"),
        nearest["lang"].alias("reference_lang"),
        "nearest.character_distance",
        "nearest.word_distance",
    )


def filter_by_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns unchanged."""
    nested_df = documents.select(F.struct("*").alias("original"), "lang", "text")
    # The explode blocks predicate pushdown, which would compute the metrics repeatedly.
    is_kept = F.explode(F.array("kept")).alias("kept")
    assessed_df = assess_quality(nested_df, references, rules).select(
        "original", is_kept
    )
    return assessed_df.filter("kept").select("original.*")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _with_character_stats(texts: DataFrame) -> DataFrame:
    """Add ``words``, word and character counts, and the ``characters`` class distribution."""

    def count_chars(pattern: str) -> Column:
        return F.length(F.regexp_replace("unusual", f"[^{pattern}]+", "")).cast("long")

    length = F.col("length")
    pattern_counts = [F.col(name) for name in _CLASS_PATTERNS]
    class_counts = [
        length - F.col("word_chars"),
        F.col("word_chars") - reduce(add, pattern_counts),
        *pattern_counts,
    ]
    return (
        texts.withColumn("words", split_words("text"))
        # Most characters are a-z or whitespace. Strip them so the slower patterns scan less text.
        .withColumn("unusual", F.regexp_replace(null_to_empty("text"), r"[a-z\s]+", ""))
        .withColumns(
            {
                "length": F.length(null_to_empty("text")),
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.concat_ws("", "words")).cast("long"),
                "n_symbols": count_chars("#*$%&|<>"),
                **{
                    name: count_chars(pattern)
                    for name, pattern in _CLASS_PATTERNS.items()
                },
            }
        )
        .withColumn(
            "characters",
            F.array(*(F.try_divide(count, length) for count in class_counts)),
        )
    )


def _with_repetition_counts(stats_df: DataFrame) -> DataFrame:
    """Add ``n_dup_lines`` and ``n_repeat_words``. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = F.greatest(F.size("words") - 2, F.lit(0))
    shifted_words = [
        F.slice("words", i, n_trigrams).alias(f"word_{i}") for i in (1, 2, 3)
    ]
    starts = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams)

    def equals_next(index: Column) -> Column:
        # Adjacent trigrams usually differ in their last word, so compare that first.
        current = F.get("windows", index)
        following = F.get("windows", index + 1)
        return reduce(
            and_, (current[f"word_{n}"] == following[f"word_{n}"] for n in (3, 2, 1))
        )

    def get_word_positions(index: Column) -> Column:
        pair_starts = [F.get("windows", index + offset)["start"] for offset in (0, 1)]
        return F.array(
            *(start + offset for start in pair_starts for offset in range(3))
        )

    repeated_positions = F.flatten(
        F.transform(F.filter(starts, equals_next), get_word_positions)
    )
    return stats_df.withColumns(
        {
            "windows": F.sort_array(
                F.arrays_zip(*shifted_words, starts.alias("start"))
            ),
            "lines": F.filter(
                split_lines(null_to_empty("text")), lambda line: line.rlike(r"\S")
            ),
        }
    ).withColumns(
        {
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast(
                "long"
            ),
            "n_repeat_words": F.size(F.array_distinct(repeated_positions)).cast("long"),
        }
    )


def _with_nearest_reference(
    stats_df: DataFrame, references: Sequence[LanguageReference], rules: QualityRules
) -> DataFrame:
    """Add ``nearest``: the best-matching reference, its distances, and a ``too_far`` flag."""
    n_words = F.col("n_words")
    vocabulary = sorted({word for reference in references for word in reference.words})
    references_col = F.from_json(
        F.lit(json.dumps([asdict(ref) for ref in references])), _REFERENCES_SCHEMA
    )

    def to_freq_entry(word: Column) -> Column:
        return F.struct(
            word, (F.size("common") - F.size(F.array_remove("common", word))) / n_words
        )

    def append_other_bucket(freqs: Column) -> Column:
        return F.concat(freqs, F.array(F.greatest(1 - _array_sum(freqs), F.lit(0.0))))

    def is_applicable(reference: Column) -> Column:
        has_enough_documents = reference["documents"] >= rules.min_reference_documents
        return (n_words > 0) & (
            has_enough_documents | reference["lang"].eqNullSafe(F.col("lang"))
        )

    def compute_distances(reference: Column) -> Column:
        doc_freqs = F.transform(
            reference["words"], lambda w: F.coalesce(F.col("shares")[w], F.lit(0.0))
        )
        word_histograms = map(
            append_other_bucket, (doc_freqs, reference["word_shares"])
        )
        character_histograms = (F.col("characters"), reference["characters"])
        return F.struct(
            reference["lang"].alias("lang"),
            jensen_shannon_distance(*character_histograms).alias("character_distance"),
            jensen_shannon_distance(*word_histograms).alias("word_distance"),
        )

    def add_sort_keys(candidate: Column) -> Column:
        character_distance = candidate["character_distance"]
        word_distance = candidate["word_distance"]
        too_far = (character_distance > rules.max_character_distance) | (
            (n_words >= rules.min_words_for_word_distance)
            & (word_distance > rules.max_word_distance)
        )
        return F.struct(
            too_far.alias("too_far"),
            (character_distance + word_distance).alias("total"),
            candidate["lang"].alias("lang"),
            character_distance.alias("character_distance"),
            word_distance.alias("word_distance"),
        )

    candidates = F.transform(
        F.transform(F.filter(references_col, is_applicable), compute_distances),
        add_sort_keys,
    )
    return (
        stats_df.withColumn(
            "common", F.filter("words", lambda word: word.isin(vocabulary))
        )
        .withColumn(
            "shares",
            F.map_from_entries(F.transform(F.array_distinct("common"), to_freq_entry)),
        )
        .withColumn("nearest", F.array_min(candidates))
    )
