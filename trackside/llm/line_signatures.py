"""Compute line signatures for the similarity join using only built-in DataFrame functions.

Each distinct word in a line becomes a *token*: a long with the word's frequency class in the bits
above its 32-bit hash. A signature consists of the ``size`` of the token set, a ``prefix`` of its
smallest tokens, and two bitmaps. Each word flips the bit of ``parity`` indexed by the lowest six
bits of its hash, and the same bit of ``half_parity`` if the hash is negative.

The join is exact under any word ordering, so counter and token collisions only produce extra
candidates. Hashing words to shared counters keeps the frequency table a fixed size for any
vocabulary, and avoids the shuffles needed to join every word to its count.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.session import default_settings
from trackside.workspace import materialize

HASH_BITS = 32

_RARE_WHITESPACE = "\t\v\f\r"

_FAST_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_VECTORIZED_MAP_CONF = "spark.sql.codegen.aggregate.map.vectorized.enable"

# Spark disallows subqueries in lambdas because they might reference a lambda variable.
# The subquery used here does not.
_LAMBDA_SUBQUERIES_CONF = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)


class SignatureBackend(NamedTuple):
    """The two word-level steps: converting lines to word sets, and word sets to signatures."""

    word_sets: Callable[[DataFrame], DataFrame]
    signatures: Callable[[DataFrame, Fraction, int], DataFrame]


def to_word_sets(
    lines: DataFrame, hash_fn: Callable[[Column], Column] = F.hash
) -> DataFrame:
    """Replace each line's ``content`` with ``words``, an array of one hash per distinct word."""
    content = F.col("content")
    # Java splits on a single literal character several times faster than on a character class.
    needs_regex = F.greatest(*(content.contains(char) for char in _RARE_WHITESPACE))
    raw_words = F.when(needs_regex, F.split(content, r"\s")).otherwise(
        F.split(content, " ")
    )
    # The explode lets codegen build the set; inside the transform it would be interpreted.
    word_sets = lines.withColumn(
        "words", F.explode(F.array(F.array_except(raw_words, F.lit([""]))))
    )
    return word_sets.withColumn(
        "words", F.transform("words", lambda w: hash_fn(w))
    ).drop("content")


def to_signatures(
    word_sets: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Replace each line's ``words`` with its signature, using frequencies from ``word_sets``."""
    frequency_classes = compute_frequency_classes(word_sets, counter_bits).scalar()

    def to_token(word: Column) -> Column:
        # Spark only uses a primitive sort when the array elements are non-nullable.
        return F.coalesce(
            frequency_classes[_counter_index(word, counter_bits)] + word, F.lit(0)
        )

    def flip_bit(bitmap: Column, word: Column) -> Column:
        # shiftleft uses only the lowest six bits of the shift amount.
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), word)
        )

    def flip_bit_if_negative(bitmap: Column, word: Column) -> Column:
        return F.call_function("if", word < 0, flip_bit(bitmap, word), bitmap)

    # Use a scalar subquery: a literal table would be printed in full in every plan description.
    with default_settings(word_sets.sparkSession, {_LAMBDA_SUBQUERIES_CONF: "true"}):
        tokens_df = word_sets.withColumn(
            "tokens", F.sort_array(F.transform("words", to_token))
        )
    prefix_length = floor_multiply(F.size("tokens"), 1 - threshold).cast("int") + 1
    return tokens_df.select(
        *word_sets.drop("words").columns,
        F.size("tokens").alias("size"),
        F.aggregate("words", F.lit(0).cast("long"), flip_bit).alias("parity"),
        F.aggregate("words", F.lit(0).cast("long"), flip_bit_if_negative).alias(
            "half_parity"
        ),
        F.slice("tokens", 1, prefix_length).alias("prefix"),
    )


def floor_multiply(count: Column, ratio: Fraction) -> Column:
    """Return ``floor(count * ratio)`` using integer arithmetic, so ties at the threshold match."""
    return F.call_function(
        "div", count.cast("long") * ratio.numerator, F.lit(ratio.denominator)
    )


def compute_frequency_classes(word_sets: DataFrame, counter_bits: int) -> DataFrame:
    """Return a single array holding the frequency class of each counter.

    Classes increase with the count and are already shifted into a token's high bits.
    """

    def collect_sorted(sort_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(sort_col, "classes")))["classes"]

    spark = word_sets.sparkSession
    words = word_sets.select(F.explode("words").alias("word"))
    counts = words.groupBy(
        _counter_index(F.col("word"), counter_bits).alias("counter")
    ).count()
    all_counters = spark.range(1 << counter_bits).withColumn("count", F.lit(1))
    frequency_class = F.floor(4 * F.log2(F.sum("count")))
    classes_df = (
        counts.union(all_counters)
        .groupBy("counter")
        .agg(F.shiftleft(frequency_class, HASH_BITS).alias("classes"))
        .groupBy(F.shiftright("counter", 13).alias("stretch"))
        .agg(collect_sorted("counter").alias("classes"))
        .agg(F.flatten(collect_sorted("stretch")).alias("classes"))
    )
    agg_conf = {
        _FAST_MAP_BITS_CONF: str(max(counter_bits, 16)),
        _VECTORIZED_MAP_CONF: "true",
    }
    with default_settings(spark, agg_conf):
        return materialize(classes_df, "rarity-classes")


def _counter_index(word: Column, counter_bits: int) -> Column:
    return F.shiftrightunsigned(word, HASH_BITS - counter_bits)


JVM_BACKEND = SignatureBackend(to_word_sets, to_signatures)
