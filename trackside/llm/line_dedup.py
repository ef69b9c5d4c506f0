"""Remove duplicate and near-duplicate lines using an exact set-similarity join.

Each line is represented as a set of words. Two sets can only be similar if their prefixes (the few
rarest words of each) overlap, so lines are joined on prefix tokens only (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Length, positional and bitmap filters prune
most candidate pairs within the join, and the rest are verified by exact Jaccard similarity. The
filters produce no false negatives. By default, every step is a DataFrame operation.
"""

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.line_signatures import (
    JVM_BACKEND,
    SignatureBackend,
    floor_multiply,
    to_word_sets,
)
from trackside.llm.text import let, split_lines
from trackside.primitives.joins import skew_safe_join
from trackside.workspace import materialize

# The number of candidates per line grows by this factor with each verification pass.
_TIER_GROWTH_FACTOR = 8

_NULL_ID = -(1 << 63)
_DOCUMENT_KEY = ["row_hash", "doc_order"]
_SIGNATURE_COLUMNS = ["size", "parity", "half_parity"]


def dedup_lines(
    documents_df: DataFrame,
    threshold: float = 0.8,
    min_words: int = 1,
    counter_bits: int = 20,
    sign: SignatureBackend = JVM_BACKEND,
) -> DataFrame:
    """Remove lines of ``text`` whose Jaccard similarity to an earlier line reaches ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the text. An
    earlier line counts as a match even if it is itself removed. Words are compared without
    normalization. Lines with fewer than ``min_words`` words, such as blank lines, are always kept
    and never match. Word frequencies are estimated with ``2 ** counter_bits`` hashed counters.
    Both ``counter_bits`` and the signature backend ``sign`` affect only performance;
    ``line_signatures_arrow`` provides a Python backend that uses less CPU.

    Returns every row with the deduplicated ``text``, the original line count ``n_lines`` and the
    zero-based ``removed_lines``, overwriting existing columns with those names. Null text stays
    null, and text with every line removed becomes empty. A null ``doc_id`` sorts first. Texts with
    the same id are ordered by hash, and rows with the same id and hash count as one document.
    """
    if not 0 < threshold <= 1 or min_words < 1:
        raise ValueError("threshold must lie in (0, 1] and min_words must be positive")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    min_words_pattern = rf"\A(?:\s*+\S++){{{min_words}}}"
    key_columns = [
        F.xxhash64("doc_id", "text").alias("row_hash"),
        F.coalesce("doc_id", F.lit(_NULL_ID)).alias("doc_order"),
    ]
    texts_df = documents_df.select(*key_columns, "text")

    lines_df = (
        texts_df.select(
            *_DOCUMENT_KEY, F.posexplode(split_lines("text")).alias("number", "content")
        )
        .filter(F.col("content").rlike(min_words_pattern))
        .select(F.struct("doc_order", "row_hash", "number").alias("line"), "content")
    )
    signatures_df = _sign_distinct_lines(lines_df, sign, min_jaccard, counter_bits)
    retained_df = _group_by_document(
        signatures_df.join(
            _find_near_duplicate_lines(texts_df, signatures_df, min_jaccard),
            "line_id",
            "left_anti",
        )
    )

    # Pack the input columns into a struct to avoid name collisions in the join.
    packed_df = documents_df.select(
        *key_columns, F.struct("*").dropFields("n_lines", "removed_lines").alias("row")
    )
    dedup_result = let(
        split_lines("row.text"),
        lambda text_lines: _remove_duplicate_lines(
            text_lines, F.col("numbers"), min_words_pattern
        ),
    )
    return (
        packed_df.join(retained_df, _DOCUMENT_KEY, "left")
        .select("row", F.inline(F.array(dedup_result)))
        .withColumn("row", F.col("row").withField("text", F.col("text")))
        .select("row.*", "n_lines", "removed_lines")
    )


def _sign_distinct_lines(
    lines_df: DataFrame,
    sign: SignatureBackend,
    min_jaccard: Fraction,
    counter_bits: int,
) -> DataFrame:
    """Return each distinct line's ``line_id``, signature and first occurrence (``line``).

    Tokenization is the most expensive step, so the word sets are persisted to disk and reused for
    both frequency counting and ordering. Spark recomputes them if an executor is lost.
    """
    word_sets_df = sign.word_sets(lines_df.withColumn("digest", F.xxhash64("content")))
    word_sets_df.persist(StorageLevel.DISK_ONLY)
    try:
        distinct_df = (
            sign.signatures(word_sets_df, min_jaccard, counter_bits)
            .groupBy("digest", *_SIGNATURE_COLUMNS)
            .agg(F.min("line").alias("line"), F.first("prefix").alias("prefix"))
            .select(
                F.monotonically_increasing_id().alias("line_id"),
                *_SIGNATURE_COLUMNS,
                "line",
                "prefix",
            )
        )
        return materialize(distinct_df, "distinct-lines")
    finally:
        word_sets_df.unpersist()


def _group_by_document(lines: DataFrame) -> DataFrame:
    return (
        lines.select("line.*")
        .groupBy(_DOCUMENT_KEY)
        .agg(F.collect_list("number").alias("numbers"))
    )


def _remove_duplicate_lines(
    lines: Column, retained_indices: Column, min_words_pattern: str
) -> Column:
    """Drop lines that match ``min_words_pattern`` and are not in ``retained_indices``.

    Returns a struct of ``text``, ``n_lines`` and ``removed_lines``.
    """
    indices = F.transform(lines, lambda _, index: index)
    candidate_indices = F.array_except(indices, F.coalesce(retained_indices, F.array()))

    def build_result(removed_indices: Column) -> Column:
        remaining_lines = F.transform(
            F.array_except(indices, removed_indices), lambda index: lines[index]
        )
        return F.struct(
            F.array_join(remaining_lines, "\n").alias("text"),
            F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(removed_indices, F.array()).alias("removed_lines"),
        )

    return let(
        F.filter(
            candidate_indices, lambda index: lines[index].rlike(min_words_pattern)
        ),
        build_result,
    )


def _build_prefix_postings(lines: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return one row per prefix ``token``, with the largest set size it can match (``reach``).

    Similar sets overlap in at least ``min_jaccard / (1 + min_jaccard)`` of their combined size. If
    this is their rarest shared token, that overlap must fit in the suffix starting at the token.
    """
    suffix_size = F.col("size") - F.col("position")
    max_match_size = floor_multiply(
        suffix_size, (1 + min_jaccard) / min_jaccard
    ) - F.col("size")
    tokens_df = lines.select("*", F.posexplode("prefix").alias("position", "token"))
    return tokens_df.select(
        "line_id", *_SIGNATURE_COLUMNS, "token", max_match_size.alias("reach")
    )


def _is_candidate_pair(min_jaccard: Fraction) -> Column:
    """Check whether postings ``a`` and ``b`` can be the rarest shared word of two similar lines.

    The ``reach`` checks implement the positional filter and, at the first position, the length
    filter. Each differing bit in the parity bitmaps implies a word found in only one line (Sandes
    et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2020).
    """

    def xor_bitmaps(column_name: str) -> Column:
        return F.col(f"a.{column_name}").bitwiseXOR(F.col(f"b.{column_name}"))

    half_parity_xor = xor_bitmaps("half_parity")
    hamming_distance = F.bit_count(half_parity_xor) + F.bit_count(
        half_parity_xor.bitwiseXOR(xor_bitmaps("parity"))
    )
    return (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("b.size") <= F.col("a.reach"))
        & (F.col("a.size") <= F.col("b.reach"))
        & (
            hamming_distance
            <= floor_multiply(
                F.col("a.size") + F.col("b.size"), (1 - min_jaccard) / (1 + min_jaccard)
            )
        )
        & (F.col("a.line_id") != F.col("b.line_id"))
    )


def _find_near_duplicate_lines(
    texts: DataFrame, lines: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the ``line_id`` of each distinct line that is similar to an earlier one.

    One match is enough to remove a line, so a cluster of near-duplicates needs no all-pairs
    comparison. Each pass compares the still unmatched lines with a larger tier of the lines that
    share a prefix token, until all candidates have been checked.
    """
    postings_df = _build_prefix_postings(lines, min_jaccard)
    candidate_postings_df = postings_df.alias("a").join(
        postings_df.alias("b"), _is_candidate_pair(min_jaccard), "left_semi"
    )
    candidate_postings_df = materialize(candidate_postings_df, "line-postings")
    candidate_lines_df = lines.join(
        candidate_postings_df.select("line_id").distinct(), "line_id", "left_semi"
    )
    word_sets_df = materialize(
        _lookup_word_sets(candidate_lines_df, texts), "line-words"
    )
    tiered_df = materialize(
        _assign_tiers(candidate_postings_df, word_sets_df), "line-tiers"
    )

    line_words_df = word_sets_df.select("line_id", "words")
    partner_words_df = line_words_df.toDF("partner", "partner_words")
    overlap = F.size(F.array_intersect("words", "partner_words"))
    is_similar = F.size("words") + F.size("partner_words") <= floor_multiply(
        overlap, 1 + 1 / min_jaccard
    )

    matched_df = word_sets_df.select("line_id").filter(F.lit(False))
    for tier in range(tiered_df.select(F.max("tier") + 1).first()[0] or 0):
        unmatched_df = tiered_df.filter(F.col("last_tier") >= tier).join(
            matched_df, "line_id", "left_anti"
        )
        current_tier_df = tiered_df.filter(F.col("tier") == tier)
        pairs_df = (
            unmatched_df.alias("a")
            .join(
                current_tier_df.alias("b"),
                _is_candidate_pair(min_jaccard) & (F.col("b.line") < F.col("a.line")),
            )
            .select("a.line_id", F.col("b.line_id").alias("partner"))
            .distinct()
            .transform(skew_safe_join, line_words_df, "line_id")
            .transform(skew_safe_join, partner_words_df, "partner")
        )
        matched_df = matched_df.union(
            materialize(pairs_df.filter(is_similar).select("line_id"), "line-matches")
        )
    return matched_df


def _assign_tiers(postings_df: DataFrame, word_sets_df: DataFrame) -> DataFrame:
    """Hash each token's postings into geometrically growing tiers and add their ``line``."""

    def get_tier(rank: Column) -> Column:
        return F.floor(F.log(float(_TIER_GROWTH_FACTOR), 1 + rank))

    token_counts_df = postings_df.groupBy("token").agg(F.count("*").alias("crowd"))
    uniform_hash = F.shiftrightunsigned(F.xxhash64("line_id"), 11) / (1 << 53)
    return (
        skew_safe_join(postings_df, token_counts_df, "token")
        .withColumns(
            {
                "tier": get_tier(uniform_hash * F.col("crowd")),
                "last_tier": get_tier(F.col("crowd")),
            }
        )
        .join(word_sets_df.select("line_id", "line"), "line_id")
        .drop("crowd")
    )


def _lookup_word_sets(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each line in its source text and return its ``line_id``, ``line`` and ``words``."""

    def attach_content(text_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("content", text_lines[ref.line.number])
        )

    line_refs = F.collect_list(F.struct("line_id", "line")).alias("wanted")
    return (
        texts.join(
            lines.select("line.*", "*").groupBy(_DOCUMENT_KEY).agg(line_refs),
            _DOCUMENT_KEY,
        )
        .dropDuplicates(_DOCUMENT_KEY)
        .select(F.inline(let(split_lines("text"), attach_content)))
        .transform(to_word_sets, F.xxhash64)
    )
