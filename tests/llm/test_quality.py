"""Check quality counts against plain Python, and filtering against synthetic junk and labels."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import load_rows
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    LANGUAGES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    extract_words,
)
from trackside.llm import plans
from trackside.llm.quality import (
    assess_quality,
    fit_references,
    jensen_shannon_distance,
    filter_by_quality,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, len(words) < 50 or 2 * len(repeated) > len(words)


@pytest.fixture(scope="module")
def references(spark):
    clean_rows = [
        (n, generate_text(n, 300, lang), lang) for lang in LANGUAGES for n in range(20)
    ]
    edge_case_rows = [
        (None,),
        (1, "", "en"),
        (2, "#1 | #2 | #3", "en"),
        (3, generate_text(0).upper(), "shouted"),
    ]
    return fit_references(
        with_conflicting_columns(make_documents_df(spark, clean_rows + edge_case_rows))
    )


def test_references_match_clean_text_distribution(references):
    english = next(reference for reference in references if reference.lang == "en")
    assert set(english.words[:8]) == set(LANGUAGES["en"][0].split())
    assert sum(english.word_shares[:8]) == pytest.approx(0.3 * 0.8, abs=0.02)
    # Character classes: whitespace, lowercase, uppercase, digits, punctuation and symbols.
    assert english.characters == pytest.approx(
        [0.16, 0.81, 0.016, 0, 0.016, 0], abs=0.005
    )


def test_jensen_shannon_distance(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    actual_df = spark.range(1).select(
        [jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs]
    )
    assert_rows_equal(actual_df, [(0.0, 1.0, math.sqrt(1.5 - 0.75 * math.log2(3)))])


def test_counts_for_edge_case_rows(spark, references):
    unique_words = " ".join(map(str, range(50)))
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a a a",
        "a b c x a b c",
        "x\n\nx\n \n \nx \nx\r",
    ]
    texts += ["😀 <é>\xa0&", "a", "a b\vc\fa\rb\tc"]
    texts += [
        f"{unique_words} {'z ' * 50}",
        f"{unique_words} {'z ' * 51}",
        generate_text(1, 60_000),
    ]
    rows = [(None if n % 5 == 0 else n // 2, text) for n, text in enumerate(texts)]
    assessed_df = assess_quality(
        with_conflicting_columns(make_documents_df(spark, rows)), references
    )
    assert_rows_equal(
        assessed_df.select(*COUNT_COLUMNS, "base_failed"),
        [compute_expected_counts(*row) for row in rows],
    )
    assert_rows_equal(
        assessed_df.select("words", "row", "length").distinct(), [("own",) * 3]
    )


def test_drops_junk_and_keeps_clean_text_regardless_of_language_label(
    spark, references
):
    words = extract_words(generate_text(99, 200))
    # These low-quality texts are synthetic.
    junk_texts = [
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word} {n}" for n, word in enumerate(words, 1000)),
        " ".join(word for word in words if len(word) > 4),
        generate_text(98, 49),
    ]
    rows = [(0, text, "en") for text in junk_texts]
    rows += [
        (1, generate_text(97, 50), "en"),
        (2, generate_text(96, 200, "ru"), "de"),
        (3, generate_text(95, 5000, "de")),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = filter_by_quality(input_df, references)
    assert filtered_df.columns == input_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "kept"), [(1, "own"), (2, "own"), (3, "own")]
    )


def test_falls_back_to_base_rules_without_references(spark):
    assert fit_references(make_documents_df(spark, [])) == []
    assert filter_by_quality(make_documents_df(spark, []), []).collect() == []
    assessed_df = assess_quality(
        make_documents_df(spark, [(1, generate_text(1)), (2, "short")]), []
    )
    assert_rows_equal(
        assessed_df.select("kept", "word_distance"), [(True, None), (False, None)]
    )


def test_sample_corpus_verdicts_match_labels(spark, system_dir):
    verdicts_df = plans.quality_verdicts(spark, system_dir)
    assert not re.search(
        "Python|Arrow|Exchange", verdicts_df._jdf.queryExecution().toString()
    )
    actual = verdicts_df.toArrow()
    texts = [(row["doc_id"], row["text"]) for row in load_rows(system_dir, "documents")]
    assert_rows_equal(
        actual.select([*COUNT_COLUMNS, "base_failed"]),
        [compute_expected_counts(*row) for row in texts],
    )

    is_high_quality = {
        row["doc_id"]: row["quality"] == 1 for row in load_rows(system_dir, "labels")
    }
    confusion_matrix = Counter(
        (is_high_quality[doc_id], kept)
        for doc_id, base_failed, kept in to_tuples(
            actual.select(["doc_id", "base_failed", "kept"])
        )
        if doc_id in is_high_quality and not base_failed
    )
    assert confusion_matrix[True, False] <= 0.02 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]
