"""Test line deduplication against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_documents_df, with_conflicting_columns, extract_words
from trackside.llm import line_dedup, plans
from trackside.llm.line_dedup import dedup_lines
from trackside.llm.line_signatures import JVM_BACKEND, to_signatures, to_word_sets
from trackside.llm.line_signatures_arrow import ARROW_BACKEND
from trackside.workspace import materialize

parametrize_signature_backends = pytest.mark.parametrize(
    "sign", [JVM_BACKEND, ARROW_BACKEND], ids=["jvm", "arrow"]
)


def brute_force_dedup(rows: list[tuple[int, str]], threshold: str) -> list[tuple]:
    seen_word_sets = []
    expected = []
    min_jaccard = Fraction(threshold)
    for doc_id, text in sorted(rows):
        lines, removed_lines = text.split("\n"), []
        for line_index, words in enumerate(set(extract_words(line)) for line in lines):
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
            )
            if words and any(
                intersection_size * min_jaccard.denominator
                >= (total_size - intersection_size) * min_jaccard.numerator
                for intersection_size, total_size in overlaps
            ):
                removed_lines.append(line_index)
            seen_word_sets.append(words)
        deduped_text = "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in removed_lines
        )
        expected.append((doc_id, deduped_text, len(lines), removed_lines))
    return expected


def select_result_columns(df):
    return df.select("doc_id", "text", "n_lines", "removed_lines")


@parametrize_signature_backends
@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_near_duplicates_around_threshold_match_brute_force(spark, threshold, sign):
    rng = random.Random(threshold)
    base_lines = [
        [f"w{rng.randrange(400)}" for _ in range(size)]
        for size in (2, 5, 9, 30, 30, 300)
    ]

    def generate_variant() -> str:
        mutation_rate = rng.random() * (1.1 - float(threshold))
        words = [w for w in rng.choice(base_lines) if rng.random() > mutation_rate / 2]
        return " ".join(
            f"w{rng.randrange(900)}" if rng.random() < mutation_rate else w
            for w in words
        )

    rows = [
        (doc_id, "\n".join(generate_variant() for _ in range(4)))
        for doc_id in range(150)
    ]
    expected = brute_force_dedup(rows, threshold)
    assert 150 < sum(len(row[3]) for row in expected) < 570
    # With so few frequency counters, the word ordering is nearly arbitrary.
    assert_rows_equal(
        select_result_columns(
            dedup_lines(make_documents_df(spark, rows), float(threshold), 1, 6, sign)
        ),
        expected,
    )


@parametrize_signature_backends
def test_deduplicates_known_examples_and_edge_case_rows(spark, sign):
    long_line = " ".join(map(str, range(60_000)))
    rows = [
        (None, "first of all"),
        (1, "a b c d e\n\n \nd c b a\nall of first"),
        # "b c d e f" matches only "a b c d e f", which is itself removed as a near-duplicate.
        (2, "a b c d e f\nb c d e f\nA B C D E\nv w x y z\n\n"),
        (3, "u w x y z"),
        (3, "u w x y z"),
        (4, None),
        (5, ""),
        (6, long_line),
        (7, f"{long_line}\tand\rmore"),
    ]
    deduped_df = dedup_lines(
        with_conflicting_columns(make_documents_df(spark, rows)), sign=sign
    )
    assert_rows_equal(
        select_result_columns(deduped_df),
        [
            (None, "first of all", 1, []),
            (1, "a b c d e\n\n ", 5, [3, 4]),
            (2, "A B C D E\nv w x y z\n\n", 6, [0, 1]),
            (3, "u w x y z", 1, []),
            (3, "u w x y z", 1, []),
            (4, None, 0, []),
            (5, "", 1, []),
            (6, long_line, 1, []),
            (7, "", 1, [0]),
        ],
    )
    assert_rows_equal(
        deduped_df.select("row", "numbers", "row_hash").distinct(), [("own",) * 3]
    )


def test_keeps_lines_shorter_than_min_words(spark):
    deduped_df = dedup_lines(
        make_documents_df(spark, [(1, "Yes.\nYes.\na b c\nc b a")]), min_words=3
    )
    assert_rows_equal(
        select_result_columns(deduped_df), [(1, "Yes.\nYes.\na b c", 4, [3])]
    )


@parametrize_signature_backends
def test_handles_empty_input(spark, sign):
    assert dedup_lines(make_documents_df(spark, []), sign=sign).collect() == []


def test_default_signatures_are_computed_in_jvm(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b"), (2, "b " * 30 + "c"), *[(3, "a c x")] * 9]
    )
    signatures_df = to_signatures(
        to_word_sets(docs_df.selectExpr("text AS content")), Fraction(4, 5), 16
    )
    plan = signatures_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow", plan)
    assert len(plan) < 10_000
    # Each line's prefix is its word that occurs in the fewest lines, which is "b" for both.
    assert (
        len({tuple(row.prefix) for row in signatures_df.filter("size = 2").collect()})
        == 1
    )


def test_sample_corpus_matches_brute_force(spark, small_dir, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    assert_rows_equal(
        select_result_columns(plans.deduplicated_lines(spark, small_dir)),
        brute_force_dedup(rows, "0.8"),
    )


def test_plan_runs_no_python_on_executors(spark, tmp_path, monkeypatch):
    physical_plans = []

    def recording_materialize(df, label):
        physical_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(line_dedup, "materialize", recording_materialize)
    make_documents_df(spark, [(1, "a b c\nc b a")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        select_result_columns(plans.deduplicated_lines(spark, str(tmp_path))),
        [(1, "a b c", 2, [1])],
    )
    assert physical_plans and not any(
        re.search("Python|Arrow", plan) for plan in physical_plans
    )
