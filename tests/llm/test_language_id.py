"""Test cross-parsing against a naive substring search, and accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from tests.builders import load_rows
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    LANGUAGES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from trackside.llm import plans
from trackside.llm.language_id import (
    SuffixAutomaton,
    fit_language_models,
    filter_identified_documents,
    predict_language,
)


@pytest.fixture(scope="module")
def automata(spark):
    labelled_rows = [
        (n, generate_text(n, 200, lang), lang) for lang in LANGUAGES for n in range(10)
    ]
    edge_case_rows = [
        (None, None, "en"),
        (1, generate_text(0), None),
        (2, "123", "digits"),
        (3, "zq", "tiny"),
    ]
    duplicate_rows = labelled_rows[:1] * 50
    return fit_language_models(
        with_conflicting_columns(
            make_documents_df(spark, labelled_rows + edge_case_rows + duplicate_rows)
        )
    )


def test_phrase_count_matches_greedy_longest_match_parse():
    rng = random.Random(0)
    for _ in range(200):
        reference = bytes(rng.choices(b"abc", k=rng.randrange(1, 60)))
        text = bytes(rng.choices(b"aabbccd", k=40))
        expected_count, start = 0, 0
        while start < len(text):
            lengths = range(2, len(text) - start + 1)
            start += max(
                (n for n in lengths if text[start : start + n] in reference), default=1
            )
            expected_count += 1
        padded_batch = np.frombuffer(text + bytes(5), np.uint8)[:, None]
        assert SuffixAutomaton.of(reference).count_phrases(padded_batch).tolist() == [
            expected_count
        ]


def test_predicts_language_for_edge_case_rows(spark, automata):
    assert list(automata) == ["de", "en", "ru", "tiny"]
    expected = {
        None: "und",
        "": "und",
        "12 + 3!": "und",
        generate_text(50, 8, "de"): "de",
        generate_text(51, 30, "ru").upper(): "ru",
        generate_text(52, 500, "de") + generate_text(53, 100_000, "en"): "en",
    }
    docs_df = make_documents_df(spark, [(None, text) for text in expected] * 2)
    actual = to_tuples(docs_df.select("text", predict_language("text", automata)))
    assert len(actual) == 2 * len(expected)
    for text, prediction in actual:
        assert prediction["lang_pred"] == expected[text]
        assert (
            prediction["score"] == 0
            if expected[text] == "und"
            else 0.2 < prediction["score"] <= 1
        )


def test_filter_keeps_known_languages_regardless_of_label(spark, automata):
    rows = [
        (1, generate_text(60), "de"),
        (2, generate_text(61, 60, "ru")),
        (3, "漢字文章" * 30),
        (4, "42"),
        (5,),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = filter_identified_documents(docs_df, automata)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "lang", "score"),
        [(1, "de", "own"), (2, None, "own")],
    )
    assert_rows_equal(
        filter_identified_documents(docs_df, {}).select("doc_id"), [(1,), (2,), (3,)]
    )


def test_handles_ties_and_missing_labels(spark):
    docs_df = make_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    tied_df = docs_df.select(
        predict_language("text", fit_language_models(docs_df)).alias("found")
    )
    assert_rows_equal(tied_df.select("found.*"), [("a", 0.0)] * 2)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_models(docs_df, max_languages=1)

    assert fit_language_models(make_documents_df(spark, [])) == {}
    assert_rows_equal(
        docs_df.select(predict_language("text", {})["lang_pred"]), [("und",)] * 2
    )
    assert (
        make_documents_df(spark, []).select(predict_language("text", {})).collect()
        == []
    )


def test_held_out_accuracy(spark, system_dir):
    labels = {row["doc_id"]: row["lang"] for row in load_rows(system_dir, "documents")}
    predictions = plans.predicted_languages(spark, system_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )
