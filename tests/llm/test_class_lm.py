"""Test the class-based language model on reference counts, known classes and held-out text."""

import math
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.builders import load_rows
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    extract_words,
)
from trackside.llm import plans, token_chunks, word_exchange
from trackside.llm.class_lm import END_TOKEN, fit_class_model, score_documents
from trackside.llm.exchange import (
    find_best_moves,
    count_class_bigrams,
    fit_exchange_clustering,
)
from trackside.llm.statements import UNIGRAM_SCORES_SQL
from trackside.workspace import materialize


def reference_log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    class_bigrams = count_class_bigrams(bigrams, classes, classes.max() + 1)
    class_counts = class_bigrams.sum(axis=0)
    return sum(
        n * math.log(n / class_counts[a] / class_counts[b])
        for (a, b), n in np.ndenumerate(class_bigrams)
        if n
    )


def count_bigrams(token_ids: list[int]) -> np.ndarray:
    bigrams = np.zeros((max(token_ids) + 1,) * 2)
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    return bigrams


def test_exchange_clustering_recovers_known_classes():
    rng = random.Random(0)
    true_classes = [range(1, 4), range(4, 12), range(12, 18)]
    token_ids = [
        word for _ in range(500) for word in (*map(rng.choice, true_classes), 0)
    ]
    classes = fit_exchange_clustering(count_bigrams(token_ids), 4)
    assert sorted(
        map(sorted, (set(classes[list(word_ids)]) for word_ids in true_classes))
    ) == [[1], [2], [3]]


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = count_bigrams(random.Random(1).choices(range(12), k=300))
    classes = fit_exchange_clustering(bigrams, 4, max_sweeps=100, min_gain=1e-12)
    for word_id in range(1, 12):
        for target_class in range(1, 4):
            candidate = np.where(np.arange(12) == word_id, target_class, classes)
            assert (
                reference_log_likelihood(bigrams, candidate)
                <= reference_log_likelihood(bigrams, classes) + 1e-9
            )


def test_best_moves_match_brute_force_search():
    rng = random.Random(2)
    bigrams = count_bigrams(
        [*range(30), *rng.choices(range(20), range(20, 0, -1), k=400)]
    )
    classes = np.array([0, 1, 2, 3, 4, 4, *rng.choices(range(1, 5), k=24)])
    self_bigrams = np.diagonal(bigrams)
    one_hot = np.eye(5)[classes]
    off_diagonal = bigrams - np.diag(self_bigrams)
    contexts = np.column_stack(
        [off_diagonal @ one_hot, off_diagonal.T @ one_hot, self_bigrams]
    ).astype(np.int64)
    best_classes, gains = find_best_moves(
        contexts, classes, count_class_bigrams(bigrams, classes, 5)
    )
    assert (best_classes[0], gains[0]) == (0, 0)
    for word_id in range(1, 30):
        candidates = [
            np.where(np.arange(30) == word_id, target_class, classes)
            for target_class in range(1, 5)
        ]
        candidate_gains = [
            reference_log_likelihood(bigrams, candidate)
            - reference_log_likelihood(bigrams, classes)
            for candidate in candidates
        ]
        assert [
            gains[word_id],
            candidate_gains[best_classes[word_id] - 1],
        ] == pytest.approx([max(candidate_gains)] * 2, abs=1e-9)


def test_context_deltas_cover_only_neighbours_of_moved_words():
    token_ids = [
        *range(300),
        7,
        7,
        7,
        8,
        *random.Random(3).choices(range(300), k=2000),
        8,
    ]
    bigrams = count_bigrams(token_ids)

    def count_contexts(classes: np.ndarray) -> np.ndarray:
        self_bigrams = np.diagonal(bigrams)
        one_hot = np.eye(5)[classes]
        off_diagonal = bigrams - np.diag(self_bigrams)
        return np.column_stack(
            [off_diagonal @ one_hot, off_diagonal.T @ one_hot, self_bigrams]
        ).ravel()

    def compute_deltas(old: np.ndarray | None, new: np.ndarray) -> dict[int, int]:
        return dict(
            zip(
                *word_exchange.compute_context_changes(np.array(token_ids), old, new, 5)
            )
        )

    old = (np.arange(300) % 5).astype(np.uint8)
    new = old.copy()
    new[[0, 7, 8]] = 1, 3, 2
    assert compute_deltas(None, old) == {
        key: n for key, n in enumerate(count_contexts(old)) if n
    }
    assert compute_deltas(old, new) == {
        key: n for key, n in enumerate(count_contexts(new) - count_contexts(old)) if n
    }
    assert len(compute_deltas(old, new)) < len(compute_deltas(None, new)) / 10
    assert compute_deltas(new, new) == {}


@pytest.mark.parametrize("bits", [16, 17, 19])
def test_token_ids_are_packed_at_minimum_bit_width(bits):
    tokens = np.append(
        np.random.default_rng(bits).integers(1 << bits, size=10_000), 2**bits - 1
    )
    packed = token_chunks.pack_tokens(tokens)
    assert token_chunks.unpack_tokens(packed).tolist() == tokens.tolist()
    assert len(packed) < len(tokens) * bits / 8 + 32


def test_incremental_counts_across_chunks_and_blocks_match_full_recount(
    spark, monkeypatch
):
    def tokenize(batches):
        return (
            pa.array(text.split())
            for batch in batches
            for text in batch["text"].to_pylist()
        )

    def assign_initial_classes(words: pa.Array) -> np.ndarray:
        return np.array(
            [
                0 if word == END_TOKEN else 1 + len(word) % 5
                for word in words.to_pylist()
            ]
        )

    def recount_class_bigrams(word_to_class: dict[str, int]) -> list[list[float]]:
        return count_bigrams([word_to_class[word] for word in tokens]).tolist()

    monkeypatch.setattr(token_chunks, "_BLOCK_WORDS", 50)
    texts = [
        END_TOKEN,
        *(f"{generate_text(n, 80, 'de')} ja ja nur{n} {END_TOKEN}" for n in range(8)),
    ]
    tokens = " ".join(texts).split()
    chunks_df = token_chunks.encode_tokens(
        make_documents_df(spark, enumerate(texts)), tokenize
    )
    assert_rows_equal(token_chunks.count_words(chunks_df), Counter(tokens).items())

    partitioned_df = materialize(
        word_exchange.partition_chunk_words(chunks_df, 3), "dealt"
    )
    words_df, class_bigrams, unseen_class_bigrams = word_exchange.cluster_words(
        partitioned_df, assign_initial_classes, 6, 3, max_sweeps=2
    )
    assert_rows_equal(words_df.select("word", "n"), Counter(tokens).items())
    initial_classes = dict(zip(tokens, assign_initial_classes(pa.array(tokens))))
    final_classes = dict(words_df.select("word", "word_class").collect())
    assert final_classes != initial_classes
    assert class_bigrams.tolist() == recount_class_bigrams(final_classes)
    singleton_classes = {
        word: initial_classes[word] for word, n in Counter(tokens).items() if n == 1
    }
    assert unseen_class_bigrams.tolist() == recount_class_bigrams(
        final_classes | singleton_classes
    )


def test_scores_are_independent_of_partitioning_and_block_size(spark, monkeypatch):
    rows = [(n, generate_text(n, 40, "de")) for n in range(12)]
    model = fit_class_model(
        make_documents_df(spark, rows[:8]), 2, single_words=3, endings=2, held_words=3
    )
    docs_df = make_documents_df(spark, [*rows, (12, None), (13, "unseen unseen")])
    expected = to_tuples(score_documents(docs_df.coalesce(1), model))
    monkeypatch.setattr(token_chunks, "_BLOCK_WORDS", 2)
    assert_rows_equal(
        score_documents(docs_df.repartition(14, "doc_id"), model), expected
    )


def test_words_with_same_suffix_are_clustered_by_context(spark):
    # Only "the", "so" and "we" are frequent, and all other words share the same suffix.
    grammatical_texts = [
        text for n in range(40) for text in (f"the noun{n}ing", f"so we verb{n}ing")
    ]
    swapped_texts = [
        text for n in range(40) for text in (f"so we noun{n}ing", f"the verb{n}ing")
    ]
    train_df = make_documents_df(
        spark, enumerate(grammatical_texts * 3 + grammatical_texts[::2])
    ).repartition(3)
    model = fit_class_model(
        train_df, n_classes=6, single_words=3, endings=1, held_words=10
    )
    docs_df = make_documents_df(spark, enumerate(grammatical_texts + swapped_texts))
    scores = [
        row.score for row in score_documents(docs_df, model).orderBy("doc_id").collect()
    ]
    assert min(scores[:80]) > max(scores[80:]) + 1


def test_scores_for_edge_case_rows_match_reference_counts(spark):
    def tokenize(text: str | None) -> list[str]:
        return [*extract_words((text or "").encode().lower().decode()), END_TOKEN]

    train_rows = [(n, generate_text(n, 60, "de")) for n in range(20)]
    train_rows += [train_rows[0], (None, None), (1, ""), (2, f"{'x' * 99} END")]
    train_df = with_conflicting_columns(make_documents_df(spark, train_rows))
    model = fit_class_model(
        train_df, n_classes=5, single_words=10, endings=7, held_words=30
    )

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    rows = [(None, None), (1, " "), (1, " \tDER\vÜ unseen "), (2, "x" * 99)]
    rows.append((3, generate_text(99, 50_000, "de")))
    words = list(
        counts.keys() | {token for _, text in rows for token in tokenize(text)}
    )
    word_to_class = dict(
        zip(words, model.class_of_unit[model.lexicon.look_up(pa.array(words))[1]])
    )
    word_to_class |= dict(model.vocabulary.select("word", "word_class").collect())
    assert_rows_equal(model.vocabulary.select("word", "n"), counts.items())
    class_mass = [
        0.5 + sum(n + 0.5 for w, n in counts.items() if word_to_class[w] == c)
        for c in range(5)
    ]
    assert model.transitions.sum(axis=1) == pytest.approx([1] * 5)

    expected = []
    total_mass = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows * 2:
        tokens = tokenize(text)
        unigram_score = sum(math.log10((counts[w] + 0.5) / total_mass) for w in tokens)
        score = sum(
            math.log10(model.transitions[word_to_class[a], word_to_class[b]])
            + math.log10((counts[b] + 0.5) / class_mass[word_to_class[b]])
            for a, b in zip([END_TOKEN, *tokens], tokens)
        )
        n_in_vocab = sum(word in counts for word in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_in_vocab,
                unigram_score,
                score,
                10 ** (-score / len(tokens)),
            )
        )
    assert_rows_equal(
        score_documents(
            with_conflicting_columns(make_documents_df(spark, rows * 2)), model
        ),
        expected,
    )


def test_handles_empty_training_set(spark):
    model = fit_class_model(make_documents_df(spark, []), n_classes=10)
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    scores_df = score_documents(make_documents_df(spark, [(1, "a b")]), model)
    assert_rows_equal(scores_df, [(1, 3, 0, 0.0, -3.0, 10.0)])


def test_class_model_beats_unigram_baseline_on_held_out_text(spark, system_dir):
    rows = load_rows(system_dir, "documents")
    split_rows = [
        row | {"held_out": zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1}
        for row in rows
    ]
    with duckdb.connect() as connection:
        connection.register("folded_documents", pa.Table.from_pylist(split_rows))
        expected = pa.table(connection.sql(UNIGRAM_SCORES_SQL))
    actual = plans.class_model_scores(spark, system_dir).toArrow()
    assert_rows_equal(actual.select(expected.column_names), to_tuples(expected))
    held_out_rows = [row for row in actual.to_pylist() if row["held_out"]]
    assert np.mean([row["score"] > row["base_score"] for row in held_out_rows]) > 0.95
