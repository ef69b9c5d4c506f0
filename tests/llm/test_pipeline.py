"""Test the pipeline stages in sequence on synthetic documents and individually on edge cases."""

import pytest

import corpus_pipeline
from tests.comparing import to_tuples
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from trackside.workspace import materialize

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_takes_effect(spark, tmp_path):
    clean_texts = {n: generate_text(n, 150, "de" if n % 2 else "en") for n in range(44)}
    long_text = generate_text(50, 20_000)
    # These flawed documents are synthetic.
    flawed_texts = {
        100: generate_text(51, 150).upper(),
        101: generate_text(52, 90, "ru"),
        102: f"{generate_text(53, 150)}\n{clean_texts[0].splitlines()[0]}",
        103: long_text,
        # Line deduplication misses the same words with different line breaks.
        104: long_text.replace("\n", " "),
    }
    rows = [
        (n, text, "de" if n % 2 else "en", "web", len(text))
        for n, text in clean_texts.items()
    ]
    rows += [(n, text, None, None, len(text)) for n, text in flawed_texts.items()]
    docs_df = make_documents_df(spark, rows)
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == make_documents_df(spark, []).dtypes
        texts_by_stage[name] = dict(to_tuples(docs_df.select("doc_id", "text")))
        assert clean_texts.items() <= texts_by_stage[name].items()
    assert {
        name: sorted(texts.keys() - clean_texts.keys())
        for name, texts in texts_by_stage.items()
    } == {
        "quality_rules": [101, 102, 103, 104],
        "language_id": [102, 103, 104],
        "line_dedup": [102, 103, 104],
        "simhash_near_dedup": [102, 103],
    }
    assert texts_by_stage["line_dedup"][102] == generate_text(53, 150)
    assert docs_df.filter("n_chars <> length(text)").isEmpty()


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 4),
        ("language_id", 4),
        ("line_dedup", 6),
        ("simhash_near_dedup", 4),
    ],
)
def test_stage_handles_edge_cases_and_preserves_columns(spark, name, n_rows):
    rows = [
        (None,),
        (1, ""),
        (None, generate_text(1), "en"),
        *[(2, generate_text(2), "en")] * 2,
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (3, generate_text(3, 30_000), "en")])
    )
    result_df = STAGES[name](spark, input_df, "unused")
    assert result_df.dtypes == input_df.dtypes
    assert (
        to_tuples(result_df.select("n_lines", "kept", "original"))
        == [("own",) * 3] * n_rows
    )


def test_empty_table(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sample_corpus_yields_fully_packed_documents(
    spark, small_dir, sample_documents
):
    pieces_df = corpus_pipeline.run(spark, small_dir)
    packed_docs = to_tuples(pieces_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in packed_docs
    )
    assert 0.6 * len(sample_documents) < len(packed_docs) < 0.9 * len(sample_documents)
