"""Test the pre-tokenizer against its reference regex, and the encoder against two libraries."""

import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from trackside.llm import bpe, plans
from trackside.llm.inputs import resolve_tokenizer_path
from trackside.llm.pretokenizer import PreTokenizer
from trackside.llm.vocabulary import Vocabulary

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Covers every character class, plus the characters that trigger contraction and whitespace rules.
EDGE_CASE_CHARS = "''''    \n\t\x85\xa0　\x1c\0stremvldSx7²Ⅷ!é́漢😀"
TEXTS_STRATEGY = st.lists(
    st.text(st.sampled_from(EDGE_CASE_CHARS), max_size=30), max_size=6
)


@pytest.fixture(scope="module")
def pretokenizer() -> PreTokenizer:
    return PreTokenizer.build()


def load_tokenizers(name: str) -> tuple[Vocabulary, tiktoken.Encoding]:
    vocab = Vocabulary.from_rank_file(resolve_tokenizer_path(name))
    ranks = {token: rank for rank, token in enumerate(vocab.tokens)}
    return vocab, tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(60))) for _ in range(500)
    ]
    repetitive_texts = [
        unit * count for unit in ["ab", *"a= 漢0"] for count in (2, 47, 48, 49, 999)
    ]
    unspaced_text = "".join(generate_text(2, 3000).split()).replace(".", "")
    return [
        "",
        "<|endoftext|>",
        unspaced_text,
        generate_text(1, 500, "de"),
        generate_text(1, 500, "ru"),
        *random_texts,
        *repetitive_texts,
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_pretokenizer_splits_match_regex(pretokenizer, texts):
    pieces, counts = pretokenizer.split(texts)
    expected = [regex.findall(PATTERN, text) for text in texts]
    assert [piece.decode() for piece in pieces.to_pylist()] == sum(expected, [])
    assert counts.tolist() == [len(matches) for matches in expected]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken_regardless_of_cache_state(
    pretokenizer, name
):
    vocab, reference_tokenizer = load_tokenizers(name)
    encoder = bpe.Encoder(vocab, pretokenizer, cache_pieces=300)
    texts = make_edge_case_texts()
    for batch in (texts[:100], texts, [""], [" the"], texts[::-1]):
        assert encoder.encode(
            pa.array(batch)
        ).to_pylist() == reference_tokenizer.encode_ordinary_batch(batch)


def test_json_file_encoding_matches_huggingface_tokenizers(pretokenizer, vocabulary):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            make_edge_case_texts(), add_special_tokens=False
        )
    ]
    actual = bpe.Encoder(vocabulary, pretokenizer).encode(
        pa.array(make_edge_case_texts())
    )
    assert actual.to_pylist() == expected
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_and_offsets_for_edge_case_rows(spark, vocabulary):
    long_text = generate_text(3, 400_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "Hello big world"),
        (2, "Hello big world"),
        (3, long_text),
    ]
    tokens = bpe.encode("text", vocabulary)
    encoded_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "tokens", tokens
    )
    full_span = bpe.decode_span("text", "tokens.ends", F.lit(0), F.lit(1 << 30))
    assert_rows_equal(
        encoded_df.select("doc_id", bpe.decode("tokens.ids", vocabulary), full_span),
        [(doc_id, *[(text or "").encode()] * 2) for doc_id, text in rows],
    )
    second_token = bpe.decode_span("text", "tokens.ends", F.lit(1), F.lit(2))
    offsets_df = encoded_df.filter("doc_id = 2").select("tokens.ends", second_token)
    assert_rows_equal(offsets_df, [([5, 9, 15], b" big")] * 2)
    assert make_documents_df(spark, []).select(tokens).collect() == []


def test_handles_invalid_bytes_and_unknown_ids(spark, vocabulary):
    invalid_utf8 = F.lit(b"a\xff").cast("string")
    unknown_ids = F.expr("array(15496, -1, NULL, 999999, 995)")
    columns = [bpe.encode(invalid_utf8, vocabulary)["ids"], unknown_ids, F.lit(None)]
    decoded_df = make_documents_df(spark, [(1,)]).select(
        [bpe.decode(ids, vocabulary) for ids in columns]
    )
    assert_rows_equal(
        decoded_df, [("a\N{REPLACEMENT CHARACTER}".encode(), b"Hello world", b"")]
    )


def test_sample_corpus_round_trip_matches_tiktoken(spark, small_dir, sample_documents):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    _, reference_tokenizer = load_tokenizers("byte_bpe_50k.tiktoken")
    encoded_docs = [
        (row, reference_tokenizer.encode_ordinary(row["text"]))
        for row in sample_documents
    ]
    assert_rows_equal(
        plans.token_round_trip(spark, small_dir),
        [
            (
                row["doc_id"],
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(row["text"]),
            )
            for row, ids in encoded_docs
        ],
    )
