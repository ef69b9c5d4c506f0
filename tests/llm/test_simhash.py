"""Check SimHash groups against reference fingerprints and a brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    extract_words,
)
from trackside.llm import plans
from trackside.llm.gray_index import find_near_duplicate_edges
from trackside.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from trackside.schemas import LONG, build_schema

UINT64_MASK = (1 << 64) - 1


def plain_fingerprint(text: str | None) -> int:
    words = extract_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def classes(values, edges) -> dict[int, int]:
    """Map each value to the smallest value in its connected component, using union-find."""
    parents = {value: value for value in values}

    def find_root(value: int) -> int:
        return value if parents[value] == value else find_root(parents[value])

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = parents[a] = parents[b] = low
    return {value: find_root(value) for value in values}


def find_near_pairs(values, distance: int):
    return (
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    )


def test_fingerprints(spark):
    texts = [None, "", " \t", "One", "one TWO", "É a\vb\xa0c", "a b c d", "x y z " * 9]
    texts.append(generate_text(1, 70_000))
    actual_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", fingerprint("text")
    )
    unsigned = [
        (doc_id, bits & UINT64_MASK) for doc_id, bits in sorted(to_tuples(actual_df))
    ]
    assert unsigned == list(enumerate(map(plain_fingerprint, texts)))


@pytest.mark.parametrize(
    ("distance", "block_size"), [(2, 4096), (2, 5), (3, 64), (0, 64)]
)
def test_index_preserves_connected_components(spark, distance, block_size):
    rng = random.Random(distance)

    def flip_random_bits(value: int, positions) -> int:
        return value ^ sum(
            1 << position for position in rng.sample(positions, rng.randint(1, 4))
        )

    # Generate random walks from scattered values, plus one dense cluster around zero.
    values = [rng.getrandbits(64) for _ in range(100)] + [0, UINT64_MASK]
    for _ in range(700):
        values.append(flip_random_bits(rng.choice(values), range(64)))
    values += [flip_random_bits(0, range(0, 64, 3)) for _ in range(300)]
    values = [value - (value >> 63 << 64) for value in values]

    fingerprints_df = table(
        spark, build_schema(fingerprint=LONG), [(value,) for value in values]
    )
    edges = to_tuples(find_near_duplicate_edges(fingerprints_df, distance, block_size))
    assert classes(values, edges) == classes(
        values, find_near_pairs(set(values), distance)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = generate_text(1, 20_000)
    other_text = generate_text(2)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (4, long_text.replace("the", "THE")),
        (6, other_text),
        (6, other_text),
    ]
    rows += [(None, other_text), (None, generate_text(3)), (7, None), (8, ""), (9, " ")]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert_rows_equal(
        find_near_duplicate_groups(input_df).select("doc_id", "component_id"),
        [
            (5, 3),
            (3, 3),
            (4, 3),
            (6, 6),
            (6, 6),
            (None, 6),
            (None, None),
            (7, 7),
            (8, 7),
            (9, 7),
        ],
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "group"),
        [(doc_id, "own") for doc_id in (3, 6, None, 7)],
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_corpus(spark, small_dir, sample_documents):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"]) for row in sample_documents
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in classes(fingerprints, edges).items()
    ]
    assert_rows_equal(plans.simhash_groups(spark, small_dir), expected)
