"""Shards are balanced, contiguous, deterministic, and stratified by source."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from trackside.llm import plans
from trackside.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (n, slot) for n in range(n_shards) for slot in range(sizes[n])
    ]
    assert max(sizes.values()) - min(sizes[n] for n in range(n_shards)) <= 1


def test_each_slot_range_of_each_shard_matches_source_mixture(spark):
    mixture = {"hot": 1800, "web": 900, None: 240, "rare": 60}
    sources = [source for source, count in mixture.items() for _ in range(count)]
    docs_df = make_documents_df(
        spark, [(n, None, None, source) for n, source in enumerate(sources)]
    )
    assignments = to_tuples(
        assign_shards(docs_df, 6).select("shard", "slot", "source", "doc_id")
    )
    assert_balanced_and_contiguous([row[:2] for row in assignments], 6)

    source_counts = Counter(
        (shard, slot // 100, source) for shard, slot, source, _ in assignments
    )
    assert len(source_counts) == 30 * len(mixture)
    assert all(
        abs(count - mixture[source] / 30) <= 1
        for (*_, source), count in source_counts.items()
    )
    hot_ids = [
        doc_id for _, _, source, doc_id in sorted(assignments) if source == "hot"
    ]
    assert sum(doc_id < 900 for doc_id in hot_ids[:300]) == pytest.approx(150, abs=30)

    repartitioned_df = assign_shards(docs_df.repartition(5), 6).select(
        "shard", "slot", "source", "doc_id"
    )
    assert_rows_equal(repartitioned_df, assignments)
    reseeded_df = assign_shards(docs_df, 6, seed=1).select(
        "shard", "slot", "source", "doc_id"
    )
    assert len(set(to_tuples(reseeded_df)) & set(assignments)) < 30


def test_single_row_sources_are_distributed_across_shards(spark):
    docs_df = make_documents_df(
        spark, [(n, None, None, str(n) if n % 2 else "big") for n in range(800)]
    )
    singleton_counts_df = (
        assign_shards(docs_df, 4).filter("source <> 'big'").groupBy("shard").count()
    )
    assert [count for _, count in to_tuples(singleton_counts_df)] == pytest.approx(
        [100] * 4, abs=20
    )


def test_assigns_slots_despite_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (None,),
        (None,),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "long " * 200_000),
        (3, ""),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents_df(spark, rows)), 16
    )
    assert_balanced_and_contiguous(to_tuples(sharded_df.select("shard", "slot")), 16)
    assert_rows_equal(
        sharded_df.select("doc_id", "rank", "row"),
        [(row[0], "own", "own") for row in rows],
    )
    assert assign_shards(make_documents_df(spark, []), 16).collect() == []


def test_writes_one_file_per_shard_sorted_by_slot(spark, tmp_path):
    rows = [(n, f"text {n}", None, "ab"[n % 2]) for n in range(30)] + [
        (None, "x"),
        (None, "x"),
    ]
    write_shards(make_documents_df(spark, rows), str(tmp_path / "shards"), 3)
    shards = [
        pq.read_table(path) for path in (tmp_path / "shards").glob("shard=*/*.parquet")
    ]
    assert len(shards) == 3
    assert all(
        shard["slot"].to_pylist() == sorted(shard["slot"].to_pylist())
        for shard in shards
    )
    written_texts = Counter(
        text for shard in shards for text in shard["text"].to_pylist()
    )
    assert written_texts == Counter(row[1] for row in rows)


def test_manifest(spark, small_dir, sample_documents):
    manifest = plans.stratified_shards(spark, small_dir).toArrow()
    assert_balanced_and_contiguous(to_tuples(manifest.select(["shard", "slot"])), 16)
    contents = [(row["doc_id"], row["text"].encode()) for row in sample_documents]
    assert_rows_equal(
        manifest.select(["doc_id", "size", "text_crc32", "law", "grown_shard"]),
        [
            (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
            for doc_id, data in contents
        ],
    )
