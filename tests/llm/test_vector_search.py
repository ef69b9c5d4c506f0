"""Check top-k vector search against brute-force scoring of all pairs."""

import math
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.types import ArrayType, FloatType

from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import table, with_conflicting_columns
from trackside.llm import plans
from trackside.llm.statements import NEAREST_VECTORS_SQL
from trackside.llm.vector_search import (
    build_approximation_file,
    to_fixed_point,
    search_top_k,
)
from trackside.schemas import LONG, build_schema

VECTORS_SCHEMA = build_schema(vec_id=LONG, vector=ArrayType(LONG))


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        candidates = [row for row in rows if row[0] != query_id]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("spread", "cell_bits", "block_rows"),
    [(500, 6, 8192), (2, 1, 100), (500_000_000, 3, 250)],
)
def test_results_are_exact(spark, spread, cell_bits, block_rows):
    rng = random.Random(spread)
    rows = [(n, [rng.randint(-spread, spread) for _ in range(12)]) for n in range(600)]
    # A third of the rows share one vector, so their scores tie for every query.
    rows = [(n, rows[0][1] if n % 3 == 0 else vector) for n, vector in rows]
    index = build_approximation_file(
        table(spark, VECTORS_SCHEMA, rows), cell_bits, block_rows
    )
    actual_df = search_top_k(
        index,
        table(spark, VECTORS_SCHEMA, rows[::20]),
        k=7,
        block_rows=block_rows // 10,
    )
    assert_rows_equal(actual_df, brute_force_knn(rows, rows[::20], 7))


def test_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, -0.0001]),
        (1, [1.0, -0.0001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 2.0, 9.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    schema = build_schema(vec_id=LONG, embedding=ArrayType(FloatType()))
    input_df = with_conflicting_columns(
        table(spark, schema, [*valid_rows, *invalid_rows, (9, [1e30])])
    )
    vectors_df = input_df.withColumn("vector", to_fixed_point("embedding"))
    index = build_approximation_file(vectors_df)
    fixed_point_rows = [(1, [1024, -1]), (2, [512]), (3, []), (4, [0, 2048, 9216])]
    assert_rows_equal(
        search_top_k(index, vectors_df),
        brute_force_knn(fixed_point_rows, fixed_point_rows, 10),
    )
    assert_rows_equal(
        search_top_k(index, vectors_df.filter("vec_id = 1"), 1, False),
        [(1, 1, 1, 1024**2 + 1)],
    )

    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert search_top_k(index, empty_df).collect() == []
    assert search_top_k(build_approximation_file(empty_df), vectors_df).collect() == []


def test_sample_embeddings(spark, system_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{system_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(NEAREST_VECTORS_SQL))
    actual = plans.nearest_vectors(spark, system_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, to_tuples(expected))
