"""Tests comparing exact top-k search with a brute-force reference."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from examloom.definitions import get_sql_definition
from examloom.llm.nearest import ColumnarBlock, quantize, top_k
from examloom.llm.queries import nearest_embeddings
from examloom.sources.small import create_local_df
from tests.support.compare import assert_same_rows, rows_of, values

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def test_nearest_embeddings_matches_sql_definition(spark, corpus_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'")
    expected = connection.sql(get_sql_definition(nearest_embeddings)).fetchall()
    actual = values(
        nearest_embeddings(spark, corpus_dir), "query_id", "rank", "vec_id", "score"
    )
    assert expected and sorted(actual) == sorted(expected)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force_with_ties_across_blocks(spark, metric):
    vectors = np.random.default_rng(1).integers(-3, 4, (300, 11))
    vectors[100:200] = vectors[0]
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)

    def brute_force_top_k(query_id):
        scores = (
            vectors @ vectors[query_id]
            if metric == "inner_product"
            else -((vectors - vectors[query_id]) ** 2).sum(1)
        )
        top_ids = sorted(
            set(range(300)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        return [
            {"query_id": query_id, "rank": rank, "vec_id": i, "score": scores[i]}
            for rank, i in enumerate(top_ids, 1)
        ]

    actual_df = top_k(
        vectors_df.filter("vec_id % 2 = 0"),
        vectors_df,
        7,
        metric,
        block_values=500,
        dimensions_per_step=3,
    )
    assert_same_rows(
        actual_df,
        [row for query_id in range(0, 300, 2) for row in brute_force_top_k(query_id)],
    )


def test_pruning_skips_most_values_for_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-100, 100, (50, 64)).repeat(40, axis=0) + rng.integers(
        -5, 5, (2000, 64)
    )
    block = ColumnarBlock(np.arange(2000), vectors, 8)
    ids, _ = block.search(vectors[0], 10, "inner_product", None)
    assert (
        ids.tolist() == np.argsort(-vectors @ vectors[0], kind="stable")[:10].tolist()
    )
    assert block.values_read < 0.3 * vectors.size


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_search_matches_arbitrary_precision_reference_at_any_magnitude(metric):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-7, 8, (200, 6)) << rng.integers(0, 61, (200, 1))
    vectors[:2] = [[2**40, 2**40, 1, 0, 0, 0], [2**40, -(2**40), 5, 0, 0, 0]]
    block = ColumnarBlock(np.arange(200), vectors, 2)
    int64_max = 2**63 - 1

    def compute_clamped_score(left, right):
        exact_score = sum(
            x * y if metric == "inner_product" else -((x - y) ** 2)
            for x, y in zip(left, right)
        )
        return max(-int64_max, min(exact_score, int64_max))

    for query_id, query in enumerate(vectors.tolist()):
        candidates = [
            (vec_id, compute_clamped_score(query, vector))
            for vec_id, vector in enumerate(vectors.tolist())
            if vec_id != query_id
        ]
        for k in (5, 200):
            ids, scores = block.search(vectors[query_id], k, metric, query_id)
            assert (
                list(zip(ids.tolist(), scores.tolist()))
                == sorted(candidates, key=lambda pair: -pair[1])[:k]
            )


def test_top_k_handles_edge_case_vectors(spark):
    int32_max = 2**31 - 1
    rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [2**40, 0]),
    ]
    vectors_df = create_local_df(
        spark, [*rows, (7, [int32_max, 0]), (8, [int32_max, -1])], VECTOR_SCHEMA
    ).selectExpr("*", "0 score", "0 rank")
    assert values(
        top_k(vectors_df.filter("vec_id IN (1, 4, 7)"), vectors_df),
        "query_id",
        "rank",
        "vec_id",
        "score",
    ) == [
        *[
            (1, 1, 6, 2**40),
            (1, 2, 7, int32_max),
            (1, 3, 8, int32_max - 2),
            (1, 4, 2, 3),
            (1, 5, 3, 0),
        ],
        *[
            (7, 1, 6, 2**63 - 1),
            (7, 2, 8, int32_max * int32_max),
            (7, 3, 2, 3 * int32_max),
            (7, 4, 1, int32_max),
            (7, 5, 3, 0),
        ],
    ]
    assert (
        rows_of(top_k(vectors_df, vectors_df.limit(0)))
        == rows_of(top_k(vectors_df.limit(0), vectors_df))
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [float("nan")], [float("-inf")], [None, 1.0], None]
    embeddings_df = create_local_df(
        spark, enumerate(vectors), "id int, embedding array<float>"
    )
    quantized_df = embeddings_df.select(
        "id", quantize(F.col("embedding")).alias("vector")
    )
    assert values(quantized_df, "id", "vector") == [
        (0, [512, -1]),
        (1, None),
        (2, None),
        (3, None),
        (4, None),
    ]
