import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyfield.llm.search import (
    assign_blocks_by_norm,
    route_queries_to_blocks,
    prune_duplicate_vectors,
    prepare_block,
    quantise,
    search_block,
    top_inner_products,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidates
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def make_skewed_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=(num_rows, 16))
        * 0.7 ** np.arange(16)
        * rng.lognormal(4, 0.5, (num_rows, 1))
    ).astype(np.int64)


@pytest.mark.parametrize("kind", ["uneven", "tied", "huge"])
def test_top_k_matches_brute_force_across_blocks(spark, kind):
    small = np.random.default_rng(2).integers(-1, 2, (600, 4))
    vectors = {
        "uneven": make_skewed_vectors(600),
        "tied": small,
        "huge": small + 10**9,
    }[kind]
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    actual = top_inner_products(
        df.filter("vec_id % 5 = 0"), df, 5, block_components=100 * vectors.shape[1]
    )
    assert_same_rows(actual, brute_force_top_k(rows[::5], rows, 5))


def test_score_bounds_prune_most_pairs():
    vectors = make_skewed_vectors(20_000)
    block = prepare_block(
        np.arange(len(vectors)), vectors, np.linalg.svd(vectors.T @ vectors)[2].T, 4
    )
    _, pairs_scored = search_block(block.take(slice(0, None, 200)), block, 5, True)
    assert pairs_scored < 0.02 * 100 * len(vectors)


def test_queries_are_routed_only_to_blocks_that_can_meet_score_threshold(spark):
    norms = [1.0, 5.0, 9.0, 5.0, 2.0, 5.0, 5.0, 8.0]
    blocks, max_norms = assign_blocks_by_norm(
        spark.createDataFrame(enumerate(norms), "id long, length double"), 2
    )
    assert dict(blocks.select("id", "block").collect()) == {
        2: 0,
        7: 0,
        1: 1,
        3: 1,
        5: 2,
        6: 2,
        4: 3,
        0: 3,
    }
    queries = [(0, 2.0, 11.0), (1, 2.0, 10.0), (2, 0.0, 0.0)]
    routed = route_queries_to_blocks(
        spark.createDataFrame(queries, "id long, length double, floor double"),
        max_norms,
    )
    assert_same_rows(
        routed.select("id", "block"), [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)]
    )


def test_low_norm_vector_can_rank_first_on_tied_or_negative_scores(spark):
    candidates = [
        (9, [3, 50]),
        (8, [3, 40]),
        (7, [2, 30]),
        (6, [2, 20]),
        (1, [3, 0]),
        (5, [1, 1]),
    ]
    queries = [(100, [1, 0]), (101, [-1, -1]), (102, [0, 0]), (103, [0, 1])]
    input_dfs = (
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in (queries, candidates)
    )
    assert_same_rows(
        top_inner_products(*input_dfs, 1, block_components=4),
        brute_force_top_k(queries, candidates, 1),
    )


def test_pruning_duplicate_vectors_keeps_smallest_ids():
    ids = np.array([9, 3, 3, 3, 7, 5, 8, 6, 9])
    vectors = np.array([[1, 2]] * 7 + [[2, 1]] * 2)
    assert sorted(ids[prune_duplicate_vectors(ids, vectors, 2)]) == [
        3,
        3,
        3,
        5,
        6,
        7,
        9,
    ]
    assert len(prune_duplicate_vectors(ids[:0], vectors[:0], 2)) == 0


def test_handles_edge_cases_and_conflicting_columns(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [nan, 1.0]),
        (13, [-infinity, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 2.0, 3.0]),
        *invalid_rows,
    ]
    df = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    vectors = with_conflicting_columns(df.withColumn("vector", quantise(col("vector"))))
    valid_rows = [
        (0, [256, -1]),
        (0, [256, -1]),
        (1, [128]),
        (2, []),
        (3, [-256, 512, 768]),
    ]
    assert_same_rows(
        top_inner_products(vectors, vectors, 5),
        brute_force_top_k(valid_rows[1:], valid_rows, 5),
    )
    assert top_inner_products(vectors.limit(0), vectors, 5).isEmpty()
    assert top_inner_products(vectors, vectors.limit(0), 5).isEmpty()


def test_raises_when_scores_could_overflow(spark):
    df = spark.createDataFrame([(1, [2**32]), (2, [2**32])], VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="too long"):
        top_inner_products(df, df, 1)
