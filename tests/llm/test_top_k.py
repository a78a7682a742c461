"""Test the no-random-access (NRA) top-k search against brute force."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from gaugeway.llm import duckdb_sql, queries
from gaugeway.llm.top_k import SortedLists, quantize, top_k
from tests.support import assert_matches_sql, rows_of


def make_vector_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr(
        "*", "0 AS score"
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 200),
    st.integers(1, 6),
    st.sampled_from([1, 2, 50]),
    st.integers(1, 9),
)
def test_search_is_exact_with_many_ties(num_vectors, dim, max_abs, k):
    rng = np.random.default_rng([num_vectors, dim, max_abs, k])
    vectors, query_vectors = (
        rng.integers(-max_abs, max_abs + 1, (num_rows, dim))
        for num_rows in (num_vectors, 12)
    )
    _, indices, scores, _ = SortedLists(vectors).search(query_vectors, k)
    expected_indices = np.argsort(-(query_vectors @ vectors.T), axis=1, kind="stable")[
        :, :k
    ]
    assert indices.tolist() == expected_indices.ravel().tolist()
    assert (
        scores.tolist()
        == np.take_along_axis(query_vectors @ vectors.T, expected_indices, 1)
        .ravel()
        .tolist()
    )


def test_search_stops_early_when_sorted_lists_are_correlated():
    vectors = np.repeat(np.arange(1600)[:, None], 4, axis=1)
    _, indices, _, stop_depths = SortedLists(vectors).search(
        np.array([[1, 2, 0, 1], [-1, -1, -3, 0]]), 2
    )
    assert indices.tolist() == [1599, 1598, 0, 1] and stop_depths.tolist() == [100, 100]


def test_sample_matches_reference_sql(spark, sample_dir):
    actual_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(actual_df, sample_dir, duckdb_sql.NEAREST_EMBEDDINGS)


def test_multi_block_search_handles_repeated_vector_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, rng.integers(-9, 9, 3).tolist() if n % 3 else [8, 8, 8])
        for n in range(-20, 130)
    ]
    rows += [
        (200, []),
        (201, [2**30 + 1]),
        (202, [1, None, 1, 5]),
        (203, [9, 9, 9]),
        (203, [9, 9, 9]),
    ]
    df = make_vector_df(spark, rows + [(None, [1]), (300, None)])
    expected = []
    for query_id, query in dict(rows).items():
        candidates = [
            (-sum((a or 0) * (b or 0) for a, b in zip(query, v)), n)
            for n, v in rows
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(candidates)[:5], 1)
        ]
    assert rows_of(top_k(df, df, 5, block_rows=40)) == rows_of(expected)


def test_excludes_null_and_non_finite_embeddings(spark):
    embeddings = [[0.5, -0.01], None, [1.0, None], [math.nan, 0.0], [-math.inf, 0.0]]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )
    vectors_df = quantize(df)
    assert rows_of(vectors_df) == [(0, (32, -1))]
    assert (
        top_k(vectors_df, vectors_df, 3).collect()
        == top_k(vectors_df.limit(0), vectors_df, 3).collect()
        == []
    )


def test_rejects_scores_that_may_overflow_int64(spark):
    df = make_vector_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="may not fit 64 bits"):
        top_k(df, df, 1).collect()
