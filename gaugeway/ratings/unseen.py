"""Exact top-k recommendations from the movies that each user has not rated."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.operators.joins import lookup_join
from gaugeway.operators.ranking import top_n_per_group
from gaugeway.plans.sizing import get_shuffle_partitions
from gaugeway.plans.tasks import register_pickle_by_value
from gaugeway.ratings.recommender import Recommender

register_pickle_by_value(__name__)

# Number of users scored at a time, which bounds the memory used by the score matrix.
_USERS_PER_CHUNK = 512

_CANDIDATE_SCHEMA = "user_id bigint, movie_id bigint, prediction double"


def recommend_unseen(
    model: Recommender,
    ratings: DataFrame,
    catalog: DataFrame,
    k: int = 4,
    tile_side: int = 5_000,
) -> DataFrame:
    """Return the ``k`` highest-scoring unrated catalog movies for each user in the model.

    Users and movies are hash-partitioned into blocks of about ``tile_side``. Each task multiplies
    the factors of one user block and one movie block and emits at most ``k`` rows per user, so the
    user-movie cross join is never materialized and neither side has to fit on one machine.
    """
    num_user_blocks, num_movie_blocks = (
        max(math.ceil(factors.count() / tile_side), 1)
        for factors in (model.users, model.movies)
    )
    rated_movies = ratings.groupBy(
        "user_id", _hash_to_block("movie_id", num_movie_blocks).alias("movie_block")
    ).agg(F.collect_set("movie_id").alias("seen"))
    users = (
        model.users.withColumn("movie_block", _explode_block_ids(num_movie_blocks))
        .join(rated_movies, ["user_id", "movie_block"], "left")
        .withColumn("user_block", _hash_to_block("user_id", num_user_blocks))
    )
    movies = (
        model.movies.join(catalog, "movie_id", "left_semi")
        .withColumn("user_block", _explode_block_ids(num_user_blocks))
        .withColumn("movie_block", _hash_to_block("movie_id", num_movie_blocks))
    )
    # Set the partition count explicitly, or AQE would coalesce tiles due to their small input.
    partition_cols = ["user_block", "movie_block"]
    num_partitions = get_shuffle_partitions(ratings.sparkSession)
    candidates = (
        users.repartition(num_partitions, *partition_cols)
        .groupBy(*partition_cols)
        .cogroup(
            movies.repartition(num_partitions, *partition_cols).groupBy(*partition_cols)
        )
        .applyInArrow(
            lambda tile_users, tile_movies: _score_tile(tile_users, tile_movies, k),
            _CANDIDATE_SCHEMA,
        )
    )
    top_k = top_n_per_group(
        candidates, ["user_id"], [F.desc("prediction"), "movie_id"], k
    )
    with_titles = lookup_join(top_k, catalog.select("movie_id", "title"), ["movie_id"])
    return with_titles.select("user_id", "place", "movie_id", "title", "prediction")


def _hash_to_block(col_name: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(col_name), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _score_tile(users: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` unrated movies within one tile."""
    empty_ids = np.empty(0, np.int64)
    results = [
        pa.table(
            {"user_id": empty_ids, "movie_id": empty_ids, "prediction": np.empty(0)}
        )
    ]
    if len(movies):
        movies = movies.sort_by("movie_id")
        movie_ids = movies["movie_id"].to_numpy()
        movie_factors = _to_factor_matrix(movies)
        for start in range(0, len(users), _USERS_PER_CHUNK):
            chunk = users.slice(start, _USERS_PER_CHUNK)
            scores = _to_factor_matrix(chunk) @ movie_factors.T
            scores[_get_rated_indices(chunk, movie_ids)] = -np.inf
            results += _take_top_k(scores, chunk["user_id"], movie_ids, k)
    return pa.concat_tables(results)


def _to_factor_matrix(table: pa.Table) -> np.ndarray:
    values = table["factors"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), -1).astype(np.float64)


def _get_rated_indices(
    users: pa.Table, movie_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of already rated movies in the score matrix."""
    rated_movies = users["seen"].combine_chunks()
    rated_ids = rated_movies.flatten().to_numpy()
    row_idx = rated_movies.value_parent_indices().to_numpy()
    col_idx = np.searchsorted(movie_ids, rated_ids).clip(max=len(movie_ids) - 1)
    in_tile = movie_ids[col_idx] == rated_ids
    return row_idx[in_tile], col_idx[in_tile]


def _take_top_k(
    scores: np.ndarray, user_ids: pa.ChunkedArray, movie_ids: np.ndarray, k: int
) -> Iterator[pa.Table]:
    row_idx = np.arange(len(scores))
    for _ in range(k):
        # Movies are sorted by id and argmax returns the first maximum, so the lowest id wins ties.
        col_idx = scores.argmax(axis=1)
        top_scores = scores[row_idx, col_idx]
        scores[row_idx, col_idx] = -np.inf
        columns = {
            "user_id": user_ids,
            "movie_id": movie_ids[col_idx],
            "prediction": top_scores,
        }
        yield pa.table(columns).filter(top_scores > -np.inf)
