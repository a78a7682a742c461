"""Skew-tolerant alternating least squares (ALS), allowing any number of ratings per user or movie.

An id's optimal factor vector depends on its ratings only through sums: the normal equations. Each
task computes partial sums for its own ratings, Spark merges them, and each id is solved once.
A hot key can therefore be split across many tasks and still get the exact solution.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.functions.vectors import sum_arrays
from gaugeway.operators.joins import lookup_join
from gaugeway.plans.reuse import StateCheckpointer
from gaugeway.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def fit_als(
    ratings: DataFrame, rank: int, iterations: int, regularisation: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit user and movie factors on a materialized ratings table. User factors are solved last."""
    random_values = (
        F.xxhash64("user_id", F.lit(f"{seed}:{dim}")) / 2.0**63 for dim in range(rank)
    )
    initial_factors = F.array(*(value * (3 / rank) ** 0.5 for value in random_values))
    user_factors = (
        ratings.select("user_id").distinct().withColumn("factors", initial_factors)
    )
    checkpointer = StateCheckpointer()
    for _ in range(max(iterations, 1)):
        movie_factors, _ = checkpointer.advance(
            solve_factors(ratings, "movie_id", user_factors, regularisation)
        )
        user_factors, _ = checkpointer.advance(
            solve_factors(ratings, "user_id", movie_factors, regularisation)
        )
    return user_factors, movie_factors


def solve_factors(
    ratings: DataFrame, key_col: str, fixed_factors: DataFrame, regularisation: float
) -> DataFrame:
    """Solve for the loss-minimizing ``factors`` per ``key_col``, given the other side's ``fixed_factors``.

    The loss is the sum of squared errors plus ``regularisation`` x rating count x squared L2 norm.
    Ratings with no match in ``fixed_factors`` are ignored.
    """

    @F.arrow_udf("array<float>")
    def solve(sums: pa.Array, counts: pa.Array) -> pa.Array:
        rank = int(len(sums[0]) ** 0.5)
        equations = sums.flatten().to_numpy().reshape(len(sums), rank, rank + 1)
        penalty = regularisation * counts.to_numpy()[:, None, None] * np.eye(rank)
        vectors = np.linalg.solve(
            equations[..., :rank] + penalty, equations[..., rank:]
        )
        offsets = np.arange(len(sums) + 1) * rank
        return pa.ListArray.from_arrays(offsets, vectors.ravel().astype(np.float32))

    ratings_with_factors = lookup_join(
        ratings, fixed_factors, fixed_factors.columns[:1]
    )
    return (
        ratings_with_factors.select(F.col(key_col).alias("id"), "factors", "rating")
        # Co-locate each id's ratings, but split skewed partitions that are too large for one task.
        .hint("rebalance", "id")
        .sortWithinPartitions("id")
        .mapInArrow(
            _build_normal_equations, "id bigint, sums array<double>, ratings bigint"
        )
        .groupBy("id")
        .agg(sum_arrays("sums").alias("sums"), F.sum("ratings").alias("ratings"))
        .select(F.col("id").alias(key_col), solve("sums", "ratings").alias("factors"))
    )


def _build_normal_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the augmented matrix [X'X | X'y] for each group of consecutive rows with the same id."""
    for batch in filter(len, batches):
        ids = batch["id"].to_numpy().astype(np.int64)
        factors = batch["factors"].flatten().to_numpy().reshape(len(ids), -1)
        augmented = np.column_stack([factors, batch["rating"].to_numpy()]).astype(float)
        group_starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        groups = np.split(augmented, group_starts[1:])
        sums = pa.array([(group[:, :-1].T @ group).ravel() for group in groups])
        yield pa.record_batch(
            {"id": ids[group_starts], "sums": sums, "ratings": list(map(len, groups))}
        )
