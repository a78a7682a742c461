"""Exact cosine similarity between movies, each represented as a vector of user ratings.

A self-join on user would produce n * n rows for a user with n ratings. Instead, the movie-by-movie
matrix product is partitioned into square tiles and the users into shards. Each task computes one
shard's partial sums for one tile and emits only the pairs with a common rater. The cost therefore
scales with the number of co-rated pairs rather than quadratically with the catalog size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.operators.joins import fanout_join, lookup_join
from gaugeway.operators.ranking import with_row_number, top_n_per_group
from gaugeway.plans.reuse import materialize
from gaugeway.plans.sizing import get_shuffle_partitions
from gaugeway.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Similarities that are equal when rounded to this many decimals rank as ties.
_DECIMALS = 9
# When positive and negative terms cancel, a residual below this fraction of their magnitude is
# treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-13
_MAX_PRODUCTS_PER_BATCH = 1 << 20

_SUM_COLUMNS = ("similarity", "cancelled", "common_raters")
_TILE_ENTRY_SCHEMA = "number bigint, other bigint, similarity double, cancelled double, common_raters bigint"


def find_similar_movies(
    ratings: DataFrame, k: int = 4, tile_side: int = 512, shard_cells: int = 1_000_000
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by positive cosine, with common rater counts.

    A user's repeat ratings of a movie are averaged into one matrix cell. Each task receives at most
    about ``shard_cells`` cells from each of its tile's two blocks of ``tile_side`` movies.
    """
    cells = materialize(
        ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("stars"))
    )
    norms = cells.groupBy("movie_id").agg(
        F.sqrt(F.sum(F.pow("stars", 2))).alias("length"), F.count("*").alias("cells")
    )
    movies = with_row_number(
        norms.filter("length > 0"), ["movie_id"], "number", start=0
    )
    movies = movies.withColumn("block", F.floor(F.col("number") / tile_side))
    block_sizes = movies.groupBy("block").agg(F.sum("cells").alias("cells"))
    num_shards = math.ceil(
        (block_sizes.agg(F.max("cells")).first()[0] or 1) / shard_cells
    )

    symmetric_pairs_expr = "stack(2, number, other, other, number) AS (number, other)"
    similarities = (
        _compute_cosine_similarities(
            lookup_join(cells, movies, ["movie_id"]), tile_side, num_shards
        )
        .filter(F.col("similarity") > _ROUNDING_TOLERANCE * F.col("cancelled"))
        .selectExpr(symmetric_pairs_expr, "similarity", "common_raters")
    )
    # Indices are assigned in id order, so breaking ties by index is the same as by movie id.
    rounded_similarity = F.floor(F.col("similarity") * 10**_DECIMALS + 0.5)
    top_k = top_n_per_group(
        similarities, ["number"], [rounded_similarity.desc(), "other"], k
    )
    id_mapping = movies.select("number", "movie_id")
    with_ids = lookup_join(
        top_k.join(id_mapping, "number"),
        id_mapping.toDF("other", "similar_id"),
        ["other"],
    )
    return with_ids.select(
        "movie_id", "place", "similar_id", "similarity", "common_raters"
    )


def _compute_cosine_similarities(
    cells: DataFrame, side: int, num_shards: int
) -> DataFrame:
    """Compute the similarity of each co-rated movie pair with ``number`` < ``other``."""
    partition_cols = ["block", "other_block", "shard"]
    return (
        _build_tile_segments(cells, side)
        .withColumn("shard", F.pmod(F.xxhash64("user_id"), F.lit(num_shards)))
        # Set the partition count explicitly, or AQE would coalesce tiles due to their small input.
        .repartition(get_shuffle_partitions(cells.sparkSession), *partition_cols)
        .groupBy(*partition_cols)
        .applyInArrow(
            lambda user_segments: compute_tile_entries(user_segments, side),
            _TILE_ENTRY_SCHEMA,
        )
        .groupBy("number", "other")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )


def _build_tile_segments(cells: DataFrame, side: int) -> DataFrame:
    """Collect, per user and tile, the user's normalised ratings in the tile's two movie blocks.

    The matrix product is symmetric, so tiles below the diagonal are skipped.
    """
    entry = F.struct(
        (F.col("number") % side).cast("int").alias("place"),
        (F.col("stars") / F.col("length")).alias("value"),
    )
    segments = cells.groupBy("user_id", "block").agg(
        F.collect_list(entry).alias("segment")
    )
    segments = materialize(segments)
    other_segments = segments.toDF("user_id", "other_block", "other_segment")
    return fanout_join(segments, other_segments, ["user_id"]).filter(
        "block <= other_block"
    )


def compute_tile_entries(user_segments: pa.Table, side: int) -> pa.Table:
    """Compute one shard's partial sums for the co-rated movie pairs in one tile."""
    row_segments, col_segments = (
        user_segments[name].combine_chunks() for name in ("segment", "other_segment")
    )
    (row_offsets, row_values), (col_offsets, col_values) = (
        [field.to_numpy() for field in segments.flatten().flatten()]
        for segments in (row_segments, col_segments)
    )
    user_idx = row_segments.value_parent_indices().to_numpy()
    col_lengths = col_segments.value_lengths().to_numpy()
    pair_counts = col_lengths[user_idx]
    col_ends = np.cumsum(col_lengths)[user_idx]

    similarity, negative_magnitude, rater_counts = (
        np.zeros(side * side, dtype) for dtype in (float, float, int)
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _MAX_PRODUCTS_PER_BATCH)) + 1
    )
    for batch in np.split(np.arange(len(user_idx)), split_points):
        batch_counts = pair_counts[batch]
        row_idx = np.repeat(batch, batch_counts)
        col_idx = np.arange(len(row_idx)) + np.repeat(
            col_ends[batch] - np.cumsum(batch_counts), batch_counts
        )
        flat_idx = row_offsets[row_idx].astype(np.intp) * side + col_offsets[col_idx]
        products = row_values[row_idx] * col_values[col_idx]
        np.add.at(similarity, flat_idx, products)
        np.subtract.at(
            negative_magnitude, flat_idx[products < 0], products[products < 0]
        )
        np.add.at(rater_counts, flat_idx, 1)

    flat_idx = np.flatnonzero(rater_counts > 0)
    row_idx = user_segments["block"][0].as_py() * side + flat_idx // side
    col_idx = user_segments["other_block"][0].as_py() * side + flat_idx % side
    arrays = [
        row_idx,
        col_idx,
        similarity[flat_idx],
        negative_magnitude[flat_idx],
        rater_counts[flat_idx],
    ]
    return pa.table(arrays, ["number", "other", *_SUM_COLUMNS]).filter(
        row_idx < col_idx
    )
