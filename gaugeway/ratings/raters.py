"""Approximate distinct raters per movie, using HyperLogLog sketches that merge incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 13 registers: at most 8 KB per movie, with a standard error of about 1.2%.
_SKETCH_PRECISION = 13


def summarise(ratings: DataFrame) -> DataFrame:
    """Compute each movie's exact ``rating_count`` and a HyperLogLog sketch of its ``raters``."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        F.hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("raters"),
    )


def combine(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one per movie. A user in several sketches counts as one rater."""
    return summaries.groupBy("movie_id").agg(
        F.sum("rating_count").alias("rating_count"),
        F.hll_union_agg("raters").alias("raters"),
    )


def estimate_rater_counts(summaries: DataFrame) -> DataFrame:
    """Estimate ``approx_raters`` from each movie's sketch, capped at its ``rating_count``."""
    estimate = F.least(F.hll_sketch_estimate("raters"), "rating_count")
    return summaries.select("movie_id", "rating_count", estimate.alias("approx_raters"))
