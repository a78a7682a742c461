"""Evaluate an external recommender's ``prediction`` for each ``user_id`` and ``movie_id``.

Only finite predictions are valid. Many recommenders return NaN for unknown ids.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.functions.numbers import is_finite
from gaugeway.operators.joins import fanout_join
from gaugeway.operators.ranking import top_n_per_group
from gaugeway.plans.reuse import materialize
from gaugeway.ratings.evaluation import with_errors

MIN_RELEVANT_RATING = 4.0

_USER_MOVIE_KEYS = ["user_id", "movie_id"]


def match_ratings(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each rating to every prediction for the same user and movie, and add the error.

    Non-finite predictions are kept as null. Keys duplicated on both sides are spread across tasks.
    """
    return with_errors(
        fanout_join(
            ratings.select(*_USER_MOVIE_KEYS, "rating"),
            _nullify_non_finite(predictions),
            _USER_MOVIE_KEYS,
        )
    )


def compute_ranking_metrics(
    predictions: DataFrame,
    ratings: DataFrame,
    k: int = 4,
    min_relevant_rating: float = MIN_RELEVANT_RATING,
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for each user.

    A user's candidates are the movies predicted for them, each scored by its highest finite
    prediction. A candidate is relevant if the user ever rated it ``min_relevant_rating`` or
    higher. Recall and NDCG are null for users with no relevant candidates.
    """
    relevant = ratings.filter(F.col("rating") >= min_relevant_rating).select(
        *_USER_MOVIE_KEYS, F.lit(True).alias("like")
    )
    candidates = materialize(
        _nullify_non_finite(predictions)
        .withColumn("like", F.lit(False))
        .unionByName(relevant, allowMissingColumns=True)
        .groupBy(*_USER_MOVIE_KEYS)
        .agg(
            F.max("prediction").alias("score"),
            F.bool_or("like").alias("is_liked"),
            F.bool_and("like").alias("unpredicted"),
        )
        .filter("NOT unpredicted")
    )
    order_by = [F.desc("score"), "movie_id"]
    top_k = top_n_per_group(candidates.dropna(subset="score"), ["user_id"], order_by, k)
    top_k_stats = top_k.groupBy("user_id").agg(
        F.count("*").alias("listed"),
        F.count_if("is_liked").alias("hits"),
        F.sum(F.when(F.col("is_liked"), 1 / F.log2(F.col("place") + 1))).alias("gain"),
    )
    ideal_dcg_lookup = F.lit(
        list(accumulate((1 / math.log2(i + 2) for i in range(k)), initial=0.0))
    )
    ideal_dcg = ideal_dcg_lookup[F.least("liked", F.lit(k)).cast("int")]
    relevant_counts = candidates.groupBy("user_id").agg(
        F.count_if("is_liked").alias("liked")
    )
    return (
        relevant_counts.join(top_k_stats, "user_id", "left")
        .fillna(0, ["listed", "hits", "gain"])
        .select(
            *("user_id", "listed", "liked", "hits"),
            (F.col("hits") / k).alias(f"precision_at_{k}"),
            F.try_divide("hits", "liked").alias(f"recall_at_{k}"),
            F.try_divide("gain", ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def _nullify_non_finite(predictions: DataFrame) -> DataFrame:
    prediction = F.col("prediction")
    return predictions.select(
        *_USER_MOVIE_KEYS, F.when(is_finite(prediction), prediction).alias("prediction")
    )
