"""Evaluation of rating predictions and hyperparameter tuning for the recommender."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.functions.numbers import is_finite
from gaugeway.operators.joins import lookup_join
from gaugeway.operators.ranking import top_n_per_group
from gaugeway.operators.sampling import train_test_split, with_row_identity
from gaugeway.plans.concurrency import run_concurrently
from gaugeway.plans.reuse import materialize, materialize_with
from gaugeway.ratings.recommender import (
    Recommender,
    ALSParams,
    TrainingSet,
    predict_with_models,
)
from gaugeway.storage import new_scratch_location

# The fraction of ratings held out for testing, and the minimum absolute error (in stars) at
# which a positive prediction counts as a false positive.
TEST_FRACTION = 0.2
LARGE_ERROR_THRESHOLD = 3.0


def split_by_pair(
    ratings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = 0
) -> DataFrame:
    """Add ``subset`` ('train' or 'test') based on a hash of user and movie, without a shuffle.

    All ratings of the same user-movie pair are assigned to the same subset.
    """
    keyed = ratings.withColumn("_pair", F.xxhash64("user_id", "movie_id"))
    return train_test_split(keyed, "_pair", test_fraction, seed).drop("_pair")


def split_by_row(
    ratings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = 0
) -> DataFrame:
    """Like `split_by_pair`, but assign each row independently so duplicates cannot skew the split."""
    return train_test_split(
        with_row_identity(ratings), "row_id", test_fraction, seed
    ).drop("row_id")


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add ``difference`` and ``false_positive``. A null prediction is never a false positive."""
    abs_error = F.abs(F.col("rating").cast("double") - F.col("prediction"))
    is_false_positive = (abs_error >= LARGE_ERROR_THRESHOLD) & (F.col("prediction") > 0)
    return predictions.withColumns(
        {
            "difference": abs_error,
            "false_positive": F.coalesce(is_false_positive, F.lit(False)),
        }
    )


def build_error_aggregates(filter_expr: str = "true") -> dict[str, Column]:
    """Build separate counts of false positives and null predictions for `with_errors` output."""
    matches_filter = F.expr(filter_expr)
    return {
        "false_positives": F.count_if(matches_filter & F.col("false_positive")),
        "without_prediction": F.count_if(matches_filter & F.isnull("prediction")),
    }


def compare(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join ratings to external predictions on user and movie, and apply `with_errors`.

    Multiple predictions for a pair are averaged, so the join does not fan out.
    NaN predictions, which many recommenders return for unknown ids, are treated as missing.
    """
    join_keys = ["user_id", "movie_id"]
    valid_predictions = predictions.filter(is_finite(F.col("prediction")))
    mean_predictions = valid_predictions.groupBy(*join_keys).agg(
        F.avg("prediction").alias("prediction")
    )
    return with_errors(
        lookup_join(
            ratings.select(*join_keys, "rating"), mean_predictions, join_keys, "left"
        )
    )


def predict_leave_one_out_mean(ratings: DataFrame) -> DataFrame:
    """Add a ``prediction`` to each rating: the mean of other users' ratings of the movie.

    This subtracts the user's own totals from the movie's. Most users rate a movie only once, so
    only duplicate user-movie pairs need a lookup of their own totals.
    """
    rating_rows = ratings.select("user_id", "movie_id", "rating")

    def compute_totals(prefix, *keys):
        aggregates = F.count("*").alias(f"{prefix}_count"), F.sum("rating").alias(
            f"{prefix}_sum"
        )
        return rating_rows.groupBy(*keys).agg(*aggregates)

    pair_keys = ["user_id", "movie_id"]
    duplicate_pair_totals, movie_totals = run_concurrently(
        ratings.sparkSession,
        [
            partial(
                materialize, compute_totals("own", *pair_keys).filter("own_count > 1")
            ),
            partial(materialize, compute_totals("movie", "movie_id")),
        ],
    )
    with_pair_totals = lookup_join(
        rating_rows, duplicate_pair_totals, pair_keys, "left"
    )
    joined = lookup_join(
        with_pair_totals, movie_totals, ["movie_id"], counted_on=rating_rows
    )
    prediction = F.try_divide(
        F.col("movie_sum") - F.coalesce("own_sum", F.col("rating").cast("double")),
        F.col("movie_count") - F.coalesce("own_count", F.lit(1)),
    )
    return joined.select(*rating_rows.columns, prediction.alias("prediction"))


def get_top_predictions(predictions: DataFrame, top_n: int = 4) -> DataFrame:
    """Return each user's ``top_n`` distinct movies by predicted rating."""
    candidates = (
        predictions.select("user_id", "movie_id", "prediction").dropna().distinct()
    )
    ranked = top_n_per_group(
        candidates, ["user_id"], [F.desc("prediction"), "movie_id"], top_n
    )
    return ranked.select("user_id", "place", "movie_id", "prediction")


def tune_hyperparameters(
    ratings: DataFrame,
    ranks: Sequence[int] = (5, 10, 20),
    regularisations: Sequence[float] = (0.01, 0.1),
) -> tuple[DataFrame, Recommender]:
    """Run a grid search on one train/test split; return all error metrics and the best model.

    The best model has the lowest test RMSE. Ties go to the simpler model: the lower rank,
    then the stronger regularisation.
    """
    spark = ratings.sparkSession
    is_train = F.col("subset") == "train"
    split_ratings, metrics = materialize_with(
        split_by_row(ratings), mean=F.avg(F.when(is_train, F.col("rating")))
    )
    training_set = TrainingSet(split_ratings.filter(is_train))
    param_grid = [(rank, reg_param) for rank in ranks for reg_param in regularisations]
    fit_tasks = [
        partial(
            training_set.fit,
            new_scratch_location(spark, "candidate"),
            ALSParams(rank, regularisation=reg_param),
        )
        for rank, reg_param in param_grid
    ]
    models = dict(zip(param_grid, run_concurrently(spark, fit_tasks)))
    results = materialize(
        _evaluate_models(list(models.values()), split_ratings, metrics["mean"])
    )
    sorted_results = results.orderBy(
        F.asc_nulls_last("test_rmse"), "factor_rank", F.desc("regularisation")
    )
    rank, reg_param = sorted_results.select("factor_rank", "regularisation").first()
    is_best = (F.col("factor_rank") == rank) & (F.col("regularisation") == reg_param)
    return results.withColumn("best", is_best), models[rank, reg_param]


def _evaluate_models(
    models: list[Recommender], split_ratings: DataFrame, training_mean: float | None
) -> DataFrame:
    """Compute one row of error metrics per model in a single pass. Models must share a training set."""
    models_by_name = {f"model_{index}": model for index, model in enumerate(models)}
    is_train = F.col("subset") == "train"
    is_scored = ~is_train & F.isnotnull("model_0")

    def rmse(prediction, condition):
        return F.sqrt(F.avg(F.when(condition, F.pow(prediction - F.col("rating"), 2))))

    metric_structs = [
        F.struct(
            F.lit(model.settings.rank).alias("factor_rank"),
            F.lit(model.settings.regularisation).alias("regularisation"),
            F.count("*").alias("rating_count"),
            F.count_if(is_scored).alias("scored_rows"),
            rmse(F.col(name), is_train).alias("train_rmse"),
            rmse(F.col(name), is_scored).alias("test_rmse"),
            rmse(F.lit(training_mean), is_scored).alias("baseline_rmse"),
        )
        for name, model in models_by_name.items()
    ]
    return (
        predict_with_models(models_by_name, split_ratings)
        .agg(F.array(*metric_structs).alias("rows"))
        .select(F.inline("rows"))
    )
