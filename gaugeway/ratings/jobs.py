"""Batch jobs for ratings.

An ``export`` is a directory with ratings.dat, movies.dat and users.dat, or a Parquet table of
their lines. ``ratings`` and ``movies`` are typed Parquet tables.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeway.functions.numbers import is_finite
from gaugeway.operators.joins import lookup_join
from gaugeway.operators.sampling import weighted_choice, train_test_split
from gaugeway.plans.concurrency import run_concurrently
from gaugeway.plans.reuse import materialize
from gaugeway.ratings import evaluation, raters, reports
from gaugeway.ratings.current import CurrentRatings
from gaugeway.ratings.export import (
    LAYOUTS,
    load_file,
    read_export,
    with_rejection_reason,
)
from gaugeway.ratings.predictions import match_ratings, compute_ranking_metrics
from gaugeway.ratings.recommender import Recommender, ALSParams, TrainingSet
from gaugeway.ratings.similarity import find_similar_movies
from gaugeway.ratings.unseen import recommend_unseen
from gaugeway.sinks.output import JobOutput, preview
from gaugeway.sinks.versioned import DEFAULT_NUM_BUCKETS
from gaugeway.sources.schemas import TABLE_SCHEMAS
from gaugeway.sources.tables import read_parquet


def load_export(
    spark: SparkSession, export: str, output: str, strict: bool = False
) -> JobOutput:
    """Parse an export into ``ratings``, ``movies`` and ``users``, quarantining malformed lines.

    With ``strict``, a malformed line fails the job instead.
    """
    out = JobOutput(spark, output)
    _load_files(out, export, strict)
    return out.report()


def validate_export(spark: SparkSession, export: str, output: str) -> JobOutput:
    """Write every line that would fail a strict load to ``quarantine``, with the reason.

    The same pass counts each file's accepted and rejected lines for the report.
    """
    line_counts = [
        F.count_if(F.col("reason") == "unknown_file").alias("rejected_unknown_files")
    ]
    for name in LAYOUTS:
        in_file = F.col("file_name") == f"{name}.dat"
        line_counts += [
            F.count_if(in_file & F.isnull("reason")).alias(f"accepted_{name}"),
            F.count_if(in_file & F.isnotnull("reason")).alias(f"rejected_{name}"),
        ]
    observation = Observation()
    validated = with_rejection_reason(read_export(spark, export)).observe(
        observation, *line_counts
    )
    out = JobOutput(spark, output)
    out.write("quarantine", validated.filter(F.isnotnull("reason")))
    return out.report(**observation.get)


def export_report(
    spark: SparkSession,
    export: str,
    output: str,
    user_id: int = reports.FEATURED_USER_ID,
    strict: bool = False,
    settings: ALSParams = ALSParams(),
) -> JobOutput:
    """Parse an export, write movie and user reports, and evaluate a recommender on its ratings.

    ``predictions`` compares the held-out ratings with the model's output. ``high_ratings`` and
    ``top_predictions`` cover only ``user_id``. With ``strict``, a malformed line fails the job.
    """
    out = JobOutput(spark, output)
    _load_files(out, export, strict, for_draws=True)
    ratings, movies = out["ratings"], out["movies"]

    def write_reports():
        out.write_all(
            movie_stats=reports.movie_stats(ratings, movies),
            most_active=reports.most_active(ratings),
            high_ratings=reports.high_ratings(ratings, movies, user_id),
        )

    def train_and_evaluate():
        split_ratings = train_test_split(
            ratings, "line_id", evaluation.TEST_FRACTION, settings.seed
        )
        model = TrainingSet(split_ratings.filter("subset = 'train'")).fit(
            out.location("model"), settings
        )
        scored = evaluation.with_errors(
            model.predict(split_ratings.filter("subset = 'test'"))
        )
        error_metrics = evaluation.build_error_aggregates()
        predictions = out.write("predictions", scored.drop("subset"), **error_metrics)
        user_predictions = predictions.filter(F.col("user_id") == user_id)
        out.write("top_predictions", evaluation.get_top_predictions(user_predictions))

    run_concurrently(spark, [write_reports, train_and_evaluate])
    return out.report()


def movie_report(
    spark: SparkSession, ratings: str, movies: str, output: str
) -> JobOutput:
    """Write each movie's min/max rating and rater count as ``movie_stats``; report the most rated."""
    ratings_df = _read_ratings(spark, ratings)
    movies_df = read_parquet(spark, movies, TABLE_SCHEMAS["movies"])
    out = JobOutput(spark, output)
    stats = out.write("movie_stats", reports.movie_stats(ratings_df, movies_df))
    return out.report(most_rated=preview(stats, "place"))


def upsert_ratings(
    spark: SparkSession,
    ratings: str,
    table: str,
    batches: int = 1,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Upsert ratings into ``table``, which holds the latest rating for each user and movie.

    A large backlog can be split into several ``batches``, each committed separately.
    """
    ratings_df = _read_ratings(spark, ratings)
    with_row_id = ratings_df.withColumn("row_id", F.xxhash64(*ratings_df.columns))
    assigned_batch = weighted_choice("row_id", dict.fromkeys(range(batches), 1))
    current_ratings = CurrentRatings(spark, table, buckets)
    for batch in range(batches):
        current_ratings.upsert(with_row_id.filter(assigned_batch == batch))
    return current_ratings.read()


def baseline_report(spark: SparkSession, ratings: str, output: str) -> JobOutput:
    """Write the ``errors`` of a baseline that predicts other users' mean rating of the movie."""
    errors = evaluation.with_errors(
        evaluation.predict_leave_one_out_mean(_read_ratings(spark, ratings))
    )
    out = JobOutput(spark, output)
    out.write("errors", errors, **evaluation.build_error_aggregates())
    return out.report()


def compare_predictions(
    spark: SparkSession, ratings: str, predictions: str, output: str
) -> JobOutput:
    """Evaluate a table of ``user_id``, ``movie_id`` and ``prediction``, and write its ``errors``."""
    errors = evaluation.compare(
        _read_ratings(spark, ratings), spark.read.parquet(predictions)
    )
    out = JobOutput(spark, output)
    out.write("errors", errors, **evaluation.build_error_aggregates())
    return out.report()


def match_predictions(
    spark: SparkSession,
    ratings: str,
    predictions: str,
    output: str,
    user_id: int = reports.FEATURED_USER_ID,
) -> JobOutput:
    """Join each rating to every prediction for its user and movie, and write the ``comparison``.

    Reports the false positive count. ``top_predictions`` has the four highest finite predictions
    for ``user_id``, whether or not they rated those movies.
    """
    predictions_df = read_parquet(spark, predictions, TABLE_SCHEMAS["predictions"])
    user_predictions = predictions_df.filter(
        (F.col("user_id") == user_id) & is_finite(F.col("prediction"))
    )
    out = JobOutput(spark, output)
    matched = match_ratings(_read_ratings(spark, ratings), predictions_df)
    out.write("comparison", matched, **evaluation.build_error_aggregates())
    out.write("top_predictions", evaluation.get_top_predictions(user_predictions))
    return out.report()


def judge_ranking(
    spark: SparkSession, predictions: str, ratings: str, output: str, count: int = 4
) -> JobOutput:
    """Write ranking metrics for each user's top predictions as ``quality``, and report their means."""
    predictions_df = read_parquet(spark, predictions, TABLE_SCHEMAS["predictions"])
    ranking_metrics = compute_ranking_metrics(
        predictions_df, _read_ratings(spark, ratings), count
    )
    out = JobOutput(spark, output)
    out.write(
        "quality",
        ranking_metrics,
        **{f"mean_{name}": F.avg(name) for name in ranking_metrics.columns[-3:]},
    )
    return out.report()


def train_recommender(
    spark: SparkSession,
    ratings: str,
    model: str,
    settings: ALSParams = ALSParams(),
    cut_off: int | None = None,
) -> Recommender:
    """Fit the recommender on all ratings and save its factors to ``model``.

    If ``cut_off`` (Unix seconds) is given, ratings at or after that time are excluded.
    """
    ratings_df = _read_ratings(spark, ratings)
    if cut_off is not None:
        ratings_df = ratings_df.filter(~_is_rated_since(cut_off))
    return TrainingSet(ratings_df).fit(model, settings)


def refresh_recommender(
    spark: SparkSession, ratings: str, model: str, output: str, cut_off: int
) -> JobOutput:
    """Refit users with ratings since ``cut_off``, keeping the saved ``model``'s movie factors fixed.

    Writes the refreshed ``model``, all ``users`` with their last change type, and ``set_aside``,
    the ratings of movies missing from the model.
    """
    saved_model = Recommender.load(spark, model)
    out = JobOutput(spark, output)
    known_movies = saved_model.movies.select("movie_id", F.lit(True).alias("known"))
    joined = lookup_join(
        _read_ratings(spark, ratings), known_movies, ["movie_id"], "left"
    )
    unmatched_ratings = joined.filter("known IS NULL").select(*TABLE_SCHEMAS["ratings"])
    out.write("set_aside", unmatched_ratings, ratings_set_aside=F.count("*"))

    active_users = materialize(
        joined.filter(F.col("known") & _is_rated_since(cut_off))
        .select("user_id")
        .distinct()
    )
    active_user_ratings = materialize(
        lookup_join(_read_ratings(spark, ratings), active_users, ["user_id"])
    )
    change_types = ("inserted", "updated", "kept")
    change_counts = {
        f"{name}_users": F.count_if(F.col("last_change") == name)
        for name in change_types
    }
    users = out.write(
        "users", saved_model.refit_users(active_user_ratings), **change_counts
    )
    replace(saved_model, users=users.drop("last_change")).save(out.location("model"))
    return out.report()


def score_held_out(
    spark: SparkSession, ratings: str, output: str, settings: ALSParams = ALSParams()
) -> JobOutput:
    """Fit on the training set and write train and test ``predictions``, to assess fit and overfitting."""
    out = JobOutput(spark, output)
    scored = _fit_and_score(out, ratings, settings)
    out.write(
        "predictions", scored, **evaluation.build_error_aggregates("subset = 'test'")
    )
    return out.report()


def compare_held_out(
    spark: SparkSession, ratings: str, output: str, settings: ALSParams = ALSParams()
) -> JobOutput:
    """Write ``predictions`` for the held-out pairs, and join them to the ratings as ``errors``."""
    out = JobOutput(spark, output)
    split_ratings = evaluation.split_by_pair(
        _read_ratings(spark, ratings), seed=settings.seed
    )
    model = TrainingSet(split_ratings.filter("subset = 'train'")).fit(
        out.location("model"), settings
    )
    held_out = split_ratings.filter("subset = 'test'")
    pairs = held_out.select("user_id", "movie_id").distinct()
    errors = evaluation.compare(
        held_out, out.write("predictions", model.predict(pairs))
    )
    out.write("errors", errors, **evaluation.build_error_aggregates())
    return out.report()


def rank_held_out(
    spark: SparkSession,
    ratings: str,
    output: str,
    count: int = 4,
    settings: ALSParams = ALSParams(),
) -> JobOutput:
    """Write the scored ``test_predictions``, and each user's top ``count`` as ``top_predictions``."""
    out = JobOutput(spark, output)
    held_out = _fit_and_score(out, ratings, settings, "subset = 'test'")
    predictions = out.write(
        "test_predictions", held_out, **evaluation.build_error_aggregates()
    )
    out.write("top_predictions", evaluation.get_top_predictions(predictions, count))
    return out.report()


def tune_recommender(spark: SparkSession, ratings: str, output: str) -> JobOutput:
    """Grid search six configurations, write their errors as ``candidates`` and save the best ``model``."""
    out = JobOutput(spark, output)
    candidates, best_model = evaluation.tune_hyperparameters(
        _read_ratings(spark, ratings)
    )
    best_model.save(out.location("model"))
    out.write("candidates", candidates)
    return out.report(
        rank=best_model.settings.rank, regularisation=best_model.settings.regularisation
    )


def recommend(
    spark: SparkSession,
    ratings: str,
    movies: str,
    output: str,
    count: int = 4,
    settings: ALSParams = ALSParams(),
) -> JobOutput:
    """Fit and save a ``model`` on all ratings, and write every user's ``recommendations``."""
    out = JobOutput(spark, output)
    ratings_df = _read_ratings(spark, ratings)
    movies_df = read_parquet(spark, movies, TABLE_SCHEMAS["movies"])
    model = TrainingSet(ratings_df).fit(out.location("model"), settings)
    recommendations = recommend_unseen(model, ratings_df, movies_df, count)
    out.write("recommendations", recommendations, recommendations=F.count("*"))
    return out.report()


def find_similar(
    spark: SparkSession, ratings: str, output: str, count: int = 4
) -> JobOutput:
    """Write the ``count`` most similarly rated movies for each movie as ``similar_movies``."""
    out = JobOutput(spark, output)
    similar_movies = find_similar_movies(_read_ratings(spark, ratings), count)
    out.write("similar_movies", similar_movies, movies=F.count_if(F.col("place") == 1))
    return out.report()


def summarise_raters(
    spark: SparkSession, ratings: str, output: str, earlier: str | None = None
) -> JobOutput:
    """Write per-movie rater ``summaries``, merged with a previous run's if ``earlier`` is given."""
    summaries = raters.summarise(_read_ratings(spark, ratings))
    if earlier:
        summaries = raters.combine(summaries.unionByName(spark.read.parquet(earlier)))
    out = JobOutput(spark, output)
    out.write(
        "summaries", summaries, movies=F.count("*"), ratings=F.sum("rating_count")
    )
    return out.report()


def _load_files(
    out: JobOutput, export: str, strict: bool, for_draws: bool = False
) -> None:
    load_tasks = [
        partial(load_file, out, export, name, strict, for_draws) for name in LAYOUTS
    ]
    run_concurrently(out.spark, load_tasks)


def _read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TABLE_SCHEMAS["ratings"])


def _is_rated_since(cut_off: int) -> Column:
    """Return whether ``rated_at`` is at or after ``cut_off``. Null timestamps count as earlier."""
    return (F.col("rated_at") >= cut_off).eqNullSafe(True)


def _fit_and_score(
    out: JobOutput, ratings: str, settings: ALSParams, scoring_filter: str = "true"
) -> DataFrame:
    ratings_df = _read_ratings(out.spark, ratings)
    split_ratings = materialize(
        evaluation.split_by_row(ratings_df, seed=settings.seed).drop("rated_at")
    )
    model = TrainingSet(split_ratings.filter("subset = 'train'")).fit(
        out.location("model"), settings
    )
    return evaluation.with_errors(model.predict(split_ratings.filter(scoring_filter)))
