"""Predefined rating queries over a data directory. Each takes ``(spark, data_dir)``.

Queries that write output use a new scratch directory and return the persisted result.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeway.ratings import evaluation, jobs, raters, reports
from gaugeway.ratings.export import load_file
from gaugeway.ratings.predictions import compute_ranking_metrics
from gaugeway.ratings.recommender import Recommender
from gaugeway.ratings.similarity import find_similar_movies
from gaugeway.sinks.output import JobOutput
from gaugeway.sources.tables import read_table, run_on_tables, get_table_location
from gaugeway.storage import new_scratch_location

# 2023-07-01 00:00:00 UTC in epoch seconds. Ratings from then on are newer than the saved model.
REFRESH_CUTOFF = 1_688_169_600


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job_output = JobOutput(spark, new_scratch_location(spark, name))
    load_file(job_output, get_table_location(data_dir, "export_lines"), name)
    return job_output.report()[name]


def movie_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full report on the raw export and return the held-out ratings with predictions."""
    return run_on_tables(jobs.export_report, spark, data_dir, "export_lines")[
        "predictions"
    ]


def rating_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's valid rating lines into typed records."""
    return _load(spark, data_dir, "ratings")


def movie_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's valid movie lines into typed records."""
    return _load(spark, data_dir, "movies")


def user_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's valid user lines into typed records."""
    return _load(spark, data_dir, "users")


def export_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that would fail a strict load, with the rejection reason."""
    return run_on_tables(jobs.validate_export, spark, data_dir, "export_lines")[
        "quarantine"
    ]


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by rater count, with their min and max ratings. Reports the top movies."""
    return run_on_tables(jobs.movie_report, spark, data_dir, "ratings", "movies")[
        "movie_stats"
    ]


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most ratings."""
    return reports.most_active(_load_ratings(spark, data_dir))


def user_high_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that the featured user rated 4 or higher."""
    return reports.high_ratings(
        _load_ratings(spark, data_dir), _load_movies(spark, data_dir)
    )


def genre_ratings_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre, gender and age group."""
    viewers = read_table(spark, data_dir, "viewers")
    return reports.aggregate_genres_by_audience(
        _load_ratings(spark, data_dir), _load_movies(spark, data_dir), viewers
    )


def ratings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all ratings in three batches and return the latest rating per user and movie."""
    ratings_path = get_table_location(data_dir, "ratings")
    target_path = new_scratch_location(spark, "current_ratings")
    return jobs.upsert_ratings(spark, ratings_path, target_path, batches=3)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's four nearest neighbours by cosine similarity of their ratings."""
    return find_similar_movies(_load_ratings(spark, data_dir))


def baseline_rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rating with other users' mean for the movie. Reports the false positives."""
    return run_on_tables(jobs.baseline_report, spark, data_dir, "ratings")["errors"]


def approx_movie_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct rater count from persisted HyperLogLog sketches."""
    job_output = run_on_tables(jobs.summarise_raters, spark, data_dir, "ratings")
    return raters.estimate_rater_counts(job_output["summaries"])


def ratings_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings deterministically into 80% training and 20% test rows."""
    return evaluation.split_by_pair(_load_ratings(spark, data_dir))


def rating_model_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recommender on all ratings and return its saved user and movie factors."""
    return run_on_tables(jobs.train_recommender, spark, data_dir, "ratings").factors()


def rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and held-out ratings with the recommender's predictions."""
    job_output = run_on_tables(jobs.score_held_out, spark, data_dir, "ratings")
    return job_output["predictions"].drop("false_positive")


def user_top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top four held-out movies by predicted rating."""
    return run_on_tables(jobs.rank_held_out, spark, data_dir, "ratings")[
        "top_predictions"
    ]


def recommend_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user four catalog movies that they have not rated yet."""
    return run_on_tables(jobs.recommend, spark, data_dir, "ratings", "movies")[
        "recommendations"
    ]


def rating_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for six hyperparameter combinations, with the best one flagged."""
    return run_on_tables(jobs.tune_recommender, spark, data_dir, "ratings")[
        "candidates"
    ]


def held_out_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ratings of held-out user-movie pairs to the recommender's persisted predictions."""
    return run_on_tables(jobs.compare_held_out, spark, data_dir, "ratings")["errors"]


def prediction_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rating with every external prediction for the same user and movie."""
    job_output = run_on_tables(
        jobs.match_predictions, spark, data_dir, "ratings", "predictions"
    )
    return job_output["comparison"]


def prediction_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG for each user's top four predictions."""
    return compute_ranking_metrics(
        read_table(spark, data_dir, "predictions"), _load_ratings(spark, data_dir)
    )


def recommender_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings before the cutoff, refresh with the newer ones, and return all factors."""
    ratings_path = get_table_location(data_dir, "ratings")
    model_path = new_scratch_location(spark, "model")
    jobs.train_recommender(spark, ratings_path, model_path, cut_off=REFRESH_CUTOFF)
    job_output = jobs.refresh_recommender(
        spark,
        ratings_path,
        model_path,
        new_scratch_location(spark, "fresh"),
        REFRESH_CUTOFF,
    )
    movie_factors = Recommender.load(spark, job_output.location("model")).movies
    user_factors = job_output["users"].selectExpr(
        "'user' kind", "user_id entity_id", "factors", "last_change"
    )
    return user_factors.union(
        movie_factors.selectExpr("'movie'", "movie_id", "factors", "'kept'")
    )
