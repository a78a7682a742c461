"""Reports on movies, users and audiences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.operators.joins import fanout_join, lookup_join
from gaugeway.operators.ranking import with_row_number, top_n

# Default user for per-user reports, and the minimum rating that counts as high.
FEATURED_USER_ID = 4169
HIGH_RATING_THRESHOLD = 4.0


def movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank catalog movies by descending distinct rater count, with their min and max ratings."""
    stats = ratings.groupBy("movie_id").agg(
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
        F.count_distinct("user_id").alias("raters"),
    )
    with_titles = lookup_join(movies.select("movie_id", "title"), stats, ["movie_id"])
    return with_row_number(with_titles, [F.desc("raters"), "movie_id", "title"])


def most_active(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` users by rating count, including repeat ratings of the same movie."""
    rating_counts = ratings.groupBy("user_id").agg(F.count("*").alias("rating_count"))
    return top_n(rating_counts, [F.desc("rating_count"), "user_id"], n)


def high_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    user_id: int = FEATURED_USER_ID,
    min_rating: float = HIGH_RATING_THRESHOLD,
) -> DataFrame:
    """Return a user's ratings of at least ``min_rating``, with movie titles."""
    high_ratings = ratings.filter(
        (F.col("user_id") == user_id) & (F.col("rating") >= min_rating)
    )
    with_titles = fanout_join(
        high_ratings.select("movie_id", "rating"),
        movies.select("movie_id", "title"),
        ["movie_id"],
    )
    return with_titles.select("movie_id", "title", "rating")


def aggregate_genres_by_audience(
    ratings: DataFrame, movies: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Aggregate ratings by genre, gender and ten-year age group.

    Ratings are pre-aggregated by user and genre before joining the viewer profiles, which also
    avoids a distinct count for the number of raters.
    """
    genres = F.array_distinct(F.array_remove(F.split("genres", r"\|"), "")).alias(
        "genres"
    )
    user_genre_totals = (
        lookup_join(
            ratings.select("user_id", "movie_id", "rating"),
            movies.select("movie_id", genres),
            ["movie_id"],
        )
        .withColumn("genre", F.explode("genres"))
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("ratings"), F.sum("rating").alias("stars"))
    )
    age_group = (F.col("age") - F.pmod("age", F.lit(10))).alias("age_group")
    return (
        user_genre_totals.join(
            viewers.select("user_id", "gender", age_group), "user_id"
        )
        .groupBy("genre", "gender", "age_group")
        .agg(
            F.sum("ratings").alias("rating_count"),
            F.count("*").alias("raters"),
            (F.sum("stars") / F.sum("ratings")).alias("avg_rating"),
        )
    )
