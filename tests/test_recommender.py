"""Tests of the recommender against NumPy reference results and on held-out ratings."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugeway.ratings import duckdb_sql, jobs, queries, raters
from gaugeway.ratings.current import CurrentRatings
from gaugeway.ratings.least_squares import solve_factors
from gaugeway.ratings.recommender import Recommender, ALSParams, TrainingSet
from gaugeway.ratings.similarity import find_similar_movies, compute_tile_entries
from gaugeway.ratings.unseen import recommend_unseen
from gaugeway.session import configured
from gaugeway.sinks.versioned import VersionedTable
from gaugeway.sources.tables import read_table, run_on_tables
from tests.awkward import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_duckdb,
    write_tables,
)

RATINGS = EDGE_CASE_TABLES["ratings"]


def collect_factor_vectors(factors_df):
    return {key: np.array(vector) for key, vector in rows_of(factors_df)}


def assert_fraction_close(count, total, expected_fraction):
    assert abs(count / total - expected_fraction) <= 0.01 + 2 / math.sqrt(total)


def compute_user_losses(model, ratings):
    """Yield each user's regularised loss and the minimum achievable with the movie factors fixed."""
    user_factors = collect_factor_vectors(model.users)
    movie_factors = collect_factor_vectors(model.movies)
    rows_by_user = defaultdict(list)
    for user, movie, rating, _ in ratings:
        rows_by_user[user].append((*movie_factors[movie], rating))
    assert user_factors.keys() == rows_by_user.keys()
    for user, rows in rows_by_user.items():
        factors, targets = np.array(rows)[:, :-1], np.array(rows)[:, -1]
        penalty = model.settings.regularisation * len(rows)
        gram = factors.T @ factors + penalty * np.eye(model.settings.rank)
        candidates = user_factors[user], np.linalg.solve(gram, factors.T @ targets)
        yield [
            ((factors @ v - targets) ** 2).sum() + penalty * v @ v for v in candidates
        ]


@pytest.fixture(scope="module")
def awkward_model(spark, awkward_dir, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("model"))
    return TrainingSet(read_table(spark, awkward_dir, "ratings")).fit(model_path)


def test_factors_are_least_squares_solutions_for_64_bit_ids(awkward_model):
    assert set(collect_factor_vectors(awkward_model.movies)) == {
        movie for _, movie, _, _ in RATINGS
    }
    for loss, min_loss in compute_user_losses(awkward_model, RATINGS):
        assert loss == pytest.approx(min_loss, rel=1e-3, abs=1e-4)


@pytest.mark.parametrize("block_ratings", [10**6, 6000], ids=["in_blocks", "split"])
def test_fit_minimises_loss_with_outlier_rating_and_skewed_ids(
    spark, sample_dir, tmp_path, block_ratings
):
    sample = rows_of(run_duckdb(sample_dir, "FROM ratings"))
    ratings = [
        *sample,
        *((1, *r[1:]) for r in sample),
        *((r[0], 1, *r[2:]) for r in sample),
    ]
    ratings.append((*sample[-1][:2], 20_000.0, 0))
    ratings_df = read_table(spark, write_tables(tmp_path, ratings=ratings), "ratings")
    model = TrainingSet(ratings_df, block_ratings).fit(
        str(tmp_path / "model"), ALSParams(iterations=3)
    )
    for loss, min_loss in compute_user_losses(model, ratings):
        assert loss == pytest.approx(min_loss, rel=1e-4, abs=1e-4)


def test_skewed_movie_is_aggregated_across_tasks_and_solved_once(spark, as_if_large):
    users_df = spark.range(30_000).selectExpr(
        "id AS user_id", "array(1f, float(id % 7)) AS factors"
    )
    ratings_df = users_df.selectExpr(
        "user_id", "5L AS movie_id", "float(2 + user_id % 7 / 4) AS rating"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        factors_df = solve_factors(ratings_df, "movie_id", users_df, regularisation=0.0)
        assert_same_rows(factors_df, [(5, (2.0, 0.25))], tolerance=1e-6)


def test_training_skips_nan_and_rejects_infinite_or_huge_ratings(spark, tmp_path):
    def fit_with_rating(name, rating):
        data_dir = write_tables(tmp_path / name, ratings=[*RATINGS, rating])
        return run_on_tables(jobs.train_recommender, spark, data_dir, "ratings")

    # Synthetic corrupt values: NaN, an overflow, and a timestamp in the rating column.
    assert 501 not in collect_factor_vectors(
        fit_with_rating("missing", (501, 2, math.nan, 0)).users
    )
    with pytest.raises(ValueError, match="infinite rating"):
        fit_with_rating("overflow", (500, 2, -math.inf, 0))
    with pytest.raises(ValueError, match="as large as 1.7e.12"):
        fit_with_rating("time", (1, 1, 1.7e12, 0))


def test_stored_factors_have_low_training_rmse(spark, sample_dir):
    factors = {
        row[:2]: row[2]
        for row in rows_of(queries.rating_model_factors(spark, sample_dir))
    }
    ratings = rows_of(run_duckdb(sample_dir, "FROM ratings"))
    errors = [
        np.dot(factors["user", u], factors["movie", m]) - rating
        for u, m, rating, _ in ratings
    ]
    assert np.sqrt(np.mean(np.square(errors))) < 0.7 * np.std(
        [rating[2] for rating in ratings]
    )


def test_recommends_four_unrated_movies_per_user(spark, sample_dir):
    rated_pairs = set(
        rows_of(run_duckdb(sample_dir, "SELECT user_id, movie_id FROM ratings"))
    )
    recommendations = rows_of(queries.recommend_unseen_movies(spark, sample_dir))
    assert [row[:2] for row in recommendations] == sorted(
        {(u, n) for u, _ in rated_pairs for n in (1, 2, 3, 4)}
    )
    assert not rated_pairs & {(row[0], row[2]) for row in recommendations}


def test_refresh_refits_only_users_with_new_ratings(spark, tmp_path):
    new_ratings = [
        (1, 3, 5.0, 50),
        (800, 1, 4.0, 10),
        (2, 999, 1.0, 10),
        (801, 999, 2.0, 11),
    ]
    ratings_path = (
        write_tables(tmp_path, ratings=RATINGS + new_ratings) + "/ratings.parquet"
    )
    old_model = jobs.train_recommender(
        spark, ratings_path, str(tmp_path / "old"), cut_off=10
    )
    outputs = jobs.refresh_recommender(
        spark, ratings_path, str(tmp_path / "old"), str(tmp_path / "new"), 10
    )
    new_model = Recommender.load(spark, outputs.location("model"))
    changes = {
        user: change
        for user, _, change in rows_of(outputs["users"])
        if change != "kept"
    }
    assert changes == {1: "updated", 800: "inserted"}
    assert rows_of(outputs["set_aside"]) == new_ratings[2:] and rows_of(
        new_model.movies
    ) == rows_of(old_model.movies)
    assert {
        user
        for user, _ in set(rows_of(new_model.users)) - set(rows_of(old_model.users))
    } == {1, 800}
    for loss, min_loss in compute_user_losses(new_model, RATINGS + new_ratings[:2]):
        assert loss == pytest.approx(min_loss, rel=1e-3, abs=1e-4)


def test_held_out_ratings_are_joined_to_stored_predictions(spark, sample_dir):
    errors_df = queries.held_out_prediction_errors(spark, sample_dir)
    held_out_df = queries.ratings_train_test_split(spark, sample_dir).where(
        "subset = 'test'"
    )
    assert [
        row[:3] for row in sorted(rows_of(errors_df), key=lambda row: row[:3])
    ] == sorted(row[:3] for row in rows_of(held_out_df))
    assert errors_df.dropna().corr("rating", "prediction") > 0.4


def test_reloaded_model_predicts_factor_dot_products(
    spark, awkward_model, as_if_large, tmp_path
):
    awkward_model.save(str(tmp_path))
    user_factors = collect_factor_vectors(awkward_model.users)
    movie_factors = collect_factor_vectors(awkward_model.movies)
    known_pairs = [rating[:2] for rating in RATINGS]
    cold_start_pairs = [(1, 999), (999, 1)]
    pairs_df = spark.createDataFrame(
        known_pairs + cold_start_pairs, "user_id bigint, movie_id bigint"
    )
    expected = [
        (user, movie, float(user_factors[user] @ movie_factors[movie]))
        for user, movie in known_pairs
    ]
    predictions_df = Recommender.load(spark, str(tmp_path)).predict(pairs_df)
    assert_same_rows(
        predictions_df, expected + [(*pair, None) for pair in cold_start_pairs]
    )


@pytest.mark.parametrize("tile_side", [3, 1000])
def test_recommendations_are_top_scoring_unseen_movies(
    spark, awkward_dir, awkward_model, tile_side
):
    user_factors = collect_factor_vectors(awkward_model.users)
    movie_factors = collect_factor_vectors(awkward_model.movies)
    titles = {
        movie: title
        for movie, title, _ in EDGE_CASE_TABLES["movies"]
        if movie in movie_factors
    }
    rated_pairs = {rating[:2] for rating in RATINGS}
    expected = []
    for user, user_vector in user_factors.items():
        scores = {
            m: float(user_vector @ movie_factors[m])
            for m in titles
            if (user, m) not in rated_pairs
        }
        top_movies = sorted(scores, key=lambda movie: (-scores[movie], movie))[:4]
        expected += [
            (user, n, m, titles[m], scores[m])
            for n, m in enumerate(top_movies, start=1)
        ]
    ratings_df, movies_df = (
        read_table(spark, awkward_dir, name) for name in ("ratings", "movies")
    )
    recommendations_df = recommend_unseen(
        awkward_model, ratings_df, movies_df, tile_side=tile_side
    )
    assert_same_rows(recommendations_df, expected)


def test_similarity_matches_sql_across_many_tiles_and_shards(spark, awkward_dir):
    similar_df = find_similar_movies(
        read_table(spark, awkward_dir, "ratings"), tile_side=6, shard_cells=20
    )
    assert_matches_sql(similar_df, awkward_dir, duckdb_sql.SIMILAR_MOVIES)


def test_tile_entries_include_only_co_rated_pairs():
    def make_segments(*indices_per_user):
        return [
            [{"place": index, "value": 0.5} for index in indices]
            for indices in indices_per_user
        ]

    segment_columns = {
        "segment": make_segments([0], [0, 7]),
        "other_segment": make_segments([1, 2], [2]),
    }
    entries = compute_tile_entries(
        pa.table({**segment_columns, "block": [0, 0], "other_block": [3, 3]}), side=500
    )
    assert rows_of(entries) == [
        (0, 1501, 0.25, 0, 1),
        (0, 1502, 0.5, 0, 2),
        (7, 1502, 0.25, 0, 1),
    ]


def test_tiny_cosine_similarity_is_kept_unless_caused_by_cancellation_error(
    spark, tmp_path
):
    tiny_ratings = [(1, 1, 1e-10), (1, 2, 1e-10), (2, 1, 5.0), (3, 2, 5.0)]
    orthogonal_ratings = [
        (4, 3, 1.0),
        (5, 3, 2.0),
        (6, 3, -3.0),
        (4, 4, 1.0),
        (5, 4, 1.0),
        (6, 4, 1.0),
    ]
    data_dir = write_tables(
        tmp_path, ratings=[(*rating, 0) for rating in tiny_ratings + orthogonal_ratings]
    )
    assert [row[:3] for row in rows_of(queries.similar_movies(spark, data_dir))] == [
        (1, 1, 2),
        (2, 1, 1),
    ]


def test_prediction_is_null_exactly_for_cold_start_rows(spark, awkward_dir):
    outputs = run_on_tables(jobs.score_held_out, spark, awkward_dir, "ratings")
    rows = outputs["predictions"].collect()
    assert Counter(row[:3] for row in rows) == Counter(rating[:3] for rating in RATINGS)
    train_rows = [row for row in rows if row.subset == "train"]
    train_users = {row.user_id for row in train_rows}
    train_movies = {row.movie_id for row in train_rows}
    for row in rows:
        assert (row.prediction is not None) == (
            row.user_id in train_users and row.movie_id in train_movies
        )
    scored_rows = [
        row for row in rows if row.subset == "test" and row.prediction is not None
    ]
    false_positives = [
        row
        for row in scored_rows
        if abs(row.rating - row.prediction) >= 3 and row.prediction > 0
    ]
    assert outputs.figures == {
        "false_positives": len(false_positives),
        "without_prediction": len(rows) - len(train_rows) - len(scored_rows),
    }


def test_held_out_predictions_correlate_with_ratings(spark, sample_dir):
    predictions_pdf = queries.rating_predictions(spark, sample_dir).toPandas()
    train_pdf = predictions_pdf[predictions_pdf.subset == "train"]
    test_pdf = predictions_pdf[predictions_pdf.subset == "test"]
    train_rmse, test_rmse = (
        math.sqrt((pdf.difference**2).mean()) for pdf in (train_pdf, test_pdf)
    )
    assert_fraction_close(len(test_pdf), len(predictions_pdf), 0.2)
    assert train_rmse < min(0.7 * predictions_pdf.rating.std(), test_rmse)
    assert test_pdf.prediction.corr(test_pdf.rating) > 0.4


def test_top_predictions_have_above_average_ratings(spark, sample_dir):
    outputs = run_on_tables(jobs.rank_held_out, spark, sample_dir, "ratings")
    key_columns = ["user_id", "movie_id"]
    scored_pdf = outputs["test_predictions"].toPandas().dropna()
    ranked_pdf = scored_pdf.drop_duplicates(key_columns).sort_values(
        ["prediction", "movie_id"], ascending=[0, 1]
    )
    ranked_pdf["place"] = ranked_pdf.groupby("user_id").cumcount() + 1
    top_pdf = ranked_pdf[ranked_pdf.place <= 4][outputs["top_predictions"].columns]
    assert_same_rows(outputs["top_predictions"], list(top_pdf.itertuples(index=False)))
    assert (
        ranked_pdf[ranked_pdf.place == 1].rating.mean() > scored_pdf.rating.mean() + 0.3
    )


def test_tuning_saves_best_model_and_beats_mean_baseline(spark, sample_dir):
    outputs = run_on_tables(jobs.tune_recommender, spark, sample_dir, "ratings")
    candidates = outputs["candidates"].collect()
    (best,) = [row for row in candidates if row.best]
    assert len(candidates) == 6
    assert (
        len(
            {
                (row.rating_count, row.scored_rows, row.baseline_rmse)
                for row in candidates
            }
        )
        == 1
    )
    assert all(row.train_rmse < row.test_rmse for row in candidates)
    assert (
        best.test_rmse
        == min(row.test_rmse for row in candidates)
        < 0.8 * best.baseline_rmse
    )
    saved_params = Recommender.load(spark, outputs.location("model")).settings
    assert (saved_params.rank, saved_params.regularisation) == (
        best.factor_rank,
        best.regularisation,
    )


def test_movie_recommender_job_predicts_held_out_ratings(spark, sample_dir):
    predictions_pdf = queries.movie_recommender_job(spark, sample_dir).toPandas()
    parsed_ratings = rows_of(run_duckdb(sample_dir, duckdb_sql.PARSED_RATINGS))
    assert set(predictions_pdf.iloc[:, :4].itertuples(index=False)) <= set(
        parsed_ratings
    )
    assert_fraction_close(len(predictions_pdf), len(parsed_ratings), 0.2)
    assert predictions_pdf.prediction.corr(predictions_pdf.rating) > 0.4


def test_split_holds_out_similar_fraction_of_each_rating_value(spark, sample_dir):
    split_df = queries.ratings_train_test_split(spark, sample_dir)
    assert_matches_sql(split_df.drop("subset"), sample_dir, "FROM ratings")
    counts_df = split_df.groupBy("rating").agg(
        F.count_if(F.col("subset") == "test"), F.count("*")
    )
    for _, held_out_count, total_count in counts_df.collect():
        assert_fraction_close(held_out_count, total_count, 0.2)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.movie_recommender_job, 0),
        (queries.rating_model_factors, 0),
        (queries.user_top_predictions, 0),
        (queries.recommender_refresh_job, 0),
        (queries.held_out_prediction_errors, 0),
        (queries.recommend_unseen_movies, 0),
        (queries.rating_model_tuning, 6),
    ],
)
def test_queries_handle_empty_ratings(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows


def test_upserts_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    ratings_df = read_table(spark, awkward_dir, "ratings")
    for batch_filter in (
        "rated_at >= 3",
        "rated_at IS NULL",
        "rated_at < 3",
        "rated_at IS NULL",
    ):
        CurrentRatings(spark, str(tmp_path)).upsert(ratings_df.where(batch_filter))
    stored_df = CurrentRatings(spark, str(tmp_path)).read()
    assert_matches_sql(stored_df, awkward_dir, duckdb_sql.CURRENT_RATINGS)


def test_small_batches_are_merged_without_rewriting_the_table(
    spark, sample_dir, tmp_path
):
    ratings = rows_of(run_duckdb(sample_dir, "FROM ratings"))
    table_path = str(tmp_path / "table")
    jobs.upsert_ratings(spark, f"{sample_dir}/ratings.parquet", table_path)
    key, layer_counts = ratings[0][:2], []
    for batch_id, update in enumerate(
        [(1.5, 2**40), (5.0, None), (2.0, 2**40), (1.0, 7)]
    ):
        rating = (*key, *update)
        batch_dir = write_tables(tmp_path / f"batch{batch_id}", ratings=[rating])
        stored_df = jobs.upsert_ratings(
            spark, f"{batch_dir}/ratings.parquet", table_path
        )
        ratings.append(rating)
        cumulative_dir = write_tables(tmp_path / f"all{batch_id}", ratings=ratings)
        assert_matches_sql(stored_df, cumulative_dir, duckdb_sql.CURRENT_RATINGS)
        layer_counts.append(VersionedTable(spark, table_path).layers)
    assert layer_counts == [2, 3, 4, 2]


def test_joining_external_predictions_does_not_duplicate_ratings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ratings=[(1, 1, 5.0, 0)] * 2 + [(1, 2, 5.0, 0), (2, 1, 1.0, 0)]
    )
    prediction_rows = [(1, 1, 1.0), (1, 1, 3.0), (1, 2, float("nan")), (9, 9, 4.0)]
    predictions_df = spark.createDataFrame(
        prediction_rows, ["user_id", "movie_id", "prediction"]
    )
    predictions_df.write.parquet(f"{data_dir}/predictions")
    input_paths = f"{data_dir}/ratings.parquet", f"{data_dir}/predictions"
    outputs = jobs.compare_predictions(spark, *input_paths, f"{data_dir}/out")
    unscored_rows = [(1, 2, 5.0, None, None, False), (2, 1, 1.0, None, None, False)]
    assert (
        rows_of(outputs["errors"]) == [(1, 1, 5.0, 2.0, 3.0, True)] * 2 + unscored_rows
    )
    assert outputs.figures == {"false_positives": 2, "without_prediction": 2}


def test_rater_summaries_merge_incrementally(spark, large_dir, tmp_path):
    ratings_df = read_table(spark, large_dir, "ratings")
    overlapping_conditions = ("< 2", "> 0")
    for name, condition in zip("ab", overlapping_conditions):
        ratings_df.where(f"user_id % 3 {condition}").write.parquet(str(tmp_path / name))
    first_outputs = jobs.summarise_raters(
        spark, str(tmp_path / "a"), str(tmp_path / "first")
    )
    previous_path = first_outputs.location("summaries")
    merged_outputs = jobs.summarise_raters(
        spark, str(tmp_path / "b"), str(tmp_path / "again"), previous_path
    )
    sql = """
        SELECT movie_id, count(*) + count(*) FILTER (user_id % 3 = 1), count(DISTINCT user_id)
        FROM ratings GROUP BY movie_id"""
    exact_counts = rows_of(run_duckdb(large_dir, sql))
    for actual, expected in zip(
        rows_of(raters.estimate_rater_counts(merged_outputs["summaries"])),
        exact_counts,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2] == pytest.approx(expected[2], rel=0.05)
