"""A matrix-factorisation recommender, fitted by alternating least squares (ALS).

Spark ML's ALS is used where possible. It only supports 32-bit ids, so ids are mapped to dense
indices, and it holds all ratings for an id in a single task. With too many ids or too much key
skew, training falls back to `least_squares`, which runs the same exact updates as joins and
aggregations.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.functions.numbers import is_finite
from gaugeway.functions.vectors import dot
from gaugeway.operators.joins import lookup_join
from gaugeway.operators.ranking import with_row_number
from gaugeway.plans.reuse import materialize, materialize_with
from gaugeway.plans.sizing import get_parallelism
from gaugeway.ratings import least_squares
from gaugeway.sinks.output import JobOutput
from gaugeway.storage import join_path, read_text, write_text

# Target maximum ratings per ALS block, and the minimum that justifies the overhead of a task.
RATINGS_PER_BLOCK = 4_000_000
_MIN_RATINGS_PER_BLOCK = 50_000

_MAX_INDEXED_IDS = 2**31 - 1

_ENTITY_TYPES = ("user", "movie")


@dataclass(frozen=True)
class ALSParams:
    """ALS hyperparameters: latent factor count, iterations, regularisation strength and seed."""

    rank: int = 20
    iterations: int = 10
    regularisation: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Recommender:
    """Latent ``factors`` by ``user_id`` and ``movie_id``; their dot product predicts a rating."""

    settings: ALSParams
    users: DataFrame
    movies: DataFrame

    def save(self, path: str) -> "Recommender":
        """Save the model to ``path`` and return the reloaded copy."""
        job_output = JobOutput(self.users.sparkSession, path)
        job_output.write_all(user_factors=self.users, movie_factors=self.movies)
        write_text(
            job_output.spark,
            job_output.location("settings.json"),
            json.dumps(asdict(self.settings)),
        )
        return self.load(job_output.spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        def read_factors(entity_type):
            reader = spark.read.schema(f"{entity_type}_id bigint, factors array<float>")
            return reader.parquet(join_path(path, f"{entity_type}_factors"))

        settings = ALSParams(
            **json.loads(read_text(spark, join_path(path, "settings.json")))
        )
        return cls(settings, *map(read_factors, _ENTITY_TYPES))

    def factors(self) -> DataFrame:
        """Return all vectors as ``kind`` ('user' or 'movie'), ``entity_id`` and ``factors``."""
        user_factors = self.users.selectExpr(
            "'user' AS kind", "user_id AS entity_id", "factors"
        )
        return user_factors.union(
            self.movies.selectExpr("'movie'", "movie_id", "factors")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column, which is null for unknown users or movies."""
        return predict_with_models({"prediction": self}, pairs)

    def refit_users(self, ratings: DataFrame) -> DataFrame:
        """Return all users, recomputing ``factors`` for those with ``ratings`` of known movies.

        Pass each affected user's full rating history, not just the new ratings. Movie factors are
        held fixed. ``last_change`` marks each user as 'inserted', 'updated' or 'kept'.
        """
        regularisation = self.settings.regularisation
        finite_ratings = ratings.filter(is_finite(F.col("rating")))
        new_factors = least_squares.solve_factors(
            finite_ratings, "user_id", self.movies, regularisation
        )
        change_type = F.when(F.isnull("new"), "kept").when(
            F.isnull("factors"), "inserted"
        )
        return self.users.join(
            new_factors.toDF("user_id", "new"), "user_id", "full"
        ).select(
            "user_id",
            F.coalesce("new", "factors").alias("factors"),
            change_type.otherwise("updated").alias("last_change"),
        )


def predict_with_models(
    models: Mapping[str, Recommender], pairs: DataFrame
) -> DataFrame:
    """Add a prediction column named after each model, joining ``pairs`` once per entity type."""
    joined, is_single_model = pairs, len(models) == 1
    for entity_type in _ENTITY_TYPES:
        join_key = f"{entity_type}_id"
        factor_tables = [
            (model.users if entity_type == "user" else model.movies).toDF(
                join_key, f"_{entity_type}_{name}"
            )
            for name, model in models.items()
        ]
        factors = reduce(lambda acc, df: acc.join(df, join_key, "full"), factor_tables)
        if not is_single_model:
            factors = materialize(factors)
        joined = lookup_join(joined, factors, [join_key], "left", counted_on=pairs)
    prediction_cols = {
        name: dot(
            f"_user_{name}",
            f"_movie_{name}",
            model.settings.rank if is_single_model else None,
        )
        for name, model in models.items()
    }
    return joined.withColumns(prediction_cols).select(*pairs.columns, *prediction_cols)


class TrainingSet:
    """Ratings materialized once for repeated fits. Only null and NaN ratings are dropped."""

    def __init__(self, ratings: DataFrame, ratings_per_block: int = RATINGS_PER_BLOCK):
        training_df = ratings.select("user_id", "movie_id", "rating").dropna(
            subset=["rating"]
        )
        id_counts, self._sizes = materialize_with(
            _count_ratings_per_id(training_df),
            ids=F.count("*"),
            most=F.zeroifnull(F.max("ratings")),
            ratings=F.zeroifnull(F.sum("ratings")) / len(_ENTITY_TYPES),
            wildest=F.max("wildest"),
        )
        if self._sizes["wildest"] == math.inf:
            raise ValueError(
                "an infinite rating cannot be fitted; filter such ratings out"
            )
        self._numbers = None
        if (
            self._sizes["most"] <= ratings_per_block
            and self._sizes["ids"] <= _MAX_INDEXED_IDS
        ):
            key_cols = ["kind", "entity_id"]
            self._numbers = with_row_number(
                id_counts.select(*key_cols), key_cols, "number", start=0
            )
            training_df = _index_ratings(training_df, self._numbers)
        self._rows = materialize(training_df)
        self._blocks = max(
            math.ceil(self._sizes["ratings"] / ratings_per_block),
            min(
                math.ceil(self._sizes["ratings"] / _MIN_RATINGS_PER_BLOCK),
                get_parallelism(training_df.sparkSession),
            ),
        )

    def fit(self, path: str, settings: ALSParams = ALSParams()) -> Recommender:
        """Fit a model and save it to ``path``.

        Raises ValueError if an extreme rating makes the normal equations singular.
        """
        if self._numbers is None:
            user_factors, movie_factors = least_squares.fit_als(
                self._rows, **asdict(settings)
            )
        else:
            factors = self._numbers.join(self._solve_in_blocks(settings), "number")
            user_factors, movie_factors = (
                factors.filter(F.col("kind") == entity_type).selectExpr(
                    f"entity_id {entity_type}_id", "factors"
                )
                for entity_type in _ENTITY_TYPES
            )
        return Recommender(settings, user_factors, movie_factors).save(path)

    def _solve_in_blocks(self, settings: ALSParams) -> DataFrame:
        if not self._blocks:
            return self._rows.selectExpr(
                "user_number AS number", "array(rating) AS factors"
            )
        als = ALS(
            rank=settings.rank,
            maxIter=settings.iterations,
            regParam=settings.regularisation,
            seed=settings.seed,
            userCol="user_number",
            itemCol="movie_number",
            numUserBlocks=self._blocks,
            numItemBlocks=self._blocks,
        )
        try:
            model = als.fit(self._rows)
        except Py4JJavaError as error:
            if "SingularMatrixException" not in str(error):
                raise
            raise ValueError(
                f"ratings as large as {self._sizes['wildest']:g} make the equations singular; "
                "filter damaged ratings out or raise the regularisation"
            ) from error
        return model.userFactors.union(model.itemFactors).toDF("number", "factors")


def _count_ratings_per_id(ratings: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, 'user', user_id, 'movie', movie_id) AS (kind, entity_id)"
    return (
        ratings.selectExpr(unpivot_expr, "rating")
        .groupBy("kind", "entity_id")
        .agg(F.count("*").alias("ratings"), F.max(F.abs("rating")).alias("wildest"))
    )


def _index_ratings(ratings: DataFrame, id_mapping: DataFrame) -> DataFrame:
    indexed = ratings
    for entity_type in _ENTITY_TYPES:
        entity_mapping = id_mapping.filter(F.col("kind") == entity_type).select(
            "entity_id", "number"
        )
        join_key = f"{entity_type}_id"
        indexed = lookup_join(
            indexed,
            entity_mapping.toDF(join_key, f"{entity_type}_number"),
            [join_key],
            counted_on=ratings,
        )
    return indexed.select("user_number", "movie_number", F.col("rating").cast("float"))
