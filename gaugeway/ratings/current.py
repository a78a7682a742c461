"""A persisted table of the latest rating for each user and movie."""

from pyspark.sql import DataFrame, SparkSession

from gaugeway.operators.measures import Fold
from gaugeway.sinks.versioned import (
    DEFAULT_NUM_BUCKETS,
    VersionedTable,
    partition_by_bucket,
)

_USER_MOVIE_KEYS = ["user_id", "movie_id"]

# Keep the latest rating per user and movie. Ties go to the highest; null timestamps sort oldest.
_LATEST_RATING_EXPR = "max(struct(rated_at, rating))"
_LATEST_RATING_AGG = Fold(
    _USER_MOVIE_KEYS,
    [
        f"{_LATEST_RATING_EXPR}.rating AS rating",
        f"{_LATEST_RATING_EXPR}.rated_at AS rated_at",
    ],
)


class CurrentRatings:
    """The latest-ratings table at ``location``. ``buckets`` must not change after it is created."""

    def __init__(
        self, spark: SparkSession, location: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        self._table = VersionedTable(
            spark,
            location,
            partition_by_bucket(_USER_MOVIE_KEYS, buckets),
            combine=_LATEST_RATING_AGG,
        )

    def upsert(self, ratings: DataFrame) -> None:
        """Upsert a batch of new, updated and redelivered ratings.

        Existing and incoming rows are deduplicated by the same rule, so upserts are idempotent and
        order-independent. A small batch is appended as a delta without rewriting the table.
        """
        self._table.append((self._table.version or 0) + 1, _LATEST_RATING_AGG(ratings))

    def read(self) -> DataFrame:
        """Return the latest rating for each user and movie."""
        return self._table.read()
