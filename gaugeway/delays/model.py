"""Delay decision tree: training, persistence, rule extraction and depth cross-validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.delays.features import SCHEDULE_COLUMNS, encode_schedule
from gaugeway.operators.dictionaries import DICTIONARY_SCHEMA
from gaugeway.operators.trees import Tree, ancestor_at_depth, path_to_leaf
from gaugeway.plans.concurrency import run_concurrently
from gaugeway.sources.tables import read_parquet
from gaugeway.storage import join_path

# Maximum tree depth, and maximum number of candidate split thresholds per feature.
DEFAULT_MAX_DEPTH = 9
MAX_BINS = 7000


def fit_tree(
    examples: DataFrame,
    depth: int = DEFAULT_MAX_DEPTH,
    cardinalities: Mapping[str, int] | None = None,
) -> Tree:
    """Fit the delay tree on examples encoded by `encode_schedule`."""
    return Tree.fit(examples, SCHEDULE_COLUMNS, depth, MAX_BINS, cardinalities)


@dataclass(frozen=True)
class DelayModel:
    """A fitted tree and its category dictionaries. The splits are only valid for this encoding."""

    tree: Tree
    dictionaries: DataFrame

    def save(self, location: str) -> None:
        spark = self.dictionaries.sparkSession
        writer = self.dictionaries.write.mode("overwrite")
        write_tasks = [
            partial(self.tree.save, spark, location),
            partial(writer.parquet, join_path(location, "dictionaries")),
        ]
        run_concurrently(spark, write_tasks)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "DelayModel":
        dictionaries = read_parquet(
            spark, join_path(location, "dictionaries"), DICTIONARY_SCHEMA
        )
        return cls(Tree.load(spark, location), dictionaries)

    def predict(self, schedules: DataFrame) -> DataFrame:
        """Add ``prediction`` to batch or streaming schedules. Unseen categories are also scored."""
        with_original_df = schedules.withColumn("_given", F.struct(*schedules.columns))
        scored_df = self.tree.predict(
            encode_schedule(with_original_df, self.dictionaries)
        )
        return scored_df.select("_given.*", "prediction")


def get_rules_with_counts(tree: Tree, examples: DataFrame) -> DataFrame:
    """Return the tree's nodes with the total and delayed counts of examples reaching each.

    Examples are aggregated by leaf first, and the leaf counts are then rolled up to ancestors.
    """
    counts = (
        tree.with_leaf(examples)
        .groupBy("leaf_id")
        .agg(F.count("*").alias("flights"), F.sum("label").alias("delayed"))
        .withColumn("node_id", F.explode(path_to_leaf("leaf_id")))
        .groupBy("node_id")
        .agg(
            F.sum("flights").alias("flight_count"),
            F.sum("delayed").alias("delayed_count"),
        )
    )
    nodes = tree.node_table(examples.sparkSession)
    return nodes.join(counts, "node_id", "left").fillna(
        0, ["flight_count", "delayed_count"]
    )


def cross_validate(
    examples: DataFrame, num_folds: int, depths: Sequence[int]
) -> DataFrame:
    """Return the mean ``train_error`` and ``validation_error`` per ``max_depth``.

    ``examples`` must have a zero-based ``fold`` column. Both errors are null if any fold is empty.
    Truncating a greedy tree gives the same result as fitting a shallower one, so each fold needs
    only one fit, at the maximum depth, and one pass to count the examples per leaf.
    """

    def compute_leaf_counts(fold):
        is_held_out = F.col("fold") == fold
        tree = fit_tree(examples.filter(~is_held_out), max(depths))
        group_keys = [
            F.lit(fold).alias("left_out"),
            is_held_out.alias("held_out"),
            "leaf_id",
            "label",
        ]
        return tree.with_leaf(examples).groupBy(*group_keys).count()

    def count_where(condition):
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    def mean_over_folds(name):
        return F.when(F.count("validation_error") == num_folds, F.avg(name)).alias(name)

    spark = examples.sparkSession
    leaf_counts = run_concurrently(
        spark, [partial(compute_leaf_counts, fold) for fold in range(num_folds)]
    )
    train_on_time = count_where("NOT held_out AND label = 0")
    train_delayed = count_where("NOT held_out AND label = 1")
    val_delayed = count_where("held_out AND label = 1")
    val_on_time = count_where("held_out AND label = 0")
    exploded_depths = F.explode(F.lit(list(depths))).alias("max_depth")
    fold_errors = (
        reduce(DataFrame.unionByName, leaf_counts)
        .select("*", exploded_depths)
        .groupBy("max_depth", "left_out", ancestor_at_depth("leaf_id", "max_depth"))
        .agg(
            (train_on_time + train_delayed).alias("fitted"),
            F.least(train_on_time, train_delayed).alias("fitted_wrong"),
            (val_delayed + val_on_time).alias("checked"),
            F.when(train_delayed > train_on_time, val_on_time)
            .otherwise(val_delayed)
            .alias("checked_wrong"),
        )
        .groupBy("max_depth", "left_out")
        .agg(
            F.try_divide(F.sum("fitted_wrong"), F.sum("fitted")).alias("train_error"),
            F.try_divide(F.sum("checked_wrong"), F.sum("checked")).alias(
                "validation_error"
            ),
        )
    )
    return (
        fold_errors.unionByName(
            spark.range(0, 1, 1, 1).select(exploded_depths), allowMissingColumns=True
        )
        .groupBy("max_depth")
        .agg(mean_over_folds("train_error"), mean_over_folds("validation_error"))
    )
