"""Next-day alert prediction from each pump's daily statistics."""

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeway.functions.clock import parse_date
from gaugeway.functions.numbers import is_finite
from gaugeway.operators.measures import min_max_avg_aggregates
from gaugeway.operators.trees import with_feature_vector
from gaugeway.plans.reuse import materialize_with, with_column_no_pushdown
from gaugeway.pumps.alerts import LOW_PSI_THRESHOLD, is_low_pressure
from gaugeway.pumps.readings import MEASURES

FEATURES = [
    f"{stat}_{measure}" for measure in MEASURES for stat in ("max", "min", "avg")
]

# Imputed for missing statistics. It is below every real value, so the tree can split on failed
# sensors and those days do not have to be dropped.
_MISSING_SENTINEL = -1e30


def build_daily_examples(
    readings: DataFrame, threshold: float = LOW_PSI_THRESHOLD
) -> DataFrame:
    """Build daily features per pump, with ``label`` 1 if it alerts on the next calendar day.

    A day is included only if the pump also has readings on the next day.
    """
    readings_with_id = readings.filter(F.isnotnull("resid"))
    daily_stats = (
        with_column_no_pushdown(readings_with_id, "stats_date", parse_date("read_date"))
        .filter(F.isnotnull("stats_date"))
        .groupBy("resid", "stats_date")
        .agg(
            *min_max_avg_aggregates(MEASURES),
            F.count_if(is_low_pressure(threshold)).alias("alerts"),
        )
    )
    pump_window = Window.partitionBy("resid").orderBy("stats_date")
    return (
        daily_stats.withColumn("next_date", F.lead("stats_date").over(pump_window))
        .withColumn("label", (F.lead("alerts").over(pump_window) > 0).cast("int"))
        .filter(F.datediff("next_date", "stats_date") == 1)
        .select("resid", "stats_date", "label", *map(_impute_missing, FEATURES))
    )


def predict_next_day_risk(
    readings: DataFrame,
    threshold: float = LOW_PSI_THRESHOLD,
    max_depth: int = 5,
    min_leaf_fraction: float = 0.02,
) -> DataFrame:
    """Train on all labeled days except the latest, then score that held-out day.

    A regression tree on binary labels makes the same splits as a Gini classification tree.
    Spark's classifier would merge leaves in which alerts are the minority class, losing their
    individual risk scores.
    """
    date_range_aggs = {"earliest": F.min("stats_date"), "latest": F.max("stats_date")}
    examples, date_range = materialize_with(
        build_daily_examples(readings, threshold), **date_range_aggs
    )
    examples = with_feature_vector(examples, FEATURES)
    is_held_out = F.col("stats_date") == F.lit(date_range["latest"])
    if date_range["earliest"] == date_range["latest"]:
        scored = examples.withColumn("risk", F.lit(None).cast("double"))
    else:
        regressor = DecisionTreeRegressor(
            featuresCol="_vector",
            predictionCol="risk",
            maxDepth=max_depth,
            maxBins=64,
            minWeightFractionPerNode=min_leaf_fraction,
            seed=0,
        )
        scored = regressor.fit(examples.filter(~is_held_out)).transform(
            examples.filter(is_held_out)
        )
    return scored.select("resid", "stats_date", "label", "risk")


def _impute_missing(name: str) -> Column:
    return (
        F.when(is_finite(F.col(name)), F.col(name))
        .otherwise(_MISSING_SENTINEL)
        .alias(name)
    )
