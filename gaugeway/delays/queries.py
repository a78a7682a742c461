"""Predefined delay queries over a data directory. Each takes ``(spark, data_dir)``.

Queries that write output use a new scratch directory and return the written data.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeway.delays import features, jobs, statistics
from gaugeway.sources.inference import infer_types
from gaugeway.sources.lines import read_lines
from gaugeway.sources.schemas import FLIGHT_SCHEMA
from gaugeway.sources.tables import read_table, run_on_tables, get_table_location
from gaugeway.storage import new_scratch_location


def _read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def flight_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end delay job on raw lines and return its test set predictions."""
    return run_on_tables(jobs.delay_report, spark, data_dir, "flight_lines")[
        "predictions"
    ]


def flight_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from raw flight lines and check them against the flight schema."""
    return infer_types(
        read_lines(spark, get_table_location(data_dir, "flight_lines")), FLIGHT_SCHEMA
    )


def flight_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines and return the complete flight records with typed columns."""
    return run_on_tables(jobs.load_flights, spark, data_dir, "flight_lines")["flights"]


def flight_category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category-to-index dictionaries for carriers, origins and destinations."""
    return features.build_category_dictionaries(_read_flights(spark, data_dir))


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a delay label and eight numeric features for each valid flight."""
    return run_on_tables(jobs.encode_flights, spark, data_dir, "flights")["features"]


def flight_rebalance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all delayed flights and 15% of on-time flights, then split 70/30 into train and test."""
    return features.rebalance_and_split(
        features.label_flights(_read_flights(spark, data_dir))
    )


def delay_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a delay tree, and return its rules with flight counts per node."""
    return run_on_tables(jobs.explain_tree, spark, data_dir, "flights")["rules"]


def delay_tree_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay tree's false negative and false positive counts on the test set."""
    return run_on_tables(jobs.evaluate_tree, spark, data_dir, "flights")["errors"]


def delay_tree_category_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `delay_tree_test_error`, but treat carriers and airports as unordered categories."""
    job_output = run_on_tables(
        jobs.evaluate_tree, spark, data_dir, "flights", as_categories=True
    )
    return job_output["errors"]


def delay_tree_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation errors for five tree depths, with the best depth flagged."""
    return run_on_tables(jobs.tune_tree, spark, data_dir, "flights")["depths"]


def stream_delay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tree on the flights, then use it to score the raw lines as a stream."""
    model_path = new_scratch_location(spark, "delay_model")
    jobs.train_tree(spark, get_table_location(data_dir, "flights"), model_path)
    lines_path = get_table_location(data_dir, "flight_lines")
    tables = jobs.score_stream(
        spark, lines_path, model_path, new_scratch_location(spark, "delay_scores")
    )
    return tables["predictions"].select("line_id", "prediction")


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts, cancellations and delay statistics per route."""
    return statistics.by_route(_read_flights(spark, data_dir))


def delay_rates_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay rate for each carrier, airport, day and hour."""
    return statistics.by_feature(_read_flights(spark, data_dir))


def aircraft_knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departure delay rates after late and on-time arrivals of the same aircraft."""
    return statistics.knock_on(_read_flights(spark, data_dir))
