"""Batch and streaming jobs for flight delays.

``lines`` is the path to raw flight lines, as text files or a Parquet table of lines. ``flights``
is the path to a typed Parquet table or headerless CSV. Examples are materialized before a tree
is fitted, because training scans them several times.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.delays import features, statistics
from gaugeway.delays.lines import EXAMPLE_LAYOUT, FLIGHT_LAYOUT, SCHEDULE_LAYOUT
from gaugeway.delays.model import (
    DEFAULT_MAX_DEPTH,
    DelayModel,
    cross_validate,
    fit_tree,
    get_rules_with_counts,
)
from gaugeway.operators.dictionaries import get_dictionary_sizes
from gaugeway.operators.sampling import (
    weighted_choice,
    downsample_negatives,
    train_test_split,
)
from gaugeway.operators.trees import error_aggregates
from gaugeway.plans.concurrency import run_concurrently
from gaugeway.plans.reuse import materialize
from gaugeway.sinks.output import JobOutput
from gaugeway.sinks.quarantine import write_with_quarantine
from gaugeway.sources.csv_files import read_lookup_table
from gaugeway.sources.lines import make_line_id_assigner, read_lines, stream_lines
from gaugeway.sources.records import RecordLayout, parse_delimited
from gaugeway.sources.schemas import FLIGHT_SCHEMA
from gaugeway.streaming.job import TriggerConfig, StreamJob

CANDIDATE_DEPTHS = (3, 5, 7, 9, 11)


def load_flights(
    spark: SparkSession, lines: str, output: str, strict: bool = False
) -> JobOutput:
    """Parse raw lines into ``flights``. Invalid lines are quarantined, or fail a ``strict`` load."""
    job_output = JobOutput(spark, output)
    _store_flights(job_output, read_lines(spark, lines), FLIGHT_LAYOUT, strict)
    return job_output.report()


def delay_report(
    spark: SparkSession,
    lines: str,
    output: str,
    depth: int = DEFAULT_MAX_DEPTH,
    seed: int = 0,
    strict: bool = False,
) -> JobOutput:
    """Build ``features`` from raw lines, save a trained ``model`` and write test ``predictions``."""
    job_output = JobOutput(spark, output)
    flights = _store_flights(
        job_output, read_lines(spark, lines, for_draws=True), EXAMPLE_LAYOUT, strict
    )
    dictionaries = features.build_category_dictionaries(flights)
    labelled_df = features.label_flights(flights, "line_id")
    examples = job_output.write(
        "features", features.encode_schedule(labelled_df, dictionaries)
    )
    balanced_df = downsample_negatives(
        examples, "line_id", features.ON_TIME_SAMPLE_FRACTION, seed
    )
    split_df = train_test_split(balanced_df, "line_id", features.TEST_FRACTION, seed)
    tree = fit_tree(split_df.filter("subset = 'train'"), depth)
    scored_df = tree.predict(split_df.filter("subset = 'test'")).select(
        "line_id", "label", "prediction"
    )
    write_tasks = [
        partial(DelayModel(tree, dictionaries).save, job_output.location("model")),
        partial(job_output.write, "predictions", scored_df, **error_aggregates()),
    ]
    run_concurrently(spark, write_tasks)
    return job_output.report()


def delay_statistics(spark: SparkSession, flights: str, output: str) -> JobOutput:
    """Write delay rates ``by_route`` and ``by_feature``, and delay propagation as ``knock_on``."""
    flights_df = read_lookup_table(spark, flights, FLIGHT_SCHEMA)
    job_output = JobOutput(spark, output)
    job_output.write_all(
        by_route=statistics.by_route(flights_df),
        by_feature=statistics.by_feature(flights_df),
        knock_on=statistics.knock_on(flights_df),
    )
    return job_output.report()


def encode_flights(
    spark: SparkSession, flights: str, output: str, shared_airports: bool = False
) -> JobOutput:
    """Write each valid flight's label and ``features``, and report the invalid row count."""
    flights_df = read_lookup_table(spark, flights, FLIGHT_SCHEMA)
    job_output = JobOutput(spark, output)
    encoded_df = features.build_feature_rows(
        flights_df, features.build_category_dictionaries(flights_df, shared_airports)
    )
    job_output.write("features", encoded_df, usable_rows=F.count("*"))
    return job_output.report(
        unusable_rows=flights_df.count() - job_output.figures["usable_rows"]
    )


def train_tree(
    spark: SparkSession,
    flights: str,
    model: str,
    depth: int = DEFAULT_MAX_DEPTH,
    seed: int = 0,
) -> DelayModel:
    """Fit the tree on class-balanced flights and save it with its dictionaries to ``model``."""
    valid_df, dictionaries = _load_flights_and_dictionaries(spark, flights)
    examples = materialize(
        features.encode_schedule(
            features.downsample_on_time(valid_df, seed), dictionaries
        )
    )
    delay_model = DelayModel(fit_tree(examples, depth), dictionaries)
    delay_model.save(model)
    return delay_model


def explain_tree(
    spark: SparkSession,
    flights: str,
    output: str,
    depth: int = DEFAULT_MAX_DEPTH,
    seed: int = 0,
) -> JobOutput:
    """Train and save a ``model``, and write its ``rules`` with valid flight counts per node."""
    job_output = JobOutput(spark, output)
    model = train_tree(spark, flights, job_output.location("model"), depth, seed)
    valid_df = features.get_valid_flights(
        read_lookup_table(spark, flights, FLIGHT_SCHEMA)
    )
    rules = get_rules_with_counts(
        model.tree, features.encode_schedule(valid_df, model.dictionaries)
    )
    job_output.write("rules", rules, nodes=F.count("*"))
    return job_output.report()


def evaluate_tree(
    spark: SparkSession,
    flights: str,
    output: str,
    depth: int = DEFAULT_MAX_DEPTH,
    seed: int = 0,
    as_categories: bool = False,
) -> JobOutput:
    """Fit on the class-balanced training set and write the test set ``errors`` as one row.

    With ``as_categories``, carriers and airports are treated as unordered, so a split can group
    any of them rather than only alphabetical ranges. The dictionaries are then built from the
    training rows only.
    """
    flights_df = read_lookup_table(spark, flights, FLIGHT_SCHEMA)
    valid_df = features.get_valid_flights(flights_df)
    split_df = features.rebalance_and_split(valid_df, seed)
    if as_categories:
        split_df = materialize(split_df)
        flights_df = split_df.filter("subset = 'train'")
    dictionaries = features.build_category_dictionaries(flights_df)
    split_df = materialize(features.encode_schedule(split_df, dictionaries))
    train_df = split_df.filter("subset = 'train'")
    cardinalities = (
        get_dictionary_sizes(dictionaries, features.CATEGORICAL_COLUMNS)
        if as_categories
        else None
    )
    scored_df = fit_tree(train_df, depth, cardinalities).predict(
        split_df.filter("subset = 'test'")
    )
    count_conditions = {
        "usable_rows": "subset IS NULL",
        "delayed_rows": "subset IS NULL AND label = 1",
        "train_rows": "subset = 'train'",
        "test_rows": "subset = 'test'",
        "missed_delays": "label = 1 AND prediction = 0",
        "false_alarms": "label = 0 AND prediction = 1",
        "wrong_rows": "label != prediction",
    }
    errors = (
        scored_df.unionByName(train_df, allowMissingColumns=True)
        .unionByName(valid_df.select("label"), allowMissingColumns=True)
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("error_ratio", F.try_divide("wrong_rows", "test_rows"))
    )
    return JobOutput(spark, output).summarise("errors", errors)


def tune_tree(
    spark: SparkSession, flights: str, output: str, folds: int = 3, seed: int = 0
) -> JobOutput:
    """Cross-validate the candidate ``depths``, then refit and save the best ``model`` on all folds."""
    valid_df, dictionaries = _load_flights_and_dictionaries(spark, flights)
    fold = weighted_choice("row_id", dict.fromkeys(range(folds), 1), seed)
    balanced_df = features.downsample_on_time(valid_df, seed).withColumn("fold", fold)
    examples = materialize(features.encode_schedule(balanced_df, dictionaries))
    errors = materialize(cross_validate(examples, folds, CANDIDATE_DEPTHS))
    best_depth = (
        errors.orderBy(F.asc_nulls_last("validation_error"), "max_depth")
        .first()
        .max_depth
    )

    job_output = JobOutput(spark, output)
    DelayModel(fit_tree(examples, best_depth), dictionaries).save(
        job_output.location("model")
    )
    results_df = errors.select(
        "max_depth",
        F.lit(valid_df.count()).cast("bigint").alias("usable_rows"),
        "train_error",
        "validation_error",
        (F.col("max_depth") == best_depth).alias("best"),
    )
    job_output.write("depths", results_df)
    return job_output.report(best_depth=best_depth)


def score_stream(
    spark: SparkSession,
    lines: str,
    model: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> dict[str, DataFrame]:
    """Stream a saved model's scores to ``predictions``, routing invalid lines to ``unscored``."""
    parsed_df = parse_delimited(
        stream_lines(spark, lines, pace.files_per_batch), SCHEDULE_LAYOUT
    )
    delay_model = DelayModel.load(spark, model)
    assign_line_ids = make_line_id_assigner(spark, lines)

    def score_batch(batch_df):
        schedules = assign_line_ids(batch_df.filter(F.isnull("reason")))
        return delay_model.predict(
            schedules.select("line_id", *features.SCHEDULE_COLUMNS)
        )

    def get_invalid_lines(batch_df):
        return assign_line_ids(batch_df.filter(F.isnotnull("reason"))).select(
            "line_id", "line", "reason"
        )

    job = StreamJob(spark, output, pace)
    job.append_batches("predictions", parsed_df, score_batch)
    job.append_batches("unscored", parsed_df, get_invalid_lines)
    return job.run()


def _store_flights(
    job_output: JobOutput, lines: DataFrame, layout: RecordLayout, strict: bool
) -> DataFrame:
    return write_with_quarantine(
        parse_delimited(lines, layout), layout.columns, job_output, "flights", strict
    )


def _load_flights_and_dictionaries(
    spark: SparkSession, flights: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid flights and the category dictionaries built from all flights."""
    flights_df = read_lookup_table(spark, flights, FLIGHT_SCHEMA)
    return features.get_valid_flights(flights_df), features.build_category_dictionaries(
        flights_df
    )
