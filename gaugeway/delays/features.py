"""Build labelled, class-balanced examples with eight numeric features from flight records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.functions.numbers import parse_number
from gaugeway.operators.dictionaries import build_dictionaries, encode
from gaugeway.operators.sampling import (
    downsample_negatives,
    train_test_split,
    with_row_identity,
)

# A flight is delayed if it departs more than this many minutes late.
DELAY_THRESHOLD_MINUTES = 40

# Fraction of on-time flights sampled to balance the classes, and fraction then held out for test.
ON_TIME_SAMPLE_FRACTION = 0.15
TEST_FRACTION = 0.3

# Feature columns in feature vector order, followed by the categorical subset.
SCHEDULE_COLUMNS = [
    "dofm",
    "dofw",
    "crsdeptime",
    "crsarrtime",
    "carrier",
    "crselapsedtime",
    "origin",
    "dest",
]
CATEGORICAL_COLUMNS = ["carrier", "origin", "dest"]


def is_delayed(delay_column: str = "depdelaymins") -> Column:
    """Return whether the delay in minutes exceeds the threshold, or null if it is unknown."""
    return F.col(delay_column) > DELAY_THRESHOLD_MINUTES


def label_flights(flights: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the schedule columns and a ``label`` (1 if delayed), dropping unknown delays."""
    known_delays = flights.filter(F.isnotnull("depdelaymins"))
    return known_delays.select(
        *extra_columns, *SCHEDULE_COLUMNS, is_delayed().cast("int").alias("label")
    )


def get_valid_flights(flights: DataFrame) -> DataFrame:
    """Return labelled flights with a complete schedule, parsing the day columns as integers."""
    day_columns = {name: parse_number(F.col(name), "int") for name in ("dofm", "dofw")}
    return label_flights(flights).withColumns(day_columns).dropna()


def build_category_dictionaries(
    flights: DataFrame, shared_airports: bool = False
) -> DataFrame:
    """Build category-to-index dictionaries for carrier, origin and destination.

    With ``shared_airports``, an airport has the same index as an origin and as a destination.
    """
    codes = flights.select(*CATEGORICAL_COLUMNS)
    if shared_airports:
        codes = codes.unionByName(
            codes.selectExpr("carrier", "dest AS origin", "origin AS dest")
        )
    return build_dictionaries(codes, CATEGORICAL_COLUMNS)


def encode_schedule(schedules: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Encode the schedule as zero-based days, truncated times and category indexes."""
    day_columns = {name: F.col(name) - 1.0 for name in ("dofm", "dofw")}
    time_columns = {
        name: F.col(name) - F.col(name) % 1 for name in ("crsdeptime", "crsarrtime")
    }
    return encode(schedules, dictionaries, CATEGORICAL_COLUMNS).withColumns(
        day_columns | time_columns
    )


def build_feature_rows(flights: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Return a ``label`` and a ``features`` array for each valid flight."""
    features = F.array(*SCHEDULE_COLUMNS).cast("array<double>").alias("features")
    return encode_schedule(get_valid_flights(flights), dictionaries).select(
        "label", features
    )


def downsample_on_time(examples: DataFrame, seed: int = 0) -> DataFrame:
    """Keep all delayed examples and a random sample of on-time ones, adding a ``row_id``."""
    return downsample_negatives(
        with_row_identity(examples), "row_id", ON_TIME_SAMPLE_FRACTION, seed
    )


def rebalance_and_split(examples: DataFrame, seed: int = 0) -> DataFrame:
    """Downsample on-time examples and add a ``subset`` column of 'train' or 'test'."""
    return train_test_split(
        downsample_on_time(examples, seed), "row_id", TEST_FRACTION, seed
    ).drop("row_id")
