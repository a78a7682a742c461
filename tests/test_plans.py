"""Tests for the physical plan properties that queries need to scale to large tables."""

import random
import re
from functools import partial

import pytest

from gaugeway.delays import queries as delays
from gaugeway.delays.lines import EXAMPLE_LAYOUT
from gaugeway.pumps import queries as pumps
from gaugeway.pumps.duckdb_sql import ALERT_HISTORY
from gaugeway.pumps.readings import parse_readings, filter_timed_readings
from gaugeway.pumps.resampling import resample
from gaugeway.ratings import queries as ratings
from gaugeway.routes import queries as routes
from gaugeway.session import configured
from gaugeway.sources.records import parse_csv, parse_delimited
from gaugeway.sources.schemas import FLIGHT_SCHEMA
from gaugeway.sources.tables import read_table
from tests.awkward import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, write_tables

# The JVM does not JIT-compile methods above this bytecode size; they run interpreted, much slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (pumps.low_psi_alerts, "LessThan(psi,5.0)"),
        (pumps.alerts_with_maintenance, "LessThan(psi,5.0)"),
        (pumps.alerts_without_match, "LessThan(psi,5.0)"),
        (ratings.user_high_ratings, "EqualTo(user_id,4169)"),
        (routes.airfield_long_routes, "GreaterThan(distance,1000)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, query, condition):
    assert condition in "".join(re.findall(r"PushedFilters: .*", plan_of(query)))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (pumps.pump_mean_psi, "resid:string,psi:double"),
        (pumps.window_event_backfill, "resid:string,read_date:string,read_time:string"),
        (ratings.most_active_users, "user_id:bigint"),
        (routes.airfield_degrees, "src:bigint,dst:bigint"),
    ],
)
def test_scans_prune_unused_columns(plan_of, query, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_of(query)) == [columns]


@pytest.mark.parametrize(
    "query",
    [
        pumps.pump_mean_psi,
        pumps.pump_daily_stats,
        pumps.approx_psi_quantiles,
        pumps.window_measure_backfill,
        routes.flight_routes,
        routes.airfield_degrees,
        ratings.most_active_users,
        delays.delay_rates_by_feature,
    ],
)
def test_aggregations_scan_once_and_partially_aggregate_before_single_shuffle(
    plan_of, query
):
    operators = parse_plan_operators(plan_of(query))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")


@pytest.mark.parametrize(
    "query",
    [
        pumps.alerts_with_maintenance,
        pumps.maintenance_psi_effect,
        pumps.low_psi_episodes,
        routes.route_triplets,
        routes.one_stop_connections,
        routes.long_routes,
        ratings.genre_ratings_by_audience,
        ratings.ratings_train_test_split,
        delays.aircraft_knock_on_delays,
    ],
)
def test_large_inputs_avoid_single_partition_nested_loop_and_python_udf(
    plan_of, as_if_large, query
):
    assert not re.search(
        "SinglePartition|NestedLoop|CartesianProduct|EvalPython", plan_of(query)
    )


@pytest.mark.parametrize(
    "parse",
    [
        partial(parse_csv, columns=FLIGHT_SCHEMA),
        partial(parse_delimited, layout=EXAMPLE_LAYOUT),
        lambda lines_df: filter_timed_readings(parse_readings(lines_df)),
    ],
    ids=["flight_csv", "flight_lines", "timed_readings"],
)
def test_parser_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, capsys, parse
):
    parse(read_table(spark, sample_dir, "flight_lines")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_large_lookup_tables_are_prefiltered_when_joining_few_alerts(spark, tmp_path):
    rng = random.Random(0)
    tables = {"sensor_readings": EDGE_CASE_TABLES["sensor_readings"]}
    for name in ("pump_vendors", "pump_maintenance"):
        lookup_rows = EDGE_CASE_TABLES[name]
        # Pad the lookup table with synthetic pumps that have no readings.
        tables[name] = lookup_rows + [
            (rng.randbytes(16).hex(), *lookup_rows[0][1:]) for _ in range(20_000)
        ]
    data_dir = write_tables(tmp_path, **tables)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        enriched_df = pumps.alerts_with_maintenance(spark, data_dir)
        assert not re.search(
            "pump_vendors|pump_maintenance", " ".join(enriched_df.inputFiles())
        )
        assert_matches_sql(enriched_df, data_dir, ALERT_HISTORY)


def test_train_test_split_does_not_shuffle(plan_of):
    operators = parse_plan_operators(plan_of(ratings.ratings_train_test_split))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 0)


def test_resample_uses_one_sort_and_window_for_all_measures(
    spark, awkward_dir, plan_of
):
    resampled_df = resample(read_table(spark, awkward_dir, "sensor_readings"))
    operators = parse_plan_operators(plan_of(lambda *_: resampled_df))
    assert (operators.count("Sort"), operators.count("Window")) == (1, 1)
