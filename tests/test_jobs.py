"""End-to-end tests for the batch jobs and the CLI. Malformed input lines are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from gaugeway import cli
from gaugeway.delays import duckdb_sql as delays_sql
from gaugeway.delays import jobs as delays
from gaugeway.graph.model import PropertyGraph
from gaugeway.pumps import duckdb_sql as pumps_sql
from gaugeway.pumps import jobs as pumps
from gaugeway.ratings import duckdb_sql as ratings_sql
from gaugeway.ratings import jobs as ratings
from gaugeway.ratings.recommender import ALSParams
from gaugeway.routes import duckdb_sql as routes_sql
from gaugeway.routes import jobs as routes
from gaugeway.routes import network
from gaugeway.session import configured
from gaugeway.sinks.quarantine import BadLineError
from gaugeway.sources.tables import run_on_tables
from gaugeway.workbench.catalog import snapshot
from tests.awkward import EXPORT_FILES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_duckdb,
    write_lines,
    write_tables,
)

SENSOR_LINES = [
    "A,1/1/24,0:00,1,1,1,1,4.5,1",
    "A,1/1/24,0:01,2,1,1,1,5,1",
    "B,1/1/24,0:00,,,,,1",
    "",
]


def make_flight_line(origin_id, origin, dest_id, distance):
    return (
        f"1,1,Q,T,1,{origin_id},{origin},{dest_id},D,600,600,0,700,700,0,60,{distance}"
    )


@pytest.fixture
def export(tmp_path):
    for filename in ("ratings.dat", "movies.dat", "users.dat"):
        write_lines(tmp_path / "export" / filename, EXPORT_FILES[filename])
    return str(tmp_path / "export")


def test_alert_report_reads_csv_and_rerun_overwrites_only_its_outputs(spark, tmp_path):
    input_paths = [
        write_lines(tmp_path / "sensors.csv", SENSOR_LINES),
        write_lines(tmp_path / "vendors.csv", ["A,JET,1/1/10,2/1/10,Zem,1.5,2.5"]),
        write_lines(
            tmp_path / "visits.csv", ['A,3/1/11,"Li, K.",Seal', "A,3/1/12,,Check"]
        ),
    ]
    output_dir = tmp_path / "out"
    write_lines(output_dir / "notes.txt", ["keep me"])
    assert (
        pumps.alert_report(spark, *input_paths, str(output_dir), threshold=9.0).figures[
            "alerts"
        ]
        == 3
    )
    out = pumps.alert_report(spark, *input_paths, str(output_dir))
    assert rows_of(out["alerts_with_history"]) == [
        ("A", "1/1/24", 4.5, "JET", "Zem", "3/1/11", "Li, K."),
        ("A", "1/1/24", 4.5, "JET", "Zem", "3/1/12", None),
    ]
    assert rows_of(out["mean_psi"]) == [("A", 4.75), ("B", 1.0)]
    assert rows_of(out["daily_stats"].select("resid", "avg_hz")) == [
        ("A", 1.5),
        ("B", None),
    ]
    report = json.loads((output_dir / "report.json").read_text())
    assert (report["records"], report["malformed"], report["alerts"]) == (3, 1, 2)
    assert (
        report["alert_schema"]["psi"] == "double" and len(report["alert_preview"]) == 2
    )
    assert (output_dir / "notes.txt").exists()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_alert_report_statistics_match_sql_on_parsed_lines(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    input_tables = ("sensor_lines", "pump_vendors", "pump_maintenance")
    out = run_on_tables(pumps.alert_report, spark, data_dir, *input_tables)
    sql_by_output = {
        "mean_psi": pumps_sql.MEAN_PSI,
        "daily_stats": pumps_sql.ROUNDED_DAILY_STATS,
    }
    for name, sql in sql_by_output.items():
        parsed_lines_sql = sql.replace(
            "sensor_readings", f"({pumps_sql.PARSED_READINGS})"
        )
        assert_matches_sql(out[name], data_dir, parsed_lines_sql)
    assert out.figures["records"] == len(
        run_duckdb(data_dir, pumps_sql.PARSED_READINGS)
    )


def test_job_output_can_be_read_by_downstream_job(spark, tmp_path):
    csv_path = write_lines(tmp_path / "sensors.csv", [*SENSOR_LINES, "C,2/30/24,0:00"])
    load_output = pumps.load_readings(spark, csv_path, str(tmp_path / "loaded"))
    out = pumps.time_readings(
        spark, load_output.location("readings"), str(tmp_path / "timed")
    )
    assert (out["event_times"].count(), out.figures) == (4, {"without_event_time": 1})


def test_accepted_and_rejected_records_are_written_to_separate_partitions(
    spark, tmp_path
):
    csv_path = write_lines(
        tmp_path / "flights.csv", [make_flight_line(1, "A", 2, 10), "cut,off"]
    )
    table_path = delays.load_flights(spark, csv_path, str(tmp_path / "out")).location(
        "flights"
    )
    assert rows_of(
        spark.read.parquet(f"{table_path}/outcome=accepted").select("origin")
    ) == [("A",)]
    rejected_df = spark.read.parquet(f"{table_path}/outcome=rejected")
    assert rows_of(rejected_df.select("line", "reason")) == [("cut,off", "field_count")]


def test_loads_pump_register_from_csv(spark, tmp_path):
    lines = [
        "A,JET,1/1/10,unknown,Zem,29.5,-91.5",
        "A,JET,1/1/10,2/1/10,Zem,-91.5,29.5",
    ]
    out = pumps.load_register(
        spark, write_lines(tmp_path / "v.csv", lines), str(tmp_path / "out")
    )
    assert out.figures == {"register_rows": 2, "repeated_rows": 2, "bad_positions": 1}


def test_describes_graph_built_from_literal_rows(spark, tmp_path):
    edges = [(1, 2, 1001), (2, 1, 1000), (2, 9, 2000), (1, 1, None)]
    graph = PropertyGraph.from_rows(spark, [(1, "One"), (2, "Two")], edges)
    out = routes.describe_graph(graph, str(tmp_path))
    assert rows_of(out["summary"]) == [(2, 4, 2, 3)]
    assert rows_of(out["long_routes"]) == [(1, 2, 1001), (2, 9, 2000)]


def test_flight_network_report(spark, tmp_path):
    flights = [(1, "A", 2, 1500)] * 2 + [
        (2, '"B, b"', 1, 1500),
        (1, "A", 3, 2000),
        (1, "A", 1, 0),
    ]
    lines = [
        make_flight_line(*flight)
        for flight in [*flights, (4, "", 1, 5), (4, "E", 1, "far")]
    ]
    out = routes.flight_network_report(
        spark, write_lines(tmp_path / "flights.csv", lines), str(tmp_path / "out")
    )
    assert rows_of(out["summary"]) == [(2, 4, 3, 3, 1, 2, 1, 3, 1, 5)]
    assert rows_of(out["rejected_flights"].select("line")) == [
        (line,) for line in lines[-2:]
    ]
    assert rows_of(out["long_routes"]) == [
        (1, 1, 3, 2000),
        (2, 1, 2, 1500),
        (3, 2, 1, 1500),
    ]
    assert rows_of(out["greatest_distances"]) == [
        (1, "A", "B, b", 1500),
        (2, "A", "A", 0),
    ]
    assert rows_of(out["longest_routes"])[1] == (2, "distance from B, b to A is: 1500")
    assert rows_of(out["best_connected"])[0] == ("in", 1, 1, "A", 2)
    assert (3, "D") in rows_of(
        network.build_flight_graph(out["flights"], both_ends=True).vertices
    )


def test_export_report_matches_validation_metrics(spark, export, tmp_path):
    out = ratings.export_report(spark, export, str(tmp_path / "report"))
    write_lines(tmp_path / "export" / "tags.dat", ["1::tag"])
    validation_metrics = ratings.validate_export(
        spark, export, str(tmp_path / "checked")
    ).figures
    assert validation_metrics.pop("rejected_unknown_files") == 1
    assert validation_metrics.items() <= out.figures.items()
    assert (
        validation_metrics["accepted_movies"],
        validation_metrics["accepted_users"],
    ) == (4, 2)
    assert out["most_active"].filter("place = 1").first().user_id == 4169
    assert out["high_ratings"].agg(F.min("rating")).first()[0] == 4
    assert rows_of(out["movie_stats"].select("place")) == [(1,), (2,), (3,), (4,)]
    held_out_df = (
        out["predictions"]
        .filter("user_id = 4169")
        .select("movie_id", "prediction")
        .dropna()
    )
    expected_top = sorted(set(rows_of(held_out_df)), key=lambda row: -row[1])[:4]
    assert [row[2:] for row in rows_of(out["top_predictions"])] == expected_top


def test_movie_report_lists_top_twenty_movies(spark, sample_dir):
    out = run_on_tables(ratings.movie_report, spark, sample_dir, "ratings", "movies")
    top_movies_sql = (
        f"FROM ({ratings_sql.MOVIE_STATS}) WHERE place <= 20 ORDER BY place"
    )
    assert (
        out.figures["most_rated"] == run_duckdb(sample_dir, top_movies_sql).to_pylist()
    )


def test_reports_false_positives_and_top_predictions_for_external_recommender(
    spark, awkward_dir
):
    out = run_on_tables(
        ratings.match_predictions, spark, awkward_dir, "ratings", "predictions"
    )
    matched = run_duckdb(awkward_dir, ratings_sql.MATCHED_PREDICTIONS)
    assert (
        out.figures["false_positives"] == sum(matched["false_positive"].to_pylist()) > 0
    )
    top_predictions_sql = """
        SELECT DISTINCT movie_id, prediction FROM predictions
        WHERE user_id = 4169 AND isfinite(prediction) ORDER BY prediction DESC, movie_id LIMIT 4"""
    assert_matches_sql(
        out["top_predictions"].drop("user_id", "place"),
        awkward_dir,
        top_predictions_sql,
    )
    evaluation = run_on_tables(
        ratings.judge_ranking, spark, awkward_dir, "predictions", "ratings"
    )
    assert_matches_sql(evaluation["quality"], awkward_dir, ratings_sql.RANKING_QUALITY)


def test_held_out_set_is_independent_of_input_partitioning(spark, export, tmp_path):
    def get_held_out_rows(output_name):
        out = ratings.export_report(
            spark, export, str(tmp_path / output_name), settings=ALSParams(2, 1)
        )
        return rows_of(
            out["predictions"].select("line_id", "user_id", "movie_id", "rating")
        )

    baseline_rows = get_held_out_rows("whole")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert get_held_out_rows("split") == baseline_rows != []


def test_strict_mode_fails_on_malformed_line(spark, export, tmp_path):
    with pytest.raises(BadLineError):
        ratings.export_report(spark, export, str(tmp_path / "ratings"), strict=True)
    valid_line = make_flight_line(1, "A", 2, 10)
    valid_path = write_lines(tmp_path / "a", [valid_line])
    malformed_path = write_lines(tmp_path / "b", [valid_line, "cut,off"])
    assert (
        delays.load_flights(spark, valid_path, str(tmp_path / "clean"), True)[
            "flights"
        ].count()
        == 1
    )
    with pytest.raises(BadLineError, match="field_count in line .*cut,off"):
        delays.load_flights(spark, malformed_path, str(tmp_path / "dirty"), strict=True)
    assert not (tmp_path / "dirty" / "flights").exists()


def test_fleet_report_applies_same_threshold_to_all_outputs(spark, awkward_dir):
    input_tables = ("sensor_readings", "pump_vendors", "pump_maintenance")
    out = run_on_tables(
        pumps.fleet_report, spark, awkward_dir, *input_tables, threshold=49.5
    )
    sql_by_output = {
        "health": pumps_sql.HEALTH_SUMMARY,
        "vendor_rates": pumps_sql.VENDOR_ALERT_RATES,
        "visit_effects": pumps_sql.MAINTENANCE_EFFECT,
        "episodes": pumps_sql.LOW_EPISODES,
        "anomalies": pumps_sql.PRESSURE_ANOMALIES,
        "last_visits": pumps_sql.ALERT_LAST_VISIT,
        "unmatched_alerts": pumps_sql.UNMATCHED_ALERTS,
    }
    for name, sql in sql_by_output.items():
        assert_matches_sql(out[name], awkward_dir, sql.replace("psi < 5", "psi < 49.5"))


def test_deliveries_are_validated_merged_incrementally_and_snapshotted(
    spark, awkward_dir, tmp_path
):
    input_tables = ("sensor_readings", "pump_vendors")
    validation = run_on_tables(
        pumps.check_deliveries, spark, awkward_dir, *input_tables
    )
    assert_matches_sql(validation["quality"], awkward_dir, pumps_sql.DELIVERY_QUALITY)
    deliveries_path = f"{awkward_dir}/sensor_readings.parquet"
    table_path = str(tmp_path / "daily")
    for delivery_id in (-1, 2, 3, 3, 2):
        merged_df = pumps.merge_deliveries(
            spark, deliveries_path, table_path, delivery_id
        )
    assert_matches_sql(merged_df, awkward_dir, pumps_sql.MERGED_DAILY_PRESSURE)
    snapshot_output = snapshot(spark, table_path, str(tmp_path / "copy"))
    assert (
        snapshot_output["rows"].agg(F.sum("readings")).first()[0]
        == validation.figures["readings"]
    )
    assert snapshot_output.figures["version"] == 3


def test_merge_does_not_skip_late_arriving_delivery(spark, tmp_path):
    readings = [
        ("A", "1/1/24", "0:00", *[1.0] * 6, delivery_id) for delivery_id in (1, 2, 3)
    ]
    for num_arrived, max_delivery_id in ((0, 1), (1, 2), (3, 3)):
        data_dir = write_tables(
            tmp_path / str(num_arrived), sensor_readings=readings[:num_arrived]
        )
        deliveries_path = f"{data_dir}/sensor_readings.parquet"
        merged_df = pumps.merge_deliveries(
            spark, deliveries_path, str(tmp_path / "daily"), max_delivery_id
        )
        assert sum(row.readings for row in merged_df.collect()) == num_arrived


def test_resampling_interpolates_short_gaps_across_midnight_with_mixed_formats(
    spark, tmp_path
):
    pressures = {
        "1/1/24,23:50": 1,
        "2024-01-02,0:05": "",
        "1/2/24,0011": 9,
        "1/2/24,0:35": 2,
    }
    lines = [
        f"A,{time},,,,,{psi}," for time, psi in {**pressures, "1/2/24,24:00": 3}.items()
    ]
    readings_path = write_lines(tmp_path / "a.csv", lines)
    output_dir = str(tmp_path / "out")
    out = pumps.resample_readings(
        spark, readings_path, output_dir, slot_minutes=5, gap_minutes=20
    )
    series = [
        (start.minute, count, psi)
        for _, start, count, *_, psi, _ in sorted(rows_of(out["series"]))
    ]
    assert series == [
        (50, 1, 1),
        (55, 0, 3),
        (0, 0, 5),
        (5, 1, 7),
        (10, 1, 9),
        (35, 1, 2),
    ]
    assert out.figures == {"without_event_time": 1}


def test_forecast_reports_zero_risk_for_unreachable_threshold(spark, awkward_dir):
    out = run_on_tables(
        pumps.forecast_alerts, spark, awkward_dir, "sensor_readings", threshold=-9
    )
    assert out.figures["pumps"] > 0
    assert (out.figures["mean_risk"], out.figures["alerted"]) == (0, 0)


def test_runs_only_selected_analyses(spark, awkward_dir):
    def run_analyses(analyses):
        input_tables = ("airfields", "air_routes")
        return run_on_tables(
            routes.analyse_network, spark, awkward_dir, *input_tables, analyses=analyses
        )

    out = run_analyses("degrees, triangles")
    assert list(out.figures) == ["degrees_rows", "triangles_rows"]
    assert_same_rows(out["triangles"], run_duckdb(awkward_dir, routes_sql.TRIANGLES))
    with pytest.raises(ValueError, match="unknown analyses"):
        run_analyses("degrees, diameter")


def test_writes_delay_statistics_and_similar_movies(spark, awkward_dir):
    out = run_on_tables(delays.delay_statistics, spark, awkward_dir, "flights")
    assert_matches_sql(out["by_route"], awkward_dir, delays_sql.ROUTE_DELAYS)
    assert_matches_sql(out["by_feature"], awkward_dir, delays_sql.DELAYS_BY_FEATURE)
    assert_matches_sql(out["knock_on"], awkward_dir, delays_sql.PROPAGATED_DELAYS)
    out = run_on_tables(ratings.find_similar, spark, awkward_dir, "ratings")
    assert_matches_sql(out["similar_movies"], awkward_dir, ratings_sql.SIMILAR_MOVIES)


def test_cli_runs_job_with_options(spark, tmp_path):
    write_lines(tmp_path / "inbox" / "a.csv", SENSOR_LINES)
    dir_args = [str(tmp_path / "inbox"), str(tmp_path / "out")]
    cli.main(["stream-alerts", *dir_args, "--threshold", "2", "--files-per-batch", "1"])
    alerts_csv = "".join(
        path.read_text() for path in (tmp_path / "out" / "alerts").glob("*.csv")
    )
    assert alerts_csv == "B,1/1/24,0:00,,,,,1.0,\n"


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: gaugeway {job}" in capsys.readouterr().out
