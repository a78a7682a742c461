"""Test the decision rules and held-out accuracy of the flight delay and pump forecast models."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeway.delays import duckdb_sql, features, jobs, queries
from gaugeway.delays.model import DelayModel, cross_validate, fit_tree
from gaugeway.operators.dictionaries import build_dictionaries
from gaugeway.operators.sampling import weighted_choice
from gaugeway.operators.trees import Tree
from gaugeway.plans.reuse import materialize
from gaugeway.pumps import duckdb_sql as pumps_sql
from gaugeway.pumps import queries as pumps
from gaugeway.sources.tables import read_table, run_on_tables
from tests.support import (
    assert_matches_sql,
    rows_of,
    run_duckdb,
    write_lines,
    write_tables,
)


def assert_fraction_close(count, total, expected_fraction):
    assert abs(count / total - expected_fraction) <= 0.01 + 2 / math.sqrt(total)


def get_delays_by_line(data_dir):
    statement = "SELECT line_id, try_cast(split_part(line, ',', 12) AS DOUBLE) FROM flight_lines"
    return dict(rows_of(run_duckdb(data_dir, statement)))


def test_rebalancing_keeps_delayed_flights_and_downsamples_on_time_flights(
    spark, sample_dir
):
    labeled = Counter(
        rows_of(features.label_flights(read_table(spark, sample_dir, "flights")))
    )
    split_rows = rows_of(queries.flight_rebalance_split(spark, sample_dir))
    sampled = Counter(row[:-1] for row in split_rows)
    assert sampled <= labeled
    assert all(sampled[row] == count for row, count in labeled.items() if row[-1])
    on_time_before, on_time_after = (
        Counter(r[4] for r in rows.elements() if not r[-1])
        for rows in (labeled, sampled)
    )
    for carrier, on_time_count in on_time_before.items():
        assert_fraction_close(on_time_after[carrier], on_time_count, 0.15)
    for label in (0, 1):
        splits = [row[-1] for row in split_rows if row[-2] == label]
        assert_fraction_close(splits.count("test"), len(splits), 0.3)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_node_counts_match_manual_tree_traversal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    nodes = {
        row.node_id: row for row in queries.delay_tree_model(spark, data_dir).collect()
    }
    flight_counts = Counter()
    delayed_counts = Counter()
    for label, vector in rows_of(run_duckdb(data_dir, duckdb_sql.FEATURES)):
        path = [1]
        while (node := nodes[path[-1]]).feature:
            goes_right = (
                vector[features.SCHEDULE_COLUMNS.index(node.feature)] > node.threshold
            )
            path.append(2 * node.node_id + goes_right)
        flight_counts.update(path)
        delayed_counts.update(path * label)
    assert max(nodes) < 2**10
    for node_id, node in nodes.items():
        assert (node.flight_count, node.delayed_count) == (
            flight_counts[node_id],
            delayed_counts[node_id],
        )
        assert (
            (node.feature is None)
            == (node.prediction is not None)
            == (2 * node_id not in nodes)
        )


@pytest.mark.parametrize(
    "query", [queries.delay_tree_test_error, queries.delay_tree_category_error]
)
def test_held_out_error(spark, large_dir, query):
    metrics = query(spark, large_dir).first()
    statement = (
        f"SELECT count(*), count(*) FILTER (label = 1) FROM ({duckdb_sql.FEATURES})"
    )
    assert [metrics[:2]] == rows_of(run_duckdb(large_dir, statement))
    sample_size = metrics.train_rows + metrics.test_rows
    assert_fraction_close(
        sample_size - metrics.delayed_rows,
        metrics.usable_rows - metrics.delayed_rows,
        0.15,
    )
    assert_fraction_close(metrics.test_rows, sample_size, 0.3)
    assert metrics.wrong_rows == metrics.missed_delays + metrics.false_alarms
    assert 0.15 < metrics.error_ratio == metrics.wrong_rows / metrics.test_rows < 0.37


def test_delay_job_reports_error_metrics(spark, large_dir):
    result = run_on_tables(jobs.delay_report, spark, large_dir, "flight_lines")
    rows = rows_of(result["predictions"])
    delays_by_line = get_delays_by_line(large_dir)
    assert all(label == (delays_by_line[line_id] > 40) for line_id, label, _ in rows)
    error_count = sum(label != prediction for _, label, prediction in rows)
    assert (result.figures["predictions"], result.figures["wrong_predictions"]) == (
        len(rows),
        error_count,
    )
    assert result.figures["error_ratio"] == error_count / len(rows) < 0.37
    label_counts = Counter(
        label for (label,) in rows_of(result["features"].select("label"))
    )
    held_out_counts = Counter(label for _, label, _ in rows)
    assert_fraction_close(held_out_counts[1], label_counts[1], 0.3)
    assert_fraction_close(held_out_counts[0], label_counts[0], 0.15 * 0.3)
    assert result.figures["accepted_flights"] + result.figures[
        "rejected_flights"
    ] == len(delays_by_line)


def test_truncating_deep_tree_matches_fitting_shallow_tree(spark, sample_dir):
    flights_df = read_table(spark, sample_dir, "flights")
    sampled_df = features.downsample_on_time(features.get_valid_flights(flights_df))
    sampled_df = sampled_df.withColumn("fold", weighted_choice("row_id", {0: 1, 1: 1}))
    examples_df = materialize(
        features.encode_schedule(
            sampled_df, build_dictionaries(flights_df, features.CATEGORICAL_COLUMNS)
        )
    )
    errors = Counter()
    for fold in (0, 1):
        scored_df = fit_tree(examples_df.where(F.col("fold") != fold), depth=4).predict(
            examples_df
        )
        weighted_error = F.avg((F.col("label") != F.col("prediction")).cast("int")) / 2
        errors.update(
            dict(scored_df.groupBy(F.col("fold") == fold).agg(weighted_error).collect())
        )
    shallow_result, _ = rows_of(cross_validate(examples_df, 2, [4, 8]))
    assert shallow_result == pytest.approx((4, errors[False], errors[True]))


def test_depth_tuning_saves_best_model(spark, large_dir):
    result = run_on_tables(jobs.tune_tree, spark, large_dir, "flights")
    depth_metrics = sorted(result["depths"].collect())
    train_errors = [row.train_error for row in depth_metrics]
    assert train_errors == sorted(set(train_errors), reverse=True)
    assert all(0.15 < row.validation_error < 0.4 for row in depth_metrics)
    (best,) = [row for row in depth_metrics if row.best]
    assert best == min(depth_metrics, key=lambda row: row.validation_error)
    assert (
        DelayModel.load(spark, result.location("model")).tree.model.getMaxDepth()
        == best.max_depth
    )


def test_stream_positive_predictions_have_at_least_twice_the_delay_rate(
    spark, sample_dir
):
    delays_by_line = get_delays_by_line(sample_dir)
    labels_by_prediction = {0: [], 1: []}
    for line_id, prediction in rows_of(queries.stream_delay_scoring(spark, sample_dir)):
        labels_by_prediction[prediction].append((delays_by_line[line_id] or 0) > 40)
    delay_rates = {
        prediction: sum(labels) / len(labels)
        for prediction, labels in labels_by_prediction.items()
    }
    assert delay_rates[1] >= 2 * delay_rates[0]


def test_scores_exactly_the_lines_with_a_schedule(spark, awkward_dir):
    scored_df = queries.stream_delay_scoring(spark, awkward_dir)
    assert_matches_sql(
        scored_df.select("line_id"), awkward_dir, duckdb_sql.LINES_WITH_SCHEDULE
    )


def test_resumed_stream_matches_fitted_model_predictions(spark, sample_dir, tmp_path):
    model_dir, input_dir, output_dir = (
        str(tmp_path / name) for name in ("model", "inbox", "out")
    )
    model = jobs.train_tree(spark, f"{sample_dir}/flights.parquet", model_dir)
    # Synthetic records for cancelled flights, with known, unseen and empty carrier codes.
    lines = [
        f"{day},3,{carrier},T,1,1,XGJN,2,NEW,{hour}00,,,2300,,,90,500"
        for day in range(1, 32, 3)
        for hour in (6, 21)
        for carrier in ("QX1", "NEW", "")
    ]
    for name in ("first", "second"):
        write_lines(tmp_path / "inbox" / name, [*lines, "", "?" + lines[0]])
        tables = jobs.score_stream(spark, input_dir, model_dir, output_dir)
    scored_df = tables["predictions"]
    assert (
        scored_df.count()
        == scored_df.select("line_id").distinct().count()
        == 2 * len(lines)
    )
    assert rows_of(scored_df) == rows_of(model.predict(scored_df.drop("prediction")))
    assert {row[-1] for row in rows_of(scored_df)} == {0, 1}
    reason_counts = Counter(row.reason for row in tables["unscored"].collect())
    assert reason_counts == {"field_count": 2, "bad_number": 2}


def test_delay_queries_handle_empty_input(spark, empty_dir):
    assert rows_of(queries.delay_tree_test_error(spark, empty_dir)) == [
        (*[0] * 7, None)
    ]
    depth_metrics = rows_of(queries.delay_tree_depth_tuning(spark, empty_dir))
    assert depth_metrics == [
        (depth, 0, None, None, depth == 3) for depth in jobs.CANDIDATE_DEPTHS
    ]
    assert queries.flight_delay_job(spark, empty_dir).isEmpty()
    assert queries.stream_delay_scoring(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("label", [0, 1])
def test_tree_fits_on_a_single_finite_example(spark, label):
    df = spark.createDataFrame(
        [(1.0, label), (float("nan"), 1 - label)], "x double, label int"
    )
    tree = Tree.fit(df, ["x"], depth=3, bins=8)
    assert [row.prediction for row in tree.predict(df).collect()] == [label, label]


def test_categorical_split_separates_classes_that_a_threshold_cannot(spark):
    df = spark.range(60).selectExpr("id % 6 AS code", "id % 2 AS label")
    tree = Tree.fit(df, ["code"], depth=1, bins=8, categories={"code": 6})
    assert tree.predict(df).where("label != prediction").isEmpty()
    with pytest.raises(ValueError, match="no thresholds"):
        tree.nodes()


def test_high_cardinality_features_stay_categorical(spark):
    df = spark.range(60).selectExpr("id % 20 AS code", "id % 2 AS label")
    tree = Tree.fit(df, ["code"], depth=1, bins=4, categories={"code": 20})
    assert tree.predict(df).where("label != prediction").isEmpty()
    with pytest.raises(ValueError, match="more than there are examples"):
        Tree.fit(df, ["code"], depth=1, bins=4, categories={"code": 61})


def test_airports_stay_categorical_when_cardinality_exceeds_training_rows(
    spark, tmp_path
):
    def make_flight(n):
        delay = 99.0 * (n % 4 == 0)
        route = (1, f"A{n}" if n % 2 else f"HUB{n % 8}", 2, "B")
        return (
            "1",
            "1",
            "Q",
            "T",
            1,
            *route,
            600.0,
            600.0,
            delay,
            700.0,
            700.0,
            0.0,
            60.0,
            9,
        )

    data_dir = write_tables(tmp_path, flights=[make_flight(n) for n in range(800)])
    result = run_on_tables(
        jobs.evaluate_tree, spark, data_dir, "flights", depth=1, as_categories=True
    )
    assert result.figures["train_rows"] < 400 and result.figures["missed_delays"] == 0


def test_saved_tree_positive_predictions_have_at_least_twice_the_delay_rate(
    spark, sample_dir
):
    leaves_df = queries.delay_tree_model(spark, sample_dir).dropna(subset="prediction")
    delay_rate = F.sum("delayed_count") / F.sum("flight_count")
    delay_rates = dict(leaves_df.groupBy("prediction").agg(delay_rate).collect())
    assert delay_rates[1] >= 2 * delay_rates[0]


def test_encoding_reports_unusable_row_count(spark, awkward_dir):
    usable_count, total_count = (
        len(run_duckdb(awkward_dir, s)) for s in (duckdb_sql.FEATURES, "FROM flights")
    )
    result = run_on_tables(jobs.encode_flights, spark, awkward_dir, "flights")
    assert (
        result.figures
        == {"usable_rows": usable_count, "unusable_rows": total_count - usable_count}
        and usable_count < total_count
    )


def test_shared_dictionary_encodes_origin_and_dest_consistently(spark):
    flights_df = spark.createDataFrame(
        [("Q", "B", "A"), ("Q", "B", "C")], features.CATEGORICAL_COLUMNS
    )
    expected_airports = [
        (column, code, n)
        for column in ("dest", "origin")
        for n, code in enumerate("ABC")
    ]
    dictionaries_df = features.build_category_dictionaries(
        flights_df, shared_airports=True
    )
    assert rows_of(dictionaries_df) == [("carrier", "Q", 0), *expected_airports]


def test_pump_forecast_auc_exceeds_threshold(spark, large_dir):
    scored_pdf = pumps.pump_next_day_alert_model(spark, large_dir).toPandas()
    num_positives = scored_pdf.label.sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.label == 1].sum()
    auc = (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(scored_pdf) - num_positives)
    )
    assert len(scored_pdf) > 500 and scored_pdf.resid.is_unique
    assert auc > 0.58


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_forecast_scores_each_pump_on_latest_labeled_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_df = pumps.pump_next_day_alert_model(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("risk"), data_dir, pumps_sql.LATEST_NEXT_DAY_LABELS
    )
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_forecast_trains_on_earlier_days_only(spark, tmp_path):
    def run_forecast(name, *records):
        readings = [
            (pump, day, None, *[None] * 4, psi, None, 1) for pump, day, psi in records
        ]
        data_dir = write_tables(tmp_path / name, sensor_readings=readings)
        predictions = rows_of(pumps.pump_next_day_alert_model(spark, data_dir))
        return [(pump, day.day, label, risk) for pump, day, label, risk in predictions]

    base_records = [("A", "1/2/24", None), ("A", "01/03/24", 1.0), ("B", "1/1/24", 9.0)]
    base_records += [
        ("B", "1/3/24", 1.0),
        (None, "1/2/24", 1.0),
        (None, "1/3/24", 1.0),
        ("A", "?", 1.0),
    ]
    assert run_forecast("none") == []
    assert run_forecast("untrained", *base_records) == [("A", 2, 1, None)]
    assert run_forecast("trained", *base_records, ("A", "1/1/24", 9.0)) == [
        ("A", 2, 1, 0.0)
    ]
