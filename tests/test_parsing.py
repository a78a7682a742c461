"""Tests for parsing numbers, dates, text lines and CSV files. Malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gaugeway.functions.clock import (
    parse_date,
    parse_formatted_timestamp,
    parse_timestamp,
    to_utc_date,
)
from gaugeway.functions.numbers import parse_number
from gaugeway.pumps.readings import parse_readings
from gaugeway.pumps.statistics import compute_window_psi_stats
from gaugeway.session import configured
from gaugeway.sources.csv_files import read_csv, read_csv_inferred, stream_csv
from gaugeway.sources.inference import infer_types
from gaugeway.sources.lines import read_lines
from gaugeway.sources.records import RecordLayout, parse_delimited
from gaugeway.sources.schemas import enforce_schema
from gaugeway.streaming.job import StreamJob
from tests.support import rows_of, write_lines


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def evaluate_expression(spark, lines, expression):
    result_df = make_lines_df(spark, lines).select("line_id", expression)
    return [value for _, value in sorted(rows_of(result_df), key=lambda row: row[0])]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("type_name", "expected"),
    [
        (
            "int",
            {
                " +007 ": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                "": None,
            },
        ),
        (
            "bigint",
            {"0" * 30 + "5": 5, str(2**63): None, "1e3": None, "\t1": None, "٣": None},
        ),
        (
            "double",
            {
                "1.": 1.0,
                ".5": 0.5,
                "-2E+1": -20.0,
                "NaN": None,
                "1d": None,
                "1\n": None,
            },
        ),
    ],
)
def test_parse_number_is_strict(spark, ansi, type_name, expected):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate_expression(
            spark, expected, parse_number(F.col("line"), type_name)
        )
    assert actual == list(expected.values())


def test_parse_date_accepts_only_valid_dates(spark):
    expected = {
        "2/29/24": date(2024, 2, 29),
        "01/02/99": date(2099, 1, 2),
        "1/1/00": date(2000, 1, 1),
        **dict.fromkeys(["2/29/23", "0/0/00", "13/1/24"]),
        **dict.fromkeys(["1/1/2024", "1/1/24 ", "2024-01-02", None]),
    }
    assert evaluate_expression(spark, expected, parse_date("line")) == list(
        expected.values()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parse_timestamp_uses_24_hour_utc_time(spark, zone):
    # Daylight saving time began on this date, so Los Angeles skipped from 2:00 to 3:00.
    expected = {
        "0:30": datetime(2024, 3, 10, 0, 30),
        "02:15": datetime(2024, 3, 10, 2, 15),
        "12:30": datetime(2024, 3, 10, 12, 30),
        "23:59": datetime(2024, 3, 10, 23, 59),
        **dict.fromkeys(["24:00", "7:5", "7:60", " 7:05", None]),
    }
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        lines_df = make_lines_df(spark, expected).withColumn("day", F.lit("3/10/24"))
        timestamp_col = parse_timestamp("day", "line")
        actual = rows_of(
            lines_df.select("line", timestamp_col, to_utc_date(timestamp_col))
        )
    assert {text: timestamp for text, timestamp, _ in actual} == expected
    assert {day for _, _, day in actual} == {date(2024, 3, 10), None}


@pytest.mark.parametrize(
    ("time_format", "fitting", "unfitting"),
    [
        (
            "dd.MM.yyyy HHmm",
            "10.03.2024 0205",
            ["10x03.2024 0205", "10.3.2024 0205", None],
        ),
        (
            "yy-M-dTH:mm:ss",
            "24-3-10T2:05:00",
            ["24-2-30T2:05:00", "24-3-10T24:00:00", ""],
        ),
    ],
)
def test_parse_formatted_timestamp_requires_exact_match(
    spark, time_format, fitting, unfitting
):
    lines = [fitting, f"{fitting} ", *unfitting]
    with configured(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        actual = evaluate_expression(
            spark, lines, parse_formatted_timestamp(F.col("line"), time_format)
        )
    assert actual == [datetime(2024, 3, 10, 2, 5), None, None, None, None]


@pytest.mark.parametrize("time_format", ["M/d/yy hh:mm", "H:mm", "d/d/yy"])
def test_ambiguous_or_incomplete_time_format_is_rejected(spark, time_format):
    with pytest.raises(ValueError, match="time format"):
        parse_formatted_timestamp(F.col("line"), time_format)


def test_existing_event_time_column_is_used_as_is(spark):
    readings_df = spark.range(2).selectExpr(
        "'A' AS resid",
        "'1 Jan 1970' AS read_date",
        "4d AS psi",
        "timestamp_seconds(nullif(id, 0) * 600) AS event_time",
    )
    assert [
        row[2].minute for row in rows_of(compute_window_psi_stats(readings_df))
    ] == [5, 10]


def test_parse_readings_keeps_valid_fields_of_malformed_lines(spark):
    lines = [
        '"A, ""b""",1/1/24,0:00,1,2,3,4," 5 ",',
        " B ,x,,ERR,2,3,4,5,6",
        "C,1/1/24",
        "D,d,t,1,2,3,4,5,6,extra",
        "   ",
    ]
    assert sorted(
        map(tuple, parse_readings(make_lines_df(spark, lines)).collect())
    ) == [
        (0, 'A, "b"', "1/1/24", "0:00", 1, 2, 3, 4, 5, None, False),
        (1, " B ", "x", None, None, 2, 3, 4, 5, 6, True),
        (2, "C", "1/1/24", *[None] * 7, True),
        (3, "D", "d", "t", 1, 2, 3, 4, 5, 6, True),
    ]


def test_parse_delimited_splits_from_left_and_ignores_trailing_empty_fields(spark):
    expected = {
        "1::a::b": ("a", None),
        "1::::b::::": ("", None),
        "1:::a::b": (":a", None),
        "1::a:::": ("a", None),
        "1::a::": ("a", "field_count"),
        "1::a::b::::c": ("a", "field_count"),
        "": (None, "field_count"),
        "x::a::b": ("a", "bad_number"),
    }
    layout = RecordLayout("::", {"id": "int", "name": "string", "rest": None})
    parsed_df = parse_delimited(make_lines_df(spark, expected), layout)
    assert {row.line: (row.name, row.reason) for row in parsed_df.collect()} == expected


def test_delimiter_is_not_treated_as_regex(spark):
    parsed_df = parse_delimited(
        make_lines_df(spark, ["1|2|3"]), RecordLayout("|", {"a": "int"}, True)
    )
    assert rows_of(parsed_df.select("a", "reason")) == [(1, None)]


def test_infer_types_picks_narrowest_type(spark):
    lines = ["1,1,1,1,,1", f'-02,{2**31},{2**63},5.00,,"a,b"', "too,short"]
    expected_types = dict(
        zip("abcdef", ["bigint", "int", "double", "bigint", "double", "string"])
    )
    inferred_df = infer_types(make_lines_df(spark, lines), expected_types)
    assert rows_of(inferred_df.select("column_name", "inferred_type", "fits")) == [
        ("a", "int", True),
        ("b", "bigint", False),
        ("c", "double", True),
        ("d", "double", False),
        ("e", "string", False),
        ("f", "string", True),
    ]


def test_csv_readers_agree_with_explicit_and_inferred_schemas(spark, tmp_path):
    write_lines(tmp_path / "in" / "a.csv", ['"A, ""1""",3/15/11,1.5', "B,,2"])
    input_dir = str(tmp_path / "in")
    schema = {"name": "string", "day": "string", "value": "double"}
    expected = [('A, "1"', "3/15/11", 1.5), ("B", None, 2.0)]
    job = StreamJob(spark, str(tmp_path / "out"))
    job.append_table("rows", stream_csv(spark, input_dir, schema))
    for df in (
        read_csv(spark, input_dir, schema),
        read_csv_inferred(spark, input_dir, schema),
        read_csv(spark, input_dir, schema, multiline=True),
        job.run()["rows"],
    ):
        assert dict(df.dtypes) == schema
        assert rows_of(df) == expected


def test_schema_inference_validates_types_and_preserves_strings(spark, tmp_path):
    def write_and_read(name, *lines):
        path = write_lines(tmp_path / name, list(lines))
        return rows_of(
            read_csv_inferred(spark, path, {"pump": "string", "depth": "double"})
        )

    assert write_and_read("valueless", "007,", "7,") == [("007", None), ("7", None)]
    assert write_and_read("empty") == []
    with pytest.raises(ValueError, match="3 fields, not 2"):
        write_and_read("wide", "A,1,2")
    with pytest.raises(AnalysisException):
        write_and_read("wordy", "A,deep")


def test_line_ids_for_sampling_are_independent_of_file_splits(spark, tmp_path):
    path = write_lines(tmp_path / "lines", [f"line {n % 150}" for n in range(400)])
    unsplit_rows = rows_of(read_lines(spark, path, for_draws=True))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert rows_of(read_lines(spark, path, for_draws=True)) == unsplit_rows
    assert len(dict(unsplit_rows)) == 400


def test_read_lines_assigns_unique_ids_across_files(spark, tmp_path):
    for name in "ab":
        write_lines(tmp_path / name, ["same", "same", ""])
    assert len(set(dict(rows_of(read_lines(spark, str(tmp_path)))))) == 6


def test_enforce_schema_upcasts_and_rejects_missing_or_incompatible_columns(spark):
    df = spark.createDataFrame([("x", 1, 2)], "Name string, id int, unused int")
    assert enforce_schema(df, {"id": "bigint", "name": "string"}).dtypes == [
        ("id", "bigint"),
        ("name", "string"),
    ]
    with pytest.raises(ValueError, match="missing columns: psi"):
        enforce_schema(df, {"psi": "double"})
    with pytest.raises(AnalysisException):
        enforce_schema(df, {"name": "int"})
