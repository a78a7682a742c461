from gaugeway.pumps import duckdb_sql
from gaugeway.sources.tables import read_table
from gaugeway.streaming.job import TriggerConfig
from gaugeway.workbench import queries
from gaugeway.workbench.catalog import Catalog, list_tables, run_sql, run_stream_sql
from tests.support import assert_matches_sql, rows_of, write_tables

PSI_WINDOWS_SQL = """
SELECT resid, read_date, window.start AS window_start, window.end AS window_end,
       max(psi) AS max_psi, min(psi) AS min_psi, avg(psi) AS avg_psi
FROM Readings GROUP BY resid, read_date, window(event_time, '10 minutes', '5 minutes');
"""


def test_same_sql_runs_in_batch_and_streaming_modes(spark, awkward_dir, tmp_path):
    batch_tables = run_sql(spark, awkward_dir, PSI_WINDOWS_SQL, str(tmp_path / "batch"))
    stream_tables = run_stream_sql(
        spark, awkward_dir, PSI_WINDOWS_SQL, str(tmp_path / "live"), aggregates=True
    )
    for tables in (batch_tables, stream_tables):
        assert_matches_sql(tables["result"], awkward_dir, duckdb_sql.WINDOW_PSI_STATS)


def test_stream_static_join(spark, awkward_dir, tmp_path):
    statement = """
        SELECT resid, read_date, psi, pump_type, vendor, event_date AS maintenance_date, technician
        FROM alerts JOIN vendors USING (resid) JOIN maintenance USING (resid)"""
    tables = run_stream_sql(spark, awkward_dir, statement, str(tmp_path))
    assert_matches_sql(tables["result"], awkward_dir, duckdb_sql.ALERT_HISTORY)


def test_sql_supports_parameters_braces_comments_and_order_by(spark, awkward_dir):
    catalog = Catalog(spark, awkward_dir)
    catalog.add("numbers", spark.range(5))
    statement = "SELECT id, '{x}' FROM numbers WHERE id > :least ORDER BY id DESC -- newest first"
    assert catalog.sql(statement, least=2).collect() == [(4, "{x}"), (3, "{x}")]
    assert rows_of(catalog.sql("SELECT '{x}'")) == [("{x}",)]


def test_catalog_does_not_modify_session_temp_views(spark, awkward_dir):
    spark.range(1).createOrReplaceTempView("movies")
    assert Catalog(spark, awkward_dir).sql("SELECT title FROM movies").count() == 15
    assert [table.name for table in spark.catalog.listTables()] == ["movies"]
    assert spark.table("movies").columns == ["id"]
    spark.catalog.dropTempView("movies")


def test_merging_batch_aggregates_uses_no_state_store(spark, awkward_dir, tmp_path):
    readings_df = read_table(spark, awkward_dir, "sensor_readings")
    readings_df.repartition(3).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    merge_keys = "window_start, window_end, resid, read_date"
    merge_options = {"keys": merge_keys, "combine": queries.PSI_WINDOWS_COMBINED}
    output_dir = tmp_path / "out"
    trigger = TriggerConfig(files_per_batch=1)
    tables = run_stream_sql(
        spark,
        str(tmp_path),
        queries.PSI_WINDOWS,
        str(output_dir),
        pace=trigger,
        **merge_options
    )
    assert_matches_sql(
        tables["result"].drop("psi_values"), awkward_dir, duckdb_sql.WINDOW_PSI_STATS
    )
    assert (output_dir / "_checkpoints/result/commits/2").exists() and not list(
        output_dir.rglob("state")
    )


def test_catalog_registers_only_tables_in_data_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", ratings=[(1, 2, 3.0, 4)])
    catalog = Catalog(spark, data_dir)
    assert rows_of(
        catalog.sql("SELECT count(DISTINCT movie_id) AS movies FROM ratings")
    ) == [(1,)]
    column_types = {
        row[0]: row[1] for row in catalog.sql("DESCRIBE Ratings;").collect()
    }
    assert list_tables(spark, data_dir, str(tmp_path / "out")).figures == {
        "ratings": column_types
    }
    assert column_types["rating"] == "float"
