from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from gaugeway import storage
from gaugeway.operators.measures import Fold, count_and_mean
from gaugeway.plans.concurrency import run_concurrently
from gaugeway.plans.reuse import StateCheckpointer, cached, materialize
from gaugeway.session import configured
from gaugeway.sinks import versioned
from gaugeway.sinks.batches import BatchTable
from gaugeway.sinks.versioned import (
    VersionedTable,
    partition_by_bucket,
    partition_by_day,
)
from tests.support import LARGE_INPUT_CONF, get_executed_plan, rows_of

SUM_BY_DAY_AND_KEY = Fold.by(["day", "key"], n="sum")


def make_stub_session(master, checkpoint_dir):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=context, conf={storage.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_scratch_locations_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///shared")
    assert storage.new_scratch_location(cluster_session, "a").startswith(
        "hdfs:///shared/"
    )
    assert storage.new_scratch_location(
        cluster_session, "a"
    ) != storage.new_scratch_location(cluster_session, "a")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_root(make_stub_session(master, None))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    local_session = make_stub_session("local[2]", None)
    checkpoint_root = storage.get_checkpoint_root(local_session)
    assert Path(checkpoint_root).is_dir()
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_root)


def test_state_checkpointer_retains_only_latest_two_checkpoints(spark):
    checkpointer = StateCheckpointer()
    state_df = spark.range(3)
    files = []
    for _ in range(4):
        state_df, metrics = checkpointer.advance(
            state_df.selectExpr("id + 1 AS id"), total=F.sum("id")
        )
        files.append(state_df.inputFiles()[0])
    assert metrics == {"total": 15}
    assert [storage.is_file(spark, path) for path in files] == [
        False,
        False,
        True,
        True,
    ]


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_file = materialize(spark.range(3)).inputFiles()[0]
    with storage.scratch_scope():
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert storage.is_file(spark, scoped_file)
    assert [storage.is_file(spark, path) for path in (unscoped_file, scoped_file)] == [
        True,
        False,
    ]


def test_scratch_scopes_are_isolated_between_threads(spark):
    barrier = Barrier(2, timeout=60)

    def run_first_scope():
        with storage.scratch_scope():
            barrier.wait()
            barrier.wait()
        barrier.wait()

    def run_second_scope():
        barrier.wait()
        with storage.scratch_scope():
            (df,) = run_concurrently(spark, [partial(materialize, spark.range(3))])
            barrier.wait()
            barrier.wait()
            assert df.count() == 3
        return df.inputFiles()[0]

    assert not storage.is_file(
        spark, run_concurrently(spark, [run_first_scope, run_second_scope])[1]
    )


def test_cached_unpersists_when_block_raises(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk


def test_large_single_partition_csv_export_is_read_as_multiple_partitions(
    spark, tmp_path
):
    df = spark.range(600_000, numPartitions=1).withColumn("note", F.lit("two\nlines"))
    table = BatchTable(spark, str(tmp_path), as_csv=True)
    table.write(0, df)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        stored_df = table.read(df.schema)
        partition_sizes = [
            count
            for _, count in stored_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sorted(partition_sizes) == [100_000, 250_000, 250_000]
    assert stored_df.exceptAll(df).isEmpty()


class TestVersionedTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return partial(
            VersionedTable, spark, str(tmp_path), partition_by_day(F.col("day"))
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: spark.createDataFrame(
            list(values), "day string, key int, n bigint"
        )

    def test_upsert_writes_only_incoming_rows(self, open_table, rows, spark, tmp_path):
        open_table().upsert(
            0, rows(("a", 1, 1), ("b", None, 1), ("b", 2, 1)), ["day", "key"]
        )
        open_table().upsert(1, rows(("b", None, None), ("c", 1, 5)), ["day", "key"])
        expected = [("a", 1, 1), ("b", None, None), ("b", 2, 1), ("c", 1, 5)]
        assert rows_of(open_table().read()) == rows_of(expected)
        assert spark.read.parquet(f"{tmp_path}/version=1-*").count() == 2

    def test_late_rows_are_merged_without_reaggregating_partition(
        self, open_table, rows, spark
    ):
        table = open_table(combine=SUM_BY_DAY_AND_KEY)
        initial_rows = [("a", key, 1) for key in range(1, 500)]
        table.append(0, rows(*initial_rows, ("a", 0, 1), ("a", None, 1)))
        table.append(1, rows(("a", 0, 2), ("a", None, 3), ("a", 500, 4)))
        table.append(2, rows(("a", 0, 4), ("a", 500, 5), ("b", 1, 6)))
        expected = rows_of(
            [*initial_rows, ("a", 0, 7), ("a", None, 4), ("a", 500, 9), ("b", 1, 6)]
        )
        assert "LeftAnti" in get_executed_plan(table.read())
        assert rows_of(table.read()) == expected
        with configured(spark, LARGE_INPUT_CONF):
            assert "Broadcast" not in get_executed_plan(table.read())
            assert rows_of(table.read()) == expected

    @pytest.mark.parametrize(
        "settings", [{}, LARGE_INPUT_CONF], ids=["few_late", "many_late"]
    )
    def test_single_scan_aggregation_handles_null_keys_and_values(
        self, open_table, rows, spark, settings
    ):
        table = open_table(combine=SUM_BY_DAY_AND_KEY)
        initial_rows = [("a", key, None) for key in range(3, 500)]
        table.append(
            0,
            rows(*initial_rows, ("a", 0, 1), ("a", 1, 2), ("a", 2, 3), ("a", None, 1)),
        )
        table.append(
            1, rows(("a", 0, 2), ("a", None, 3), ("a", 3, None), (None, 1, None))
        )
        table.append(2, rows(("a", 4, 4), ("a", 500, 5), ("b", 1, 6), (None, 1, None)))
        with configured(spark, settings):
            daily_stats = rows_of(
                count_and_mean(
                    table.read(one_scan=True), SUM_BY_DAY_AND_KEY, "day", "n"
                )
            )
        assert daily_stats == rows_of([("a", 502, 3.5), ("b", 1, 6.0), (None, 1, None)])

    def test_append_unseen_deduplicates_and_writes_with_one_shuffle(
        self, open_table, rows, spark
    ):
        context = spark.sparkContext
        initial_rows = [("a", 1, 1), ("b", None, 1), (None, None, None)]
        context.setLocalProperty("spark.jobGroup.id", "unseen rows")
        try:
            open_table().append_unseen(0, rows(*initial_rows, *initial_rows), ["day"])
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        # Adaptive query execution runs one job for each shuffle and one for the write.
        assert len(context.statusTracker().getJobIdsForGroup("unseen rows")) == 2
        new_rows = [("a", 1, None), (None, 1, None)]
        open_table().append_unseen(
            1, rows(*new_rows, *initial_rows, *new_rows), ["day"]
        )
        assert rows_of(open_table().read()) == rows_of(initial_rows + new_rows)

    def test_append_is_idempotent_per_version(self, open_table, rows):
        for version in (0, 1, 1, 0):
            open_table(combine=SUM_BY_DAY_AND_KEY).append(version, rows(("a", 1, 1)))
        assert rows_of(open_table().read()) == [("a", 1, 2)]

    def test_failed_commit_is_not_visible_and_can_be_retried(
        self, open_table, rows, monkeypatch
    ):
        open_table(combine=SUM_BY_DAY_AND_KEY).append(0, rows(("a", 1, 1)))
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(versioned, "publish_text", Mock(side_effect=OSError))
            open_table().append(1, rows(("a", 1, 10), ("b", 1, 10)))
        assert rows_of(open_table().read()) == [("a", 1, 1)]
        open_table().append(1, rows(("a", 1, 10), ("b", 1, 10)))
        assert rows_of(open_table().read()) == [("a", 1, 11), ("b", 1, 10)]

    def test_writer_expires_own_superseded_versions_and_only_lists_others(
        self, open_table, rows
    ):
        open_table().append(-1, rows(("a", 1, 1)))
        default_retention_table = open_table()
        default_retention_table.replace(0, rows(("a", 1, 1)))
        default_retention_table.replace(1, rows(("a", 1, 1)))
        zero_retention_table = open_table(retention_seconds=0)
        zero_retention_table.replace(2, rows(("a", 1, 1)))
        zero_retention_table.replace(3, rows(("b", 1, 1)))
        zero_retention_table.append(4, rows(("b", 1, 1)))
        assert rows_of(open_table().read()) == [("b", 1, 1)] * 2
        superseded_versions = [
            Path(path).name.rpartition("-")[0] for path in open_table().superseded()
        ]
        assert superseded_versions == ["version=-1", "version=0", "version=1"]

    def test_opening_partial_results_requires_custom_combine_function(
        self, open_table, rows
    ):
        open_table(combine=lambda partials_df: partials_df.distinct()).append(
            0, rows(("a", 1, 1))
        )
        with pytest.raises(ValueError, match="only its job can combine"):
            open_table()

    def test_mismatched_bucket_count_is_rejected(self, spark, rows, tmp_path):
        VersionedTable(spark, str(tmp_path), partition_by_bucket(["key"], 2)).append(
            0, rows(("a", 1, 1))
        )
        with pytest.raises(ValueError, match="in 2 buckets of key, not 3"):
            VersionedTable(spark, str(tmp_path), partition_by_bucket(["key"], 3))

    def test_reading_table_without_versions_requires_schema(self, open_table):
        assert open_table().read("n int").count() == 0
        with pytest.raises(FileNotFoundError):
            open_table().read()
