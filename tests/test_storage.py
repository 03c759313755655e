"""Tests for atomic directory writes, versioned tables, the catalog and scratch space."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import make_check, make_df, append_parquet_file
from tests.comparing import assert_same_rows, rows
from tickerflow.schemas import CALLS, LONG, OPERATIONS, build_struct
from tickerflow.session import scoped_settings
from tickerflow.sources import stored, workspace
from tickerflow.sources.folders import Folder
from tickerflow.sources.stored import (
    AppendTable,
    Batch,
    MergeTable,
    WriterConflictError,
    SnapshotTable,
)

COUNTS_SCHEMA = build_struct(key=LONG, n=LONG)


def counts(spark, *pairs):
    return make_df(spark, COUNTS_SCHEMA, [{"key": key, "n": n} for key, n in pairs])


def make_summing_table(spark, table_dir):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergeTable(
        spark, str(table_dir), COUNTS_SCHEMA, F.col("key") % 2, sum_by_key
    )


def test_replaying_latest_batch_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert rows(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(counts(spark, (batch_id, 1)), Batch("stream", batch_id))
    assert sorted(rows(table.read())) == [(0, 1), (1, 1)]
    with pytest.raises(WriterConflictError, match="past batch 0"):
        table.append(counts(spark, (9, 9)), Batch("stream", 0))
    for conflicting_batch in (Batch("other", 1), None):
        with pytest.raises(WriterConflictError, match="another checkpoint"):
            table.append(counts(spark, (9, 9)), conflicting_batch)


def test_shared_table_tracks_batches_per_writer(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA, shared=True)
    for key, batch in enumerate(
        [Batch("one", 0), Batch("other", 0), None, Batch("one", 0), Batch("one", 1)]
    ):
        table.append(counts(spark, (key, 1)), batch)
    assert sorted(rows(table.read(), "key")) == [(0,), (1,), (2,), (4,)]


@pytest.mark.parametrize("write", ["append", "replace", "merge"])
def test_view_reflects_table_writes_without_refresh(spark, catalog, tmp_path, write):
    table_dir = tmp_path / "it's here"
    table_classes = {"append": AppendTable, "replace": SnapshotTable}
    table = (
        table_classes[write](spark, str(table_dir), COUNTS_SCHEMA)
        if write in table_classes
        else make_summing_table(spark, table_dir)
    )
    catalog.register_view("counts", table.definition())
    assert rows(catalog.table("counts")) == []
    for batch_id in range(3):
        getattr(table, write)(
            counts(spark, (batch_id, 1), (0, 5) if batch_id else (7, 7)),
            Batch("stream", batch_id),
        )
        assert_same_rows(catalog.table("counts"), table.read())
    files = set(table_dir.rglob("*"))
    catalog.register_view("counts", table.definition())
    assert set(table_dir.rglob("*")) == files and catalog.tables() == ["counts"]


def test_append_interrupted_after_commit_recovers_without_duplicates(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "take", lambda *_: 1 / 0)
        AppendTable(spark, str(tmp_path), COUNTS_SCHEMA).append_unseen(
            counts(spark, (1, 1)), ["key"]
        )
    AppendTable(spark, str(tmp_path), COUNTS_SCHEMA).append_unseen(
        counts(spark, (1, 1), (2, 2)), ["key"]
    )
    assert sorted(rows(spark.read.parquet(str(tmp_path)))) == [(1, 1), (2, 2)]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    make_summing_table(spark, tmp_path).merge(counts(spark, (0, 1), (1, 1), (3, 1)))
    make_summing_table(spark, tmp_path).merge(counts(spark, (1, 10), (5, 10)))
    make_summing_table(spark, tmp_path).merge(counts(spark))
    assert sorted(rows(make_summing_table(spark, tmp_path).read())) == [
        (0, 1),
        (1, 11),
        (3, 1),
        (5, 10),
    ]
    assert [
        partition.name for partition in (tmp_path / "version=1").glob("part=*")
    ] == ["part=1"]
    make_summing_table(spark, tmp_path).merge(counts(spark, (0, 1)))
    assert make_summing_table(spark, tmp_path).unused_folders() == [
        f"file:{tmp_path}/version={n}" for n in (0, 2)
    ]


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = make_summing_table(spark, tmp_path)
    original_write = stored.write_parquet
    table.merge(counts(spark, (1, 1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            stored, "write_parquet", lambda *args: original_write(*args) or 1 / 0
        )
        table.merge(counts(spark, (1, 10)))
    assert rows(table.read()) == [(1, 1)]
    table.merge(counts(spark, (1, 10)))
    assert rows(table.read()) == [(1, 11)]


def test_writer_expires_only_its_own_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA).replace(counts(spark, (0, 0)))
    table = SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA)
    for n in range(1, 13):
        table.replace(counts(spark, (0, n)))
    assert table.versions() == [0, *range(3, 13)]
    assert rows(table.read()) == [(0, 12)]
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()


def test_old_version_with_active_partition_is_retained(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "_KEPT_STEPS", 1)
    table = make_summing_table(spark, tmp_path)
    for key in (0, 1, 1):
        table.merge(counts(spark, (key, 1)))
    assert (table.versions(), sorted(rows(table.read()))) == ([0, 2], [(0, 1), (1, 2)])


def test_drop_table_preserves_data_files(catalog, tmp_path):
    table_dir = append_parquet_file(tmp_path / "it's here", CALLS, [make_check("A")])
    for _ in range(2):
        catalog.register("calls", table_dir, CALLS)
    assert catalog.tables() == ["calls"]
    for _ in range(2):
        catalog.drop("calls")
    assert catalog.tables() == []
    catalog.register("calls", table_dir, CALLS)
    assert rows(catalog.table("calls"), "stock_name") == [("A",)]


def test_register_replaces_table_only_when_definition_changes(spark, catalog, tmp_path):
    def has_marker_property():
        return ("marked", "yes") in rows(
            spark.sql(f"SHOW TBLPROPERTIES {catalog.database}.events")
        )

    catalog.register("events", str(tmp_path / "a folder"), CALLS)
    spark.sql(
        f"ALTER TABLE {catalog.database}.events SET TBLPROPERTIES (marked = 'yes')"
    )
    catalog.register("events", str(tmp_path / "a folder"), CALLS)
    assert has_marker_property()
    catalog.register("events", str(tmp_path / "a folder"), OPERATIONS)
    assert not has_marker_property() and catalog.table("events").schema == OPERATIONS


def test_register_does_not_drop_managed_table(spark, catalog, tmp_path):
    counts(spark, (1, 1)).write.saveAsTable(f"{catalog.database}.precious")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register("precious", str(tmp_path / "other"), COUNTS_SCHEMA)
    assert rows(catalog.table("precious")) == [(1, 1)]


def test_new_files_are_visible_after_refresh(catalog, tmp_path):
    catalog.register(
        "calls",
        append_parquet_file(tmp_path / "calls", CALLS, [make_check("A")]),
        CALLS,
    )
    counts = (
        catalog.table("calls").count() for _ in catalog.keep_current("calls", seconds=0)
    )
    assert next(counts) == 1
    append_parquet_file(tmp_path / "calls", CALLS, [make_check("B")])
    assert catalog.table("calls").count() == 1
    assert next(counts) == 2


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": "hdfs:///shared/"}):
            assert workspace.new_scratch_path(spark, "job").startswith(
                "hdfs:///shared/tickerflow/job_"
            )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_scratch_space_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
