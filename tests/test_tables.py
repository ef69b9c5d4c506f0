"""Tests for table writes and the shared checkpoint directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import time_after_noon
from tests.comparing import assert_rows_equal
from trackside.schemas import INT, STRING, TIMESTAMP, build_schema
from trackside.session import default_settings
from trackside.sinks.tables import partition_by_window, replace_table, replace_window
from trackside.workspace import (
    IterationCheckpoint,
    materialize,
    get_checkpoint_root,
    temporary_workspace,
)

SCHEMA = build_schema(time=TIMESTAMP, key=STRING, value=INT)
INITIAL_ROWS = [
    (time_after_noon(0), "a", 1),
    (time_after_noon(1), "b", 2),
    (time_after_noon(5), "c", 3),
]
FIRST = "2026-01-02-12:00"
SECOND = "2026-01-02-12:05"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("readings", SCHEMA, partition_by_window("time"))
    table.replace(rows(*INITIAL_ROWS))
    return table


def test_unwritten_table_reads_as_empty(warehouse):
    unwritten_table = warehouse.table("unwritten", SCHEMA, partition_by_window("time"))
    assert (unwritten_table.rows().schema, unwritten_table.rows().count()) == (
        SCHEMA,
        0,
    )


def test_replace_table(rows, tmp_path):
    replace_table(rows(*INITIAL_ROWS), str(tmp_path / "table"))
    assert_rows_equal(
        replace_table(rows(INITIAL_ROWS[0]), str(tmp_path / "table")).read(),
        INITIAL_ROWS[:1],
    )


def test_window_is_replaced_and_then_cleared(table, rows):
    replace_window(rows((time_after_noon(4), "z", 9)), table, FIRST)
    assert_rows_equal(table.rows(), [(time_after_noon(4), "z", 9), INITIAL_ROWS[2]])
    replace_window(rows(), table, FIRST)
    assert_rows_equal(table.read(), [(*INITIAL_ROWS[2], SECOND)])


def test_replace_window_rejects_rows_outside_window(table, rows):
    with pytest.raises(ValueError, match="do not belong"):
        replace_window(rows((time_after_noon(5), "z", 9)), table, FIRST)
    assert_rows_equal(table.rows(), INITIAL_ROWS)


def test_upsert_rewrites_only_affected_partitions(table, rows):
    unaffected_files = table.read([SECOND]).inputFiles()
    table.upsert(
        rows((time_after_noon(0), "a", 7), (time_after_noon(2), "d", 8)), ["key"]
    )
    assert_rows_equal(
        table.rows().select("key", "value"), [("a", 7), ("b", 2), ("c", 3), ("d", 8)]
    )
    assert table.read([SECOND]).inputFiles() == unaffected_files
    assert not list(Path(f"{table.path}.staging").rglob("*.parquet"))


def test_upsert_deletes_groups_without_replacement_rows(table, rows):
    table.upsert(rows(), ["key"], groups=rows(INITIAL_ROWS[0], INITIAL_ROWS[2]))
    assert_rows_equal(table.rows(), [INITIAL_ROWS[1]])


def test_rewrite_recovers_from_crash_between_drop_and_move(table, crash_once):
    crash_once("readings")
    with pytest.raises(InterruptedError):
        table.rewrite_partitions(
            table.rows([FIRST]).withColumn("value", F.lit(0)), [FIRST]
        )
    shutil.rmtree(next(Path(table.path).glob("window_key=*00")))
    table.recover()
    assert_rows_equal(
        table.rows().select("key", "value"), [("a", 0), ("b", 0), ("c", 3)]
    )


def test_interrupted_rewrite_cannot_undo_a_later_write(table, rows, crash_once):
    crash_once("readings")
    with pytest.raises(InterruptedError):
        table.rewrite_partitions(table.rows([FIRST]), [FIRST])
    replace_window(rows(), table, FIRST)
    table.recover()
    assert_rows_equal(table.rows(), INITIAL_ROWS[2:])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint(spark, "counting")
    df = spark.range(1)
    for _ in range(3):
        df = checkpoint.save(df.selectExpr("id + 1 AS id"))
    assert df.first().id == 3
    assert len(list(Path(get_checkpoint_root(spark)).glob("*/counting-*/*"))) == 1


def test_temporary_workspace_removes_only_its_own_directories(spark):
    materialize(spark.range(1), "made-before")
    with temporary_workspace(spark):
        materialize(spark.range(1), "made-within")
    (remaining_dir,) = Path(get_checkpoint_root(spark)).glob("*/made-*")
    assert remaining_dir.name.startswith("made-before")


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
