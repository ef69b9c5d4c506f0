"""End-to-end CLI tests, from raw input to SQL query results."""

import pytest

from tests.comparing import assert_matches_sql
from trackside import cli
from trackside.plans.catalog import get_equivalent_sql


@pytest.fixture
def places(spark, warehouse, small_dir) -> list[str]:
    return ["--data", small_dir, "--warehouse", warehouse.root]


def test_list_describes_each_plan(capsys):
    cli.main(["list"])
    assert "The current location of every train" in capsys.readouterr().out


def test_invalid_window_fails_fast(capsys):
    with pytest.raises(SystemExit):
        cli.main(["rerun", "2026-01-03-14:31", "--data", "in", "--warehouse", "out"])
    assert "not the start of a five-minute window" in capsys.readouterr().err


def test_plan_writes_full_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(["plan", "underway_trips", "--data", small_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), get_equivalent_sql("underway_trips"), small_dir
    )


def test_warehouse_is_built_maintained_and_queried(warehouse, places, capsys):
    cli.main(["refresh", *places])
    n_underway = warehouse.live_table("raw_trips").read().filter("underway").count()
    cli.main(["rerun", "2026-01-03-14:30", "--until", "2026-01-03-16:00", *places])
    cli.main(["job", "backfill", *places])
    cli.main(["compact", *places[2:]])
    cli.main(["sql", "SELECT count(*) || ' trains' FROM stg_trips", *places[2:]])
    assert n_underway > 0
    assert f"|{n_underway} trains" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        *(f"job {name}" for name in cli.JOBS),
        *(f"stream {name}" for name in cli.STREAMS),
    ],
)
def test_each_job_and_stream_receives_required_tables(warehouse, empty_dir, command):
    cli.main([*command.split(), "--data", empty_dir, "--warehouse", warehouse.root])
