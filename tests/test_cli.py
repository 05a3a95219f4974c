"""End-to-end CLI tests, from an empty directory to a validated warehouse."""

import shlex
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal, utc, write_parquet, write_text
from troylake import cli
from troylake.schemas import HISTORY_WIDE, QUOTES
from troylake.session import Workspace, scratch_folder, shared_folder


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands `@` to the test's temporary directory and asserts the exit code."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)

    def run_command(command, exit_code=0):
        assert cli.main(shlex.split(command.replace("@", f"{tmp_path}/"))) == exit_code

    write_text(
        tmp_path / "exports" / "a.csv",
        ",USD,EUR\n2023-12-29,1990,1800\n2024-03-28,1000,x\n",
    )
    quotes = [(2000.0, "USD"), (1800.0, "EUR"), (-1.0, "EUR")]
    rows = [
        (quote_id, utc("2024-04-01"), *quote, "2024-04-01T10:00:00Z")
        for quote_id, quote in enumerate(quotes)
    ]
    write_parquet(tmp_path / "fetched.parquet", QUOTES, rows)
    run_command("publish --source @fetched.parquet --topic @topic")
    return run_command


def test_batch_commands(spark, run, tmp_path):
    raw_args = "--raw @lake/raw/quotes --history @lake/raw/history"
    silver_args = "--silver @lake/silver"
    warehouse_args = "--warehouse @lake/warehouse"
    write_parquet(
        tmp_path / "deliveries.parquet",
        HISTORY_WIDE,
        [(1, 1, utc("2024-04-01"), "2024-03-28", "1995")],
    )

    run("backfill --exports @exports --lake @lake")
    run("refresh --topic @topic --lake @lake --loaded-at 2024-04-02T00:05:07")
    run(f"reload-year --year 2023 {raw_args} {silver_args}")
    run(f"merge-quotes --raw @lake/raw/quotes {silver_args}")
    run(f"load-currencies --exports @exports {silver_args}")
    run(f"correct-history --source @deliveries.parquet {silver_args}")
    run(f"update-star {silver_args} {warehouse_args}")
    run(f"check-star {silver_args} {warehouse_args}")
    run(f"extract {warehouse_args} --output @extract")
    run(f"dashboard {warehouse_args} --output @dashboard")
    run(f"quarantine {raw_args} --output @quarantine")

    expected_facts = [
        ("$", 1990.0),
        ("$", 1995.0),
        ("$", 2000.0),
        ("Symbol", 1800.0),
        ("Symbol", 1800.0),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/extract").select("symbol", "price"),
        expected_facts,
    )
    kpi_df = spark.read.parquet(f"{tmp_path}/dashboard/kpi_cards")
    assert_rows_equal(
        kpi_df.select("currency", "current_price", "daily_change"),
        [("USD", 2000.0, 5.0), ("EUR", 1800.0, 0.0)],
    )
    current_price_df = spark.read.parquet(f"{tmp_path}/dashboard/current_price")
    assert_rows_equal(
        current_price_df, kpi_df.select("currency", "latest_date", "current_price")
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").select("price", "reason"),
        [(-1.0, "not_positive")],
    )


def test_single_step_commands(spark, run, tmp_path, capsys):
    run("explore-history --exports @exports")
    run("preview-history --exports @exports")
    assert "Date date, USD integer, EUR string" in capsys.readouterr().out

    run("prepare-history --exports @exports --history @history")
    run("archive-history --exports @exports --output @archive")
    run("land --topic @topic --raw @raw --rejected @rejected --progress @progress")
    run(
        "rebuild-silver --raw @raw --history @history --silver @silver --table-format orc"
    )
    for command in ("build-star", "build-flat-fact", "publish-catalog"):
        run(
            f"{command} --silver @silver --warehouse @warehouse --database steps --table-format orc"
        )
    assert (
        spark.table("steps.fact").count() == spark.table("steps.flat_fact").count() == 4
    )
    assert (
        spark.read.orc(f"{tmp_path}/silver").count()
        == spark.read.orc(f"{tmp_path}/warehouse/fact").count()
        == 4
    )


def test_stream_commands(spark, run, tmp_path):
    run("backfill --exports @exports --lake @lake")
    run(
        "stream-silver --topic @topic --silver @lake/silver --rejected @rejected --progress @1"
    )
    run(
        "stream-table --table minute-rates --topic @topic --output @rates --progress @2"
    )
    run("stream-closed-hours --topic @topic --output @hours --late @late --progress @3")
    run(
        "stream-alerts --topic @topic --silver @lake/silver --output @alerts --progress @4"
    )
    run("stream-health --topic @topic --output @health --progress @5")
    expected_counts = {
        "lake/silver": 4,
        "rates": 1,
        "hours": 2,
        "late": 2,
        "alerts": 1,
        "health": 1,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_corrupt_raw_zone_returns_nonzero_exit_code(run, tmp_path):
    write_text(tmp_path / "raw" / "sound.json", "{}")
    run("check-raw --raw @raw")
    write_text(
        tmp_path / "raw" / "cut.json", '{"price": '
    )  # Simulate a truncated upload.
    run("check-raw --raw @raw", exit_code=1)
    run("pack --raw @raw --output @packed")
    run("merge-quotes --raw @packed --silver @silver", exit_code=1)
    run("prepare-history --exports @exports --history @history")
    run(
        "recover-raw --raw @raw --history @history --quarantine @quarantine --silver @silver"
    )
    run(
        "rebuild-silver --raw @raw --history @history --quarantine @quarantine --silver @silver"
    )


def test_named_query(run, sample_snapshot, capsys):
    run(f"query --name load_reconciliation --snapshot {sample_snapshot}")
    assert "rows_kept" in capsys.readouterr().out


def test_every_command_and_query_is_documented():
    root = Path(__file__).parents[1]
    for names, doc_path in (
        (cli.COMMANDS, "README.md"),
        (cli.QUERIES, "docs/queries.md"),
    ):
        text = (root / doc_path).read_text(encoding="utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_cleans_up_temp_tables_unless_retained(spark):
    def list_temp_tables():
        return list(Path(spark.conf.get("spark.checkpoint.dir")).glob("short-lived-*"))

    with Workspace("short-lived") as workspace:
        first_df, _, third_df = (
            workspace.spool(spark.range(num_rows)) for num_rows in (1, 2, 3)
        )
        workspace.discard(first_df)
        assert len(list_temp_tables()) == 2
        workspace.keep(third_df)
    assert len(list_temp_tables()) == 1 and third_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
