"""Test the CLI as a scheduler would invoke it."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import DataType, StringType, StructField, StructType

from fuelmart.cli import EXIT_OK, EXIT_REFUSED, main
from fuelmart.jobs import Job
from fuelmart.registry import discover_queries
from fuelmart.schemas import STATE_GRAIN, FEED_SCHEMA, PRICE
from tests.builders import (
    append_parquet_file,
    make_feed_row,
    issue,
    sheet_row,
    values,
    workbook,
)


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def run(inbox, warehouse):
    return lambda *args: main(
        [*args, "--source", str(inbox), "--warehouse", warehouse.root]
    )


def test_skipped_issue_succeeds_and_rejected_issue_fails(
    run, inbox, warehouse, capsys, caplog
):
    append_parquet_file(inbox, [make_feed_row(1, 0, produto="GLP")])
    assert run("validate") == run("weekly") == EXIT_OK
    assert "skipped" in capsys.readouterr().out

    append_parquet_file(
        inbox, [make_feed_row(2, 1, estado="acre"), make_feed_row(3, 2, price=6.0)]
    )
    assert run("validate") == run("weekly") == EXIT_REFUSED
    assert "2024-01-22 estado fails in_set in 1 row(s): 'acre'" in caplog.text
    assert values(warehouse.fact.read(), PRICE) == [6.0]


@pytest.mark.parametrize("job", ["weekly", "watch", "validate"])
def test_schema_mismatch_in_any_file_rejects_entire_issue(
    spark, run, inbox, warehouse, job
):
    def override_field(name: str, data_type: DataType | None) -> StructType:
        other_fields = [field for field in FEED_SCHEMA if field.name != name]
        return StructType(
            other_fields + ([StructField(name, data_type)] if data_type else [])
        )

    append_parquet_file(inbox, [make_feed_row(1, 0), make_feed_row(2, 1, price=9.0)])
    append_parquet_file(inbox, [make_feed_row(3, 1)], override_field("produto", None))
    append_parquet_file(
        inbox, [make_feed_row(4, 2, brand="own")], override_field("brand", StringType())
    )
    append_parquet_file(
        inbox, [make_feed_row(5, 3, price="5.0")], override_field(PRICE, StringType())
    )
    (inbox / "4.parquet").write_text("made-up damage")
    assert run(job) == EXIT_REFUSED
    (report_path,) = Path(warehouse.reports).glob("2*")
    assert values(
        spark.read.parquet(str(report_path)), "issue_date", "column_name", "rule_name"
    ) == [
        (issue(1), "produto", "has_column"),
        (issue(2), "brand", "declared"),
        (issue(3), PRICE, "has_type"),
        (None, "file", "readable"),
    ]
    assert values(warehouse.fact.read(), PRICE) == ([] if job == "validate" else [5.0])


@pytest.mark.parametrize("job", ["weekly", "watch", "validate"])
def test_report_lists_every_rejected_spreadsheet(
    spark, run, inbox, warehouse, caplog, job
):
    inbox.mkdir()
    for i in range(120):
        (inbox / f"broken{i:03}.xlsx").write_text("made-up damage")
    (inbox / "zero.xlsx").write_bytes(workbook([sheet_row(price=0)]))
    assert run(job, "--source-kind", "workbooks") == EXIT_REFUSED
    (report_path,) = Path(warehouse.reports).iterdir()
    assert values(spark.read.parquet(str(report_path)), "file_name", "rule_name") == [
        *[(f"broken{i:03}.xlsx", "readable") for i in range(120)],
        ("zero.xlsx", "greater_than"),
    ]
    assert (
        f"every case is listed in {report_path}" in caplog.text
        and "zero.xlsx: 0.000" in caplog.text
    )
    assert Path(warehouse.root).exists() == (job == "watch")


def test_settings_configure_paths_allowed_values_and_extra_columns(
    spark, run, inbox, tmp_path
):
    extended_schema = StructType([*FEED_SCHEMA, StructField("brand", StringType())])
    append_parquet_file(
        inbox, [make_feed_row(1, estado="ATLANTIS", brand="own")], extended_schema
    )
    settings = {
        "warehouse": str(tmp_path / "warehouse"),
        "tables": {"fact": str(tmp_path / "published")},
        "allowed": {"states": ["ATLANTIS"], "default_mark": "2020-01-01"},
    }
    settings_path = tmp_path / "job.json"
    settings_path.write_text(json.dumps(settings))
    assert run("weekly", "--settings", str(settings_path)) == EXIT_REFUSED

    settings["extra_columns"] = "brand string"
    settings_path.write_text(json.dumps(settings))
    assert run("weekly", "--settings", str(settings_path)) == EXIT_OK
    assert values(Job.from_settings(spark, settings).warehouse.raw.read(), "brand") == [
        "own"
    ]
    assert list((tmp_path / "published").rglob("*.parquet"))


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"warehouse": "w", "sauce": "s"},
        {"warehouse": "w", "tables": {"facts": "f"}},
    ],
)
def test_invalid_settings_are_rejected(spark, settings):
    with pytest.raises(ValueError, match="unknown|needs"):
        Job.from_settings(spark, settings)


def test_maintenance_jobs_preserve_fact_table(spark, run, inbox, warehouse, capsys):
    append_parquet_file(inbox, [make_feed_row(1), make_feed_row(2, price=6.0)])
    for job in (
        "watch",
        "quarantine",
        "replay",
        "rebuild",
        "compact",
        "refresh",
        "restore",
    ):
        assert run(job) == EXIT_OK
        assert values(warehouse.fact.read(), PRICE) == [6.0]
    assert run("publish") == run("unused") == EXIT_OK
    published_path, *unused_paths = capsys.readouterr().out.split()
    assert values(spark.read.parquet(published_path), PRICE) == [6.0]
    assert unused_paths
    assert published_path not in unused_paths
    assert run("withdraw", str(issue(0))) == EXIT_OK
    assert warehouse.fact.partitions() == []


def test_spreadsheets_load_and_replay_from_landing_directory(
    run, inbox, warehouse, capsys
):
    fact_table = replace(warehouse, grain=STATE_GRAIN).fact
    inbox.mkdir()
    (inbox / "1_2024-01-15T09h00m00.xlsx").write_bytes(workbook([sheet_row(price=5.0)]))
    assert run("weekly", "--source-kind", "workbooks") == EXIT_OK
    summary = json.loads(capsys.readouterr().out)
    assert (summary["first_week"], summary["last_week_end"]) == (
        "2024-01-07",
        "2024-01-13",
    )
    assert (summary["n_loaded"], summary["products"]) == (1, "GASOLINA COMUM")
    (inbox / "2_2024-01-22T09h00m00.xlsx").write_bytes(workbook([sheet_row(price=5.5)]))
    for job, price in (("weekly", 5.0), ("replay", 5.5), ("watch", 5.5)):
        assert run(job, "--source-kind", "workbooks") == EXIT_OK
        assert values(fact_table.read(), PRICE) == [price]
    with pytest.raises(ValueError, match="check source_kind"):
        run("compact")


def test_queries_can_be_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == EXIT_OK
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert (
        main(["query", "dearest_states", awkward_dir, "--output", f"{tmp_path}/out"])
        == EXIT_OK
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "price_rank") == [1, 2, 3, 4]
