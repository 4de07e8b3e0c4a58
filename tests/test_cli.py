"""Tests for the CLI and its settings file."""

import tomllib
from datetime import timedelta
from pathlib import Path

import pytest

from ledgerloom.catalog import jobs
from ledgerloom.cli import main
from ledgerloom.deployment import Deployment
from ledgerloom.fraud.limits import DEFAULT_LIMITS
from ledgerloom.insights.accounts import TIME_OF_DAY_TABLE
from ledgerloom.insights.rankings import TOP_CUSTOMERS_TABLE
from ledgerloom.plans.consumer import Consumer
from ledgerloom.sources.stores import FolderStore
from ledgerloom.streaming.publication import ACTIVITY_TABLE
from tests.compare import assert_matches_statement, assert_rows_equal, collect_rows


@pytest.fixture
def settings(spark, tmp_path, awkward_bank):
    path = tmp_path / "bank.toml"
    path.write_text(f"""
        inputs.folder = "{awkward_bank}"
        topic = {{ kind = "text", folder = "{tmp_path}/topic" }}
        consumer.folder = "{tmp_path}/consumer"
        results.folder = "{tmp_path}/results"
        limits = {{ count = 1_000, amount = 1e15 }}
        """)
    return str(path)


def test_commands_run_pipeline_end_to_end(
    spark, capsys, folder, settings, awkward_bank
):
    for command in ("export", "consume", "publish", "daily"):
        main([command, settings])
    result_store = FolderStore(folder / "results")
    assert_matches_statement(
        result_store.read(TOP_CUSTOMERS_TABLE), "source_to_insights", awkward_bank
    )
    assert TIME_OF_DAY_TABLE in capsys.readouterr().out

    main(["run", settings, "daily_activity_flags"])
    flags_df = result_store.read("daily_activity_flags")
    assert_rows_equal(
        Consumer(folder / "consumer").detection.activity.read(), collect_rows(flags_df)
    )
    assert_rows_equal(result_store.read(ACTIVITY_TABLE), collect_rows(flags_df))
    assert flags_df.filter("is_fraud").isEmpty()


def test_invalid_arguments_and_settings_report_specific_errors(
    capsys, tmp_path, settings
):
    with pytest.raises(SystemExit):
        main(["run", settings, "device_usage", "--cutoff", "2024-02-01"])
    assert "device_usage takes no --cutoff" in capsys.readouterr().err

    with pytest.raises(SystemExit):
        main(["consume", str(tmp_path / "blank.toml")])
    assert "No such file" in capsys.readouterr().err

    (tmp_path / "blank.toml").touch()
    with pytest.raises(SystemExit):
        main(["consume", str(tmp_path / "blank.toml")])
    assert "the settings lack consumer.folder" in capsys.readouterr().err


def test_example_settings_are_valid(spark):
    example = tomllib.loads(
        (Path(__file__).parents[1] / "settings.example.toml").read_text()
    )
    deployment = Deployment(
        spark,
        {name: section for name, section in example.items() if name != "consumer"},
    )
    assert deployment.limits() == DEFAULT_LIMITS
    assert deployment.topic().read_options()["maxOffsetsPerTrigger"] == "1000000"
    assert (
        deployment.inputs()["bank_accounts"]
        == "hdfs:///bank/tables/bank_accounts.parquet"
    )
    assert deployment.inputs()["bank_customers"] == "hdfs:///crm/customers"
    assert Deployment(
        spark, {"limits": {"cooldown_hours": 0.5}}
    ).limits().cooldown == timedelta(minutes=30)


def test_every_job_is_listed_and_documented(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in jobs() if f"`{name}`" not in readme] == []
