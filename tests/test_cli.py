"""Tests that the CLI dispatches to each job with the given options."""

import json

import pytest

from rillwatch import cli
from rillwatch.functions.times import MINUTE
from rillwatch.operators.neighborhood import AlertRule, find_alerts
from rillwatch.sources.datasets import load, table_path
from rillwatch.sources.topics import FolderTopic
from tests.support.data import assert_same_rows, to_epoch_millis, collect_rows


@pytest.mark.parametrize("command", [*cli.STREAMING_JOBS, *cli.BATCH_JOBS])
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert ("--checkpoint" in capsys.readouterr().out) == (
        command in cli.STREAMING_JOBS
    )


def test_backfill_applies_rule_options_and_is_idempotent(
    spark, awkward, tmp_path, capsys
):
    path_args = [
        "--measurements",
        table_path(awkward, "measurements"),
        "--alerts",
        str(tmp_path),
    ]
    for _ in range(2):
        cli.main(
            [
                "backfill-alerts",
                *path_args,
                "--weight=0.3",
                "--threshold=20",
                "--within=300",
            ]
        )
    rule = AlertRule(weight=0.3, threshold=20, within=5 * MINUTE)
    expected = collect_rows(find_alerts(load(spark, awkward, "measurements"), rule))
    report = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert report["alerts"] == len(expected) > 0 and report["unusable"] > 0

    lines = spark.read.text(report["json_folders"]).collect()
    key_to_column = {"n": "sensor_id", "v": "value", "min": "lower", "max": "upper"}
    expected_json = [
        {
            "t": to_epoch_millis(row["ts"]),
            **{k: row[c] for k, c in key_to_column.items()},
        }
        for row in expected
    ]
    assert_same_rows([json.loads(line.value) for line in lines], expected_json)

    cli.main(["list-superseded", f"--folder={tmp_path}"])
    superseded = json.loads(capsys.readouterr().out)["folders"]
    assert len(superseded) == 2 and not set(superseded) & set(report["json_folders"])


def test_streaming_job_runs_with_once_flag(spark, awkward, tmp_path):
    alerts_df = load(spark, awkward, "alert_messages")
    FolderTopic(f"{tmp_path}/source").publish(alerts_df, "all")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("source", "copy", "checkpoint")
    ]
    cli.main(["copy", *path_args, "--once"])
    assert_same_rows(
        FolderTopic(f"{tmp_path}/copy").read(spark), collect_rows(alerts_df)
    )


def test_named_query_writes_plain_parquet(spark, awkward, tmp_path, capsys):
    cli.main(
        [
            "query",
            "--name=fleet_status",
            f"--data-dir={awkward}",
            f"--output={tmp_path}",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert spark.read.parquet(*report["folders"]).count() == report["rows"] > 0
    with pytest.raises(ValueError, match="fleet_status"):
        cli.main(
            ["query", "--name=fleet", f"--data-dir={awkward}", f"--output={tmp_path}"]
        )
