"""Run a job, or run a named query on a dataset directory.

A topic is a directory or kafka://host:port/name. Jobs that require typed rows automatically decode
Kafka topics and directories specified as messages:<folder>. Durations are in seconds.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from rillwatch.jobs import (
    alerting,
    archiving,
    enrichment,
    modeling,
    monitoring,
    platform,
    transport,
)
from rillwatch.plans.catalog import find_query
from rillwatch.session import build_session
from rillwatch.sources.files import Folder
from rillwatch.sources.tables import Table
from rillwatch.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    create_heartbeats,
    open_topic,
)
from rillwatch.streaming.runs import (
    MAX_BATCH_BYTES,
    MAX_LAG,
    StreamRun,
    await_all,
    list_superseded_state_dirs,
)


def run_query(spark: SparkSession, *, name: str, data_dir: str, output: str) -> dict:
    """Run a named query on a dataset directory and write the result to a table."""
    table = Table(spark, output)
    result_df = table.replace(find_query(name)(spark, data_dir))
    return {"rows": result_df.count(), "folders": table.folders()}


def close_topic(spark: SparkSession, *, folder: str) -> dict:
    """Permanently close a file-based topic so that its consumers flush their buffered rows."""
    FolderTopic(folder).close(spark)
    return {"closed": folder}


def send_heartbeat(spark: SparkSession, *, topic: str, partitions: int = 1) -> dict:
    """Publish heartbeats marking an idle topic's partitions as complete up to the current time."""
    now_micros = time.time_ns() // 1000
    open_topic(topic).publish(
        create_heartbeats(spark, now_micros, partitions), f"heartbeat-{now_micros}"
    )
    return {"sent": partitions}


def list_superseded(spark: SparkSession, *, folder: str) -> dict:
    """Recursively list old table versions and merged state directories that are no longer read.

    Jobs never delete the output of earlier runs. Stop a table's writer before deleting its
    directories.
    """
    directory = Folder(spark, folder)
    if directory.has("_versions"):
        return {"folders": Table(spark, folder).superseded()}
    if directory.has("producer"):
        return {"folders": list_superseded_state_dirs(spark, folder)}
    subdir_reports = (
        list_superseded(spark, folder=f"{directory.path}/{name}")
        for name in directory.subfolders()
    )
    return {
        "folders": [path for report in subdir_reports for path in report["folders"]]
    }


# Each command derives its options from the function's keyword arguments and its help text from
# the docstring.
STREAMING_JOBS = {
    "platform": platform.start_platform,
    "enrich": enrichment.start_enrichment,
    "enrich-settled": enrichment.start_settled_enrichment,
    "alert": alerting.start_neighborhood_alerts,
    "average": alerting.start_moving_averages,
    "forecast": alerting.start_forecast_alerts,
    "episodes": alerting.start_alert_episodes,
    "follow-up": alerting.start_alert_followups,
    "archive": archiving.start_archiving,
    "passthrough": archiving.start_passthrough,
    "watch-workers": monitoring.start_worker_watch,
    "watch-silences": monitoring.start_silence_watch,
    "cell-windows": monitoring.start_cell_windows,
    "current-values": monitoring.start_current_values,
    "arrival-delays": monitoring.start_arrival_delays,
    "copy": transport.start_copy,
    "decode": transport.start_decoding,
    "intake": transport.start_partitioned_intake,
    "relay": transport.start_relay,
    "log-once": transport.start_logging_once,
    "update-sql": transport.start_update_sql,
    "deduplicate": transport.start_deduplication,
    "tap": transport.start_tap,
}
BATCH_JOBS = {
    "backfill-measurements": enrichment.backfill_measurements,
    "backfill-alerts": alerting.backfill_alerts,
    "refresh-snapshot": enrichment.refresh_snapshot,
    "import-archive": archiving.import_archive,
    "rebuild-archive": archiving.rebuild_archive,
    "upsert-measurements": archiving.upsert_measurements,
    "recalibrate-archive": archiving.recalibrate_archive,
    "compact-archive": archiving.compact_archive,
    "dashboard": monitoring.build_dashboard,
    "fault-report": monitoring.report_fault_tests,
    "rollup": monitoring.build_rollup,
    "sketch-sensors": monitoring.sketch_sensors,
    "backtest-forecasts": modeling.backtest_forecasts,
    "learn-bands": modeling.learn_alert_bands,
    "impute": modeling.impute_gaps,
    "cluster-profiles": modeling.cluster_profiles,
    "predict-escalation": modeling.predict_escalation,
    "decode-dump": transport.decode_dump,
    "quarantine-packets": transport.quarantine_packets,
    "export": transport.export_messages,
    "recover-alerts": transport.republish_legacy_alerts,
    "close-topic": close_topic,
    "heartbeat": send_heartbeat,
    "list-superseded": list_superseded,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Batch jobs print their report as a single line of JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rillwatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"rillwatch {args.command}"
    )
    if args.command in BATCH_JOBS:
        job = BATCH_JOBS[args.command]
        print(json.dumps(job(spark, **_get_option_values(job, args))))
    else:
        job = STREAMING_JOBS[args.command]
        trigger = None if args.once else args.trigger
        limits = {"max_batch_bytes": args.max_batch_bytes, "max_lag": args.max_lag}
        run = StreamRun(spark, args.checkpoint, args.start, trigger, **limits)
        await_all(job(run, **_get_option_values(job, args)))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="rillwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in {**STREAMING_JOBS, **BATCH_JOBS}.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.split("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job)
        if name in STREAMING_JOBS:
            group = subparser.add_argument_group("streaming")
            group.add_argument(
                "--checkpoint", required=True, help="folder to resume from"
            )
            group.add_argument(
                "--start", choices=(EARLIEST, LATEST), help="for the first start"
            )
            group.add_argument(
                "--trigger", type=seconds, default="30", help="between batches"
            )
            group.add_argument(
                "--once", action="store_true", help="process what is there and end"
            )
            group.add_argument("--max-batch-bytes", type=int, default=MAX_BATCH_BYTES)
            group.add_argument(
                "--max-lag", type=seconds, default=MAX_LAG, help="of silence"
            )
    return parser


def seconds(text: str) -> timedelta:
    """Parse a command-line duration given in seconds."""
    return timedelta(seconds=float(text))


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = list(inspect.signature(target).parameters.values())
    return parameters if dataclasses.is_dataclass(target) else parameters[1:]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        flag = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        converter = {int: int, float: float, timedelta: seconds}.get(param_type, str)
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True)
        else:
            default = parameter.default
            default_label = (
                f"{default.total_seconds():g} seconds"
                if param_type is timedelta
                else default
            )
            parser.add_argument(
                flag, type=converter, default=default, help=f"default: {default_label}"
            )


def _get_option_values(target: Callable, args: argparse.Namespace) -> dict:
    def get_value(parameter: inspect.Parameter):
        if dataclasses.is_dataclass(parameter.annotation):
            return parameter.annotation(
                **_get_option_values(parameter.annotation, args)
            )
        return getattr(args, parameter.name)

    return {
        parameter.name: get_value(parameter)
        for parameter in _get_cli_parameters(target)
    }
