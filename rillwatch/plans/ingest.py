"""Queries that read and write the JSON topics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, when

from rillwatch.jobs import transport
from rillwatch.operators import messages, packets
from rillwatch.operators.archive import with_severity
from rillwatch.plans.workspace import Workspace
from rillwatch.sources.datasets import load
from rillwatch.sources.topics import FolderTopic


def parse_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw packets in all three device formats into readings."""
    inspected_df = packets.inspect_packets(load(spark, data_dir, "raw_packets"))
    return packets.packet_readings(inspected_df).drop("arrived_at")


def rejected_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined packets that could not be fully parsed, for troubleshooting."""
    workspace = Workspace(spark, data_dir)
    workspace.run(
        transport.quarantine_packets, {"packets": "raw_packets"}, ["quarantine"]
    )
    return workspace.read("quarantine").drop("arrived_at")


def ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise packet ingestion by hour and format."""
    return packets.summarize_ingest_health(load(spark, data_dir, "raw_packets"))


def packet_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types to detect typos and firmware changes."""
    return packets.profile_payload_keys(load(spark, data_dir, "raw_packets"))


def decode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid update messages into typed rows."""
    return _decode_messages(spark, data_dir, "update")


def decode_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid measurement messages into typed rows, with defaults for missing fields."""
    return _decode_messages(spark, data_dir, "measurement")


def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid alert messages into typed rows."""
    return _decode_messages(spark, data_dir, "alert")


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undecodable update, measurement and alert messages with their rejection reasons."""
    rejected_dfs = [
        messages.rejected(
            transport.MESSAGE_FORMATS[kind].inspect(
                load(spark, data_dir, f"{kind}_messages")
            )
        ).select(lit(kind).alias("kind"), "seq", "payload", "reason")
        for kind in ("update", "measurement", "alert")
    ]
    return reduce(DataFrame.unionByName, rejected_dfs)


def normalize_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise update timestamps to a single unit, regardless of the producer's unit."""
    return messages.normalize_update_times(load(spark, data_dir, "update_messages"))


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's severity (distance from its band) and its archive message."""
    alerts_df = messages.ALERT.decode(load(spark, data_dir, "alert_messages"))
    return with_severity(alerts_df).select(
        "seq", "sensor_id", "ts", "severity", "message"
    )


def recover_legacy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish legacy-format alerts as JSON and read them back."""
    workspace = Workspace(spark, data_dir)
    workspace.run(
        transport.republish_legacy_alerts, {"messages": "alert_messages"}, ["alerts"]
    )
    return messages.ALERT.decode(
        FolderTopic(workspace.path("alerts")).read(spark)
    ).drop("arrived_at")


def export_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every record as a JSON message, then parse its ID, timestamp and value back out."""
    inputs = {
        "measurements": "measurements",
        "updates": "attribute_updates",
        "readings": "readings",
        "alerts": "alert_messages",
    }
    workspace = Workspace(spark, data_dir).run(
        transport.export_messages, inputs, ["output"]
    )
    message_dfs = [
        workspace.read(f"output/messages/{kind}").withColumn("kind", lit(kind))
        for kind in transport.MESSAGE_FORMATS
    ]
    numeric_value = when(col("kind") != "update", col("json.v").try_cast("double"))
    return (
        reduce(DataFrame.unionByName, message_dfs)
        .withColumn("json", from_json("payload", "n string, t long, v string"))
        .select(
            "kind",
            "seq",
            "payload",
            "json.n",
            "json.t",
            numeric_value.alias("v_number"),
        )
    )


def _decode_messages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    inputs = {"messages": f"{kind}_messages"}
    workspace.run(transport.decode_dump, inputs, ["log", "quarantine"], kind=kind)
    return workspace.read("log").drop("arrived_at")
