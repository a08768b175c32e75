"""Jobs that turn packets and attribute updates into measurements."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from rillwatch import schemas
from rillwatch.functions.grid import DEFAULT_RESOLUTION
from rillwatch.functions.times import ALLOWED_LATENESS, DAY
from rillwatch.operators.attributes import (
    ATTRIBUTE_KEY,
    is_valid_snapshot_entry,
    normalize_ids,
    to_snapshot_entries,
    snapshot_to_updates,
)
from rillwatch.operators.enrichment import (
    apply_attributes,
    parse_update_values,
    enrich_asof,
)
from rillwatch.operators.messages import (
    MEASUREMENT,
    UPDATE,
    accepted,
    is_rejected,
    rejected,
    clear_valid_payloads,
)
from rillwatch.operators.ordering import keys_of_at_most
from rillwatch.operators.packets import inspect_packets, packet_readings
from rillwatch.sources.caching import cached
from rillwatch.sources.datasets import read_messages, read_parquet
from rillwatch.sources.tables import PrimaryKeyTable, Table
from rillwatch.sources.topics import is_heartbeat
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import ArrivalClock
from rillwatch.streaming.enrichment import enrich_immediately, enrich_by_event_time
from rillwatch.streaming.inputs import StreamInput, select_input_records
from rillwatch.streaming.runs import StreamRun


@dataclass(frozen=True)
class ParsingConfig:
    """Site-specific options for parsing messages.

    Sets the grid resolution, how to handle a non-numeric packet field (``stop`` or ``skip``), the
    coordinate order, and whether to lowercase update IDs to match packet IDs.
    """

    resolution: int = DEFAULT_RESOLUTION
    on_bad_field: str = "stop"
    longitude_first: bool = False
    normalize_ids: bool = False

    def inspect(self, packets: DataFrame) -> DataFrame:
        """Parse and validate packets using this configuration."""
        return clear_valid_payloads(inspect_packets(packets, self.on_bad_field))

    def compile(self, updates: DataFrame) -> DataFrame:
        """Parse the values of decoded updates, normalizing their IDs first if configured."""
        normalized = normalize_ids(updates) if self.normalize_ids else updates
        return parse_update_values(normalized, self.resolution, self.longitude_first)


DEFAULT_PARSING_CONFIG = ParsingConfig()


def start_enrichment(
    run: StreamRun,
    *,
    packets: str,
    updates: str,
    measurements: str,
    quarantine: str,
    snapshot: str | None = None,
    conventions: ParsingConfig = DEFAULT_PARSING_CONFIG,
) -> list[StreamingQuery]:
    """Enrich each reading from the packet topic and publish it immediately as a measurement.

    A reading gets its location, cell, type, unit and calibrated value from the updates that
    arrived before it, and is never revised. Invalid messages are quarantined with a reason.
    An optional ``snapshot`` seeds the state on the first start; its entries count as arriving first.
    """

    def process_batch(batch: MicroBatch) -> None:
        packets_df, updates_df = _inspect_batch(batch, conventions)
        clock = ArrivalClock(batch, ["packets"], timedelta(0), run.max_lag)
        count_conditions = {"passed": col("reason").isNull(), "rejected": is_rejected()}
        arrival_horizon = clock.advance(packets_df, count_conditions)

        valid_updates = accepted(updates_df)
        if snapshot and batch.number == 0:
            snapshot_df = read_parquet(
                valid_updates.sparkSession, snapshot, schemas.ATTRIBUTE_SNAPSHOT
            )
            batch.report(
                snapshot_df,
                {"unreadable_entries": count_if(~is_valid_snapshot_entry())},
            )
            valid_updates = valid_updates.unionByName(snapshot_to_updates(snapshot_df))
        with keys_of_at_most(clock.received):
            parsed_updates = conventions.compile(valid_updates)
            joined = enrich_immediately(
                batch, packet_readings(packets_df), parsed_updates, arrival_horizon
            )
        envelope_columns = ("seq", "arrived_at", "source_partition")
        encoded = apply_attributes(joined).select(
            *envelope_columns, MEASUREMENT.payload
        )
        heartbeats = packets_df.filter(is_heartbeat()).select(encoded.columns)
        batch.publish(encoded.unionByName(heartbeats), measurements)
        # Write the quarantine last so that it reuses the cached decoded updates.
        batch.publish(_union_rejected_records(packets_df, updates_df), quarantine)

    inputs = {"packets": StreamInput(packets), "updates": StreamInput(updates)}
    return [run.consume("enrichment", inputs, process_batch)]


def start_settled_enrichment(
    run: StreamRun,
    *,
    readings: str,
    updates: str,
    enriched: str,
    late: str,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Enrich a stream of readings by event time, buffering them to wait for delayed updates.

    Only readings advance the clock, so an idle update stream does not block output. Late rows
    from either input go to a side output.
    """

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.cache(batch.rows)
        clock = ArrivalClock(batch, ["readings"], lateness, run.max_lag)
        horizon = clock.advance(rows, {"late": clock.is_late()})
        batch.publish(rows.filter(clock.is_late()), late)
        on_time = rows.filter(~clock.is_late())
        new_readings = select_input_records(on_time, "readings", schemas.READINGS)
        new_updates = select_input_records(on_time, "updates", schemas.UPDATES)
        batch.publish(
            enrich_by_event_time(batch, new_readings, new_updates, horizon), enriched
        )

    inputs = {
        "readings": StreamInput(readings, schemas.READINGS),
        "updates": StreamInput(updates, schemas.UPDATES),
    }
    return [run.consume("enrichment", inputs, process_batch)]


def backfill_measurements(
    spark: SparkSession,
    *,
    packets: str,
    updates: str,
    measurements: str,
    quarantine: str,
    conventions: ParsingConfig = DEFAULT_PARSING_CONFIG,
) -> dict[str, int]:
    """Reprocess stored packets and updates into a measurements table partitioned by date.

    Each reading is joined to the attributes as of its event time, however late they arrived.
    Invalid messages go to the quarantine table with a reason. A rerun overwrites both tables.
    """
    packets_df = conventions.inspect(read_messages(spark, packets))
    updates_df = UPDATE.inspect(read_messages(spark, updates))
    with cached(packets_df), cached(updates_df):
        quarantined = Table(spark, quarantine).replace(
            _union_rejected_records(packets_df, updates_df)
        )
        parsed_updates = conventions.compile(accepted(updates_df))
        enriched = apply_attributes(
            enrich_asof(packet_readings(packets_df).drop("format"), parsed_updates)
        )
        measurements_df = Table(spark, measurements, period=DAY).replace(enriched)
    return {"measurements": measurements_df.count(), "rejected": quarantined.count()}


def refresh_snapshot(
    spark: SparkSession, *, updates: str, snapshot: str, initial: str | None = None
) -> dict[str, int]:
    """Upsert a stored update log into the attribute snapshot used for warm starts.

    A new snapshot starts empty, or is seeded from the Parquet data at ``initial``.
    """
    table = PrimaryKeyTable(spark, snapshot, ATTRIBUTE_KEY)
    if initial and not table.exists():
        table.replace(read_parquet(spark, initial, schemas.ATTRIBUTE_SNAPSHOT))
    table.upsert(to_snapshot_entries(read_parquet(spark, updates, schemas.UPDATES)))
    return {"entries": table.read().count()}


def _inspect_batch(
    batch: MicroBatch, conventions: ParsingConfig
) -> tuple[DataFrame, DataFrame]:
    """Parse and validate a batch's packets and updates with a single scan of the input.

    Update payloads bypass the packet parser in a separate column and are decoded from its cached
    output.
    """
    is_packet = col("input") == "packets"
    payload = col("payload")
    payload_columns = {
        "payload": when(is_packet, payload),
        "update": when(~is_packet, payload),
    }
    combined = batch.cache(conventions.inspect(batch.rows.withColumns(payload_columns)))
    updates = select_input_records(
        combined.withColumn("payload", col("update")), "updates"
    )
    return combined.filter(is_packet), batch.cache(
        clear_valid_payloads(UPDATE.inspect(updates))
    )


def _union_rejected_records(packets: DataFrame, updates: DataFrame) -> DataFrame:
    rejected_packets = rejected(packets).withColumn("source", lit("packets"))
    return rejected_packets.unionByName(
        rejected(updates).withColumn("source", lit("updates"))
    )
