"""Helpers for publishing input to streaming jobs and running them in tests."""

import json

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rillwatch import schemas
from rillwatch.sources.tables import Table
from rillwatch.sources.topics import FolderTopic
from rillwatch.streaming.runs import StreamRun, await_all
from tests.support.data import at


class JobHarness:
    """Manage one job's directories, with helpers to publish input, run it and read its output."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        self.run = StreamRun(spark, f"{folder}/checkpoint")

    def paths(self, *names):
        return {name: f"{self.folder}/{name}" for name in names}

    def log(self, topic, schema, *records, partition=None):
        """Publish records whose first field is the arrival time, in seconds since the test start."""
        rows = [
            (self.sent + i, at(arrival), *fields)
            for i, (arrival, *fields) in enumerate(records)
        ]
        self.sent += len(rows)
        df = self.spark.createDataFrame(rows, schema).coalesce(1)
        if partition is not None:
            df = df.withColumn("source_partition", lit(partition).cast("long"))
        FolderTopic(f"{self.folder}/{topic}").publish(df, f"segment-{self.sent}")

    def send(self, topic, *messages, partition=None):
        records = [(arrival, json.dumps(payload)) for arrival, payload in messages]
        self.log(topic, schemas.MESSAGES, *records, partition=partition)

    def measure(self, *points, partition=None):
        default_values = (1.0, "1,2", "level", "cm", 1.0, 1)
        rows = [
            (arrival, sensor_id, at(event_time), *default_values)
            for arrival, sensor_id, event_time in points
        ]
        self.log("measurements", schemas.MEASUREMENTS, *rows, partition=partition)

    def process(self, job, *path_names, **options):
        queries = job(self.run, **self.paths(*path_names), **options)
        await_all(queries)
        return queries

    def read(self, name):
        return self.spark.read.option("recursiveFileLookup", True).parquet(
            f"{self.folder}/{name}"
        )

    def table(self, name):
        return Table(self.spark, f"{self.folder}/{name}").read()

    def total(self, query, counter):
        return (
            self.run.counters(query, f"{counter} long").agg(F.sum(counter)).first()[0]
        )


def packet(seconds, value):
    return seconds, {"n": "a", "t": int(at(seconds).timestamp()), "v": value}


def update(seconds, unit):
    return seconds, {
        "n": "a",
        "t": int(at(seconds).timestamp()),
        "p": "unit",
        "v": unit,
    }


def measurement(seconds, value, late_by=0):
    return seconds + late_by, {
        "n": "a",
        "t": int(at(seconds).timestamp() * 1000),
        "v": value,
    }
