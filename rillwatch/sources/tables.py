"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are committed. Instead,
every write here goes to a new subdirectory, and a numbered manifest then lists the table's *parts*:
subdirectories, or individual files within them. A job that fails midway leaves the previous version
intact, and a job can read the table it is overwriting. Each table supports one writer at a time.
"""

import json
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)
from pyspark.sql.types import StructType

from rillwatch.functions.times import floor_time, utc_date
from rillwatch.sources.caching import cached
from rillwatch.sources.files import Folder

# How long a running writer retains its own superseded data, so that slow readers can finish.
RETENTION = timedelta(hours=1)
# A running writer compacts the directories it has written each time it adds this many.
MERGE_AFTER_FOLDERS = 64
# A batch's timestamps are bucketed by RANGE_STEP and pushed down as at most MAX_RANGES range filters.
RANGE_STEP = timedelta(minutes=5)
MAX_RANGES = 16

_DATE_PARTITION_COLUMN = "ts_date"

# Minimum and maximum timestamp, in epoch microseconds.
Bounds = tuple[int, int]


class Table:
    """A table at ``path``. If ``period`` is set, each date partition holds one period of ``ts``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: timedelta | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.period = period
        self.file_format = file_format
        self._root = Folder(spark, path)
        self._versions = Folder(spark, f"{path}/_versions")
        self._newest = 0
        self._own_parts: set[str] = set()
        self._expiries: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._current()["number"] > 0

    def create(self, schema: StructType, fresh: bool = False) -> None:
        """Create an empty table if none exists. If ``fresh`` is set, drop any existing one first."""
        if fresh or not self.exists():
            self._check_folder()
            self._commit(self._current(), schema, [])

    def folders(self) -> list[str]:
        """Return the current version's directories and files, for tools that read them directly."""
        return [f"{self._root.path}/{part}" for part in self._current()["parts"]]

    def superseded(self) -> list[str]:
        """Return the unreferenced ``data-*`` directories. One may belong to a write in progress."""
        active_dirs = {part.partition("/")[0] for part in self._current()["parts"]}
        data_dirs = [name for name in self._root.names() if name.startswith("data-")]
        return [
            f"{self._root.path}/{name}" for name in data_dirs if name not in active_dirs
        ]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version, using the stored schema unless ``schema`` is given."""
        version = self._current()
        if version["schema"] is None:
            raise FileNotFoundError(f"there is no table in {self._root.path}")
        return self._read_parts(
            version["parts"], schema or StructType.fromJson(version["schema"])
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written data."""
        self._commit(self._current(), rows.schema, self._write(rows))
        return self.read()

    def _current(self) -> dict:
        """Return the latest manifest. The directory is listed only until a version is known."""
        number = self._newest or int(
            max(self._versions.names(), default="0").split(".")[0]
        )
        while self._versions.has(_version_file_name(number + 1)):
            number += 1
        self._newest = number
        if not number:
            return {"number": 0, "schema": None, "parts": [], "bounds": {}}
        return {"bounds": {}} | json.loads(
            self._versions.read_text(_version_file_name(number))
        )

    def _check_folder(self) -> None:
        if not self.exists() and not all(
            name.startswith("data-") for name in self._root.names()
        ):
            raise FileExistsError(
                f"a new table would hide the other files in {self._root.path}"
            )

    def _read_parts(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, schema)
        paths = [f"{self._root.path}/{part}" for part in parts]
        return self.spark.read.schema(schema).format(self.file_format).load(paths)

    def _date(self) -> Column:
        return utc_date(floor_time("ts", self.period)).cast("string")

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", _DATE_PARTITION_COLUMN) if self.period else rows

    def _write(self, rows: DataFrame) -> list[str]:
        self._check_folder()
        name = f"data-{uuid.uuid4().hex}"
        path = f"{self._root.path}/{name}"
        if self.period:
            partitioned_df = self._arrange(
                rows.withColumn(_DATE_PARTITION_COLUMN, self._date())
            )
            partitioned_df.write.format(self.file_format).partitionBy(
                _DATE_PARTITION_COLUMN
            ).save(path)
            parts = [f"{name}/{date}" for date in self._root.names(name)]
        else:
            self._arrange(rows).write.format(self.file_format).save(path)
            parts = [name]
        self._own_parts.update(parts)
        return parts

    def _commit(
        self,
        previous: dict,
        schema: StructType,
        parts: list[str],
        bounds: dict | None = None,
    ) -> None:
        number = previous["number"] + 1
        folders = set(map(_get_partition_dir, parts))
        known_bounds = previous["bounds"] | (bounds or {})
        version = {"number": number, "schema": schema.jsonValue(), "parts": parts}
        version["bounds"] = {
            folder: known_bounds[folder] for folder in folders if folder in known_bounds
        }
        if not self._versions.write_text_once(
            _version_file_name(number), json.dumps(version)
        ):
            raise RuntimeError(
                f"another writer changed {self._root.path}; run the job again"
            )
        self._expire(self._own_parts - folders)

    def _expire(self, superseded: set[str]) -> None:
        now = time.monotonic()
        for part in superseded:
            if self._expiries.setdefault(part, now + RETENTION.total_seconds()) < now:
                self._root.discard(part)
                self._own_parts.remove(part)
                del self._expiries[part]


class PrimaryKeyTable(Table):
    """A table with one row per ``key``, sorted by key with ``ts`` descending.

    Rows passed to :meth:`insert_absent` and :meth:`upsert` must match the table's schema and have
    unique, non-null keys. If the key includes the ``time`` column, min/max timestamps are tracked
    per directory, and both methods skip directories and rows outside the input's time ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        period: timedelta | None = None,
        time: str = "ts",
    ):
        super().__init__(spark, path, period)
        self.key = list(key)
        self._time = time if time in key else None
        self._unmerged: set[str] = set()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written data."""
        version = self._current() | {"parts": []}
        new_parts = self._write(rows)
        stored_df = self._read_parts(new_parts, rows.schema)
        time_buckets = self._occupied(stored_df)
        self._exchange(
            version, rows.schema, [], new_parts if time_buckets else [], time_buckets
        )
        return stored_df

    def insert_absent(self, rows: DataFrame) -> None:
        """Insert the rows whose key is not yet in the table. Existing rows are never updated."""
        version = self._current()
        if not version["parts"]:
            self.replace(rows)
            return
        with cached(rows):
            time_buckets = self._occupied(rows)
            if not time_buckets:
                return
            stored_df = self._read_near(version, time_buckets, rows.schema)
            # Semi-join first so a small batch can be broadcast without shuffling the stored keys.
            existing_keys = stored_df.select(self.key).join(rows, self.key, "left_semi")
            new_parts = self._write(
                rows.join(existing_keys, self.key, "left_anti").select(rows.columns)
            )
        self._exchange(version, rows.schema, [], new_parts, time_buckets)
        self._merge_when_many(new_parts)

    def upsert(self, rows: DataFrame, deletes: DataFrame | None = None) -> int:
        """Insert or update ``rows`` by key and return the number of rows upserted.

        Keys in ``deletes`` are deleted in the same commit, unless they also appear in ``rows``.
        Only files that contain an updated or deleted row are rewritten.
        """
        version = self._current()
        changes = rows.withColumn("_stays", lit(True))
        if deletes is not None:
            changes = changes.unionByName(
                deletes.select(self.key), allowMissingColumns=True
            )
        with cached(changes):
            time_buckets = self._occupied(changes, count("_stays").alias("given"))
            if not time_buckets:
                self.create(rows.schema)
                return 0
            affected_files = self._files_holding(
                changes, version, time_buckets, rows.schema
            )
            unchanged_df = self._read_parts(affected_files, rows.schema).join(
                changes, self.key, "left_anti"
            )
            new_parts = self._write(
                changes.filter("_stays").drop("_stays").unionByName(unchanged_df)
            )
        self._exchange(version, rows.schema, affected_files, new_parts, time_buckets)
        self._merge_when_many(new_parts)
        return sum(bucket.given for bucket in time_buckets)

    def near(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows that are scanned, after pruning, to look up keys in ``rows``."""
        return self._read_near(self._current(), self._occupied(rows), rows.schema)

    def compact(self, candidates: set[str] | None = None) -> int:
        """Compact directories that share a partition date and return how many were merged.

        If ``candidates`` is given, only those directories are considered.
        """
        version = self._current()
        folders = {
            f
            for f in map(_get_partition_dir, version["parts"])
            if candidates is None or f in candidates
        }
        counts_by_date = Counter(map(_get_partition_date, folders))
        fragmented_dirs = {
            folder
            for folder in folders
            if counts_by_date[_get_partition_date(folder)] > 1
        }
        if parts := [
            part
            for part in version["parts"]
            if _get_partition_dir(part) in fragmented_dirs
        ]:
            schema = StructType.fromJson(version["schema"])
            self._exchange(
                version, schema, parts, self._write(self._read_parts(parts, schema)), []
            )
        return len(fragmented_dirs)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        sort_cols = [desc(name) if name == "ts" else asc(name) for name in self.key]
        if self.period:
            sort_cols.insert(0, asc(_DATE_PARTITION_COLUMN))
        return rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)

    def _merge_when_many(self, new_parts: list[str]) -> None:
        self._unmerged.update(new_parts)
        if len(self._unmerged) >= MERGE_AFTER_FOLDERS:
            self.compact(self._unmerged)
            self._unmerged.clear()

    def _occupied(self, rows: DataFrame, *extra_aggs: Column) -> list[Row]:
        """Collect the ``date`` and the ``low`` and ``high`` timestamps of each non-empty bucket.

        The result size is bounded by the time span of the data rather than its row count.
        """
        time_col = col(self._time) if self._time else timestamp_seconds(lit(0))
        date_col = (self._date() if self.period else lit("")).alias("date")
        min_max_aggs = [
            F.min(unix_micros(time_col)).alias("low"),
            F.max(unix_micros(time_col)).alias("high"),
        ]
        return (
            rows.groupBy(date_col, floor_time(time_col, RANGE_STEP))
            .agg(*min_max_aggs, *extra_aggs)
            .collect()
        )

    def _parts_near(
        self, version: dict, time_buckets: list[Row]
    ) -> tuple[list[str], list[Bounds]]:
        dates = {bucket.date for bucket in time_buckets}
        ranges = _coalesce_ranges(
            sorted((bucket.low, bucket.high) for bucket in time_buckets)
        )

        def overlaps_ranges(part: str) -> bool:
            part_min, part_max = version["bounds"].get(
                _get_partition_dir(part), ranges[0]
            )
            return any(low <= part_max and part_min <= high for low, high in ranges)

        return [
            p
            for p in version["parts"]
            if _get_partition_date(p) in dates and overlaps_ranges(p)
        ], ranges

    def _read_near(
        self, version: dict, time_buckets: list[Row], schema: StructType
    ) -> DataFrame:
        parts, ranges = self._parts_near(version, time_buckets)
        stored_df = self._read_parts(parts, schema)
        if not (self._time and parts):
            return stored_df
        timestamp_ranges = (
            [timestamp_micros(lit(micros)) for micros in bounds] for bounds in ranges
        )
        return stored_df.filter(
            reduce(or_, [col(self._time).between(*pair) for pair in timestamp_ranges])
        )

    def _files_holding(
        self,
        keys: DataFrame,
        version: dict,
        time_buckets: list[Row],
        schema: StructType,
    ) -> list[str]:
        if not self._parts_near(version, time_buckets)[0]:
            return []
        relative_path = regexp_extract(
            "_metadata.file_path", r".*/(data-[0-9a-f]{32}/.+)$", 1
        )
        stored_df = self._read_near(version, time_buckets, schema).select(
            *self.key, relative_path.alias("_file")
        )
        matched_files = (
            stored_df.join(keys, self.key, "left_semi").select("_file").distinct()
        )
        return [name for (name,) in matched_files.collect()]

    def _exchange(
        self,
        version: dict,
        schema: StructType,
        old: list[str],
        new: list[str],
        time_buckets: list[Row],
    ) -> None:
        """Commit a version that replaces the ``old`` parts with the ``new`` directories.

        Their time bounds are derived from those of the ``old`` parts and from ``time_buckets``.
        """
        removed_parts, retained_parts = set(old), []
        partially_rewritten_dirs = set(map(_get_partition_dir, old)) - removed_parts
        for part in version["parts"]:
            files = (
                [f"{part}/{n}" for n in self._root.names(part)]
                if part in partially_rewritten_dirs
                else [part]
            )
            retained_parts += [file for file in files if file not in removed_parts]

        ranges_by_date = defaultdict(list)
        for bucket in time_buckets:
            ranges_by_date[bucket.date].append((bucket.low, bucket.high))
        for part in old:
            ranges_by_date[_get_partition_date(part)].append(
                version["bounds"].get(_get_partition_dir(part))
            )
        bounded_dirs = [
            folder
            for folder in new
            if all(ranges_by_date[_get_partition_date(folder)] or [None])
        ]
        bounds = {
            folder: _get_overall_bounds(ranges_by_date[_get_partition_date(folder)])
            for folder in bounded_dirs
        }
        self._commit(version, schema, retained_parts + new, bounds)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _get_partition_date(part: str) -> str:
    return _get_partition_dir(part).partition("=")[2]


def _get_partition_dir(part: str) -> str:
    return part.partition("/part-")[0]


def _get_overall_bounds(ranges: Sequence[Bounds]) -> Bounds:
    return min(low for low, _ in ranges), max(high for _, high in ranges)


def _coalesce_ranges(ranges: list[Bounds]) -> list[Bounds]:
    """Merge sorted ranges into at most ``MAX_RANGES``, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(ranges)]
    return [
        _get_overall_bounds(ranges[start:end]) for start, end in pairwise(split_points)
    ]
