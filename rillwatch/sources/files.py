"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark supports."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Scratch directories created in the active ``materialize_with_cleanup`` or ``freeing_scratch`` scope.
_intermediate_dirs: ContextVar[list["Folder"]] = ContextVar("scaffolding")


class Folder:
    """A directory on a file system with atomic renames, which streaming checkpoints also require.

    ``write_options`` are passed to Spark's Parquet writer when writing DataFrames.
    """

    def __init__(self, spark: SparkSession, path: str, **write_options):
        self.path = str(path).rstrip("/")
        self._write_options = write_options
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the normalized, fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether a file or directory called ``name`` exists."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entries of this directory or ``subdir``, except those Spark ignores."""
        if not self.has(subdir):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subdir))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._files.listStatus(self._at(""))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text_once(self, name: str, text: str) -> bool:
        """Write a small file atomically. If it exists, leave it unchanged and return False."""
        temp_name = self._draft_name()
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self._reveal(temp_name, name)

    def write_rows_once(self, name: str, df: DataFrame) -> None:
        """Write a Parquet subdirectory atomically, unless an earlier attempt already wrote it."""
        if not self.has(name):
            temp_name = self._draft_name()
            df.write.options(**self._write_options).parquet(f"{self.path}/{temp_name}")
            self._reveal(temp_name, name)

    def discard(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass names they generated and wrote."""
        self._files.delete(self._at(name), True)

    def discard_on_exit(self) -> None:
        """Delete the directory on application exit. Only use on directories the caller created."""
        self._files.deleteOnExit(self._at(""))

    @staticmethod
    def _draft_name() -> str:
        return f"_draft-{uuid.uuid4().hex}"

    def _reveal(self, temp_name: str, name: str) -> bool:
        if self.has(name):
            self.discard(temp_name)
            return False
        self._files.mkdirs(self._at(name).getParent())
        if not self._files.rename(self._at(temp_name), self._at(name)):
            raise OSError(f"could not create {self.path}/{name}")
        return True


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    folder = Folder(
        spark, f"{base_dir.rstrip('/')}/rillwatch-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create()
    folder.discard_on_exit()
    _intermediate_dirs.get([]).append(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in scratch storage to truncate its lineage and survive executor loss."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """Delete the scratch directories created inside the ``with`` block when it exits."""
    token = _intermediate_dirs.set(scratch_dirs := [])
    try:
        yield
    finally:
        _intermediate_dirs.reset(token)
        for folder in scratch_dirs:
            folder.discard("")


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate scratch directories."""
    token = _intermediate_dirs.set(scratch_dirs := [])
    try:
        df = build_df()
    finally:
        _intermediate_dirs.reset(token)
    result = materialize(df)
    for folder in scratch_dirs:
        folder.discard("")
    return result
