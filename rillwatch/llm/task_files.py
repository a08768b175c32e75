"""Direct file I/O from Spark tasks, in a directory shared by all executors.

Tasks access the directory through Arrow file systems: a mounted path, HDFS or an object store.
"""

import tempfile
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a folder, as Spark resolves it."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(folder))
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(path).toUri().toASCIIString()


def unique_attempt_filename(stem: str, suffix: str) -> str:
    """Return a file name that is unique to this task attempt.

    Tasks return the names of the files they wrote, and Spark keeps the result of only one attempt,
    so partial files left by a lost executor are never read.
    """
    return f"{stem}-{uuid.uuid4().hex}.{suffix}"


def create(folder: str, filename: str) -> pa.NativeFile:
    """Create a file and open it for writing."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(root)
    return filesystem.open_output_stream(
        f"{root}/{filename}", compression=None, buffer_size=1 << 20
    )


def open_file(folder: str, filename: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    return filesystem.open_input_file(f"{root}/{filename}")


def memory_map_table(folder: str, filename: str) -> pa.Table:
    """Memory-map an Arrow file, first copying it to local disk if it is remote."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        return _mapped(f"{root}/{filename}")
    with tempfile.NamedTemporaryFile() as local_copy, open_file(
        folder, filename
    ) as remote_file:
        local_copy.write(remote_file.read_buffer())
        local_copy.flush()
        return _mapped(local_copy.name)


def _mapped(path: str) -> pa.Table:
    with pa.memory_map(path) as file:
        return pa.ipc.open_file(file).read_all()
