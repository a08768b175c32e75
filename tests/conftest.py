"""Shared pytest fixtures: the Spark session and the test datasets."""

import os
from pathlib import Path

import pytest

from rillwatch.operators.ordering import SLICE_ROWS_CONFIG_KEY
from rillwatch.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.data import setting, write_dataset
from tests.support.deployments import JobHarness

# The suite runs thousands of tiny queries, dominated by memory allocation and checksum file I/O.
TINY_QUERY_OPTIONS = (
    "--conf spark.buffer.pageSize=256k"
    " --conf spark.hadoop.fs.file.impl=org.apache.hadoop.fs.RawLocalFileSystem"
    " --conf spark.sql.streaming.checkpoint.fileChecksum.enabled=false"
    " --conf spark.sql.ui.explainMode=simple"
    " pyspark-shell"
)
JVM_HEAP_OPTIONS = "-Xms1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with an unusual UTC offset to expose any use of local time."""
    os.environ.setdefault("PYSPARK_SUBMIT_ARGS", TINY_QUERY_OPTIONS)
    os.environ.setdefault("SPARK_SUBMIT_OPTS", JVM_HEAP_OPTIONS)
    session = build_session("rillwatch-tests", local_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def fleet():
    """Return the path to a dataset with realistic size and data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write a small edge-case dataset with ties, nulls, clock skew and one hot sensor key."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def site(spark, tmp_path):
    """Return a harness with the directories for one streaming job."""
    return JobHarness(spark, tmp_path)


@pytest.fixture
def small_slices(spark):
    """Lower the slice size so that keys with a few dozen rows are split across tasks."""
    with setting(spark, SLICE_ROWS_CONFIG_KEY, 25):
        yield


@pytest.fixture(params=["fleet", "awkward"])
def data_dir(request):
    """Parametrize over the realistic dataset and the edge-case dataset with hot keys sliced."""
    if request.param == "awkward":
        request.getfixturevalue("small_slices")
    return request.getfixturevalue(request.param)
