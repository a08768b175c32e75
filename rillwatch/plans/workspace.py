"""Scratch space for named queries that write output. The source dataset is never modified."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rillwatch.sources.datasets import table_path
from rillwatch.sources.files import create_scratch_dir
from rillwatch.sources.tables import Table

log = logging.getLogger(__name__)

# Input mapping for jobs that read only the measurement log.
MEASUREMENT_LOG = {"measurements": "measurements"}


class Workspace:
    """A new scratch directory for the outputs of a batch job run on the dataset in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._root = create_scratch_dir(spark, "work")

    def path(self, name: str) -> str:
        """Return the directory path for the output ``name``."""
        return f"{self._root}/{name}"

    def run(
        self,
        job: Callable[..., dict],
        inputs: dict[str, str],
        outputs: Sequence[str],
        **options,
    ) -> "Workspace":
        """Run ``job`` and log its report. ``inputs`` maps job argument names to dataset tables."""
        sources = {
            name: table_path(self.data_dir, table) for name, table in inputs.items()
        }
        sinks = {name: self.path(name) for name in outputs}
        log.info("%s: %s", job.__name__, job(self.spark, **sources, **sinks, **options))
        return self

    def read(self, name: str) -> DataFrame:
        """Read the table that the job wrote to the output ``name``."""
        return Table(self.spark, self.path(name)).read()
