"""Chronological train/test split used by all backtests: train on earlier rows, test on later ones."""

from pyspark.sql import Column
from pyspark.sql.functions import col

TRAINING_PERCENT = 70


def is_training() -> Column:
    """Return whether a row is in its key's training split, based on ``position`` and ``size``."""
    return col("position") * 100 <= col("size") * TRAINING_PERCENT
