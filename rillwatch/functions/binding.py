"""Helpers for evaluating an expensive expression once and reusing the result.

A column expression is a tree that the optimizer inlines at every reference.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding ``value`` to a lambda variable so it is evaluated once."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, which must be selected as its own column.

    Filters on that column cannot be pushed below the generator, so they do not re-evaluate it.
    """
    return explode_outer(array(value))
