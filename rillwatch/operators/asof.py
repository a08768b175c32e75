"""As-of join that matches each event to the latest versions preceding it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rillwatch.operators.ordering import LATEST, partition_ordered_rows


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    values: dict[str, Column],
    keys: Sequence[str] = ("sensor_id",),
    time: str = "ts",
    inclusive: bool = False,
) -> DataFrame:
    """Add each column in ``values`` to every event, using its latest non-null value in ``versions``.

    A version matches if its ``time`` is strictly before the event's, or equal with ``inclusive``.
    Ties are broken by the highest ``seq``. Each column is looked up independently, so a single
    pass handles multiple attributes.

    The two sides are unioned, sorted per key and forward-filled instead of joined, which keeps
    the work linear no matter how many versions a hot key has.
    """

    def tiebreaker(df: DataFrame) -> Column:
        return (col("seq") if "seq" in df.columns else lit(0).cast("long")).alias(
            "_tie"
        )

    event_rows = events.select(
        "*", lit(inclusive).alias("_goes_last"), tiebreaker(events)
    )
    version_rows = versions.select(
        *keys,
        time,
        lit(not inclusive).alias("_goes_last"),
        tiebreaker(versions),
        *[value.alias(name) for name, value in values.items()],
    )
    merged = event_rows.unionByName(version_rows, allowMissingColumns=True)
    ordered = partition_ordered_rows(merged, keys, [time, "_goes_last", "_tie"])
    filled = ordered.running(LATEST, {name: col(name) for name in values}).rows
    return filled.filter(col("_goes_last") == inclusive).select(
        *events.columns, *values
    )
