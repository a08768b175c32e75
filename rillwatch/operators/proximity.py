"""Radius-based spatial operations that span grid cell boundaries.

Sites (distinct sensor positions) are bucketed into small cubic *tiles* on the unit sphere. Tiles
are joined on a coarser grid, so geometry alone bounds the join fan-out per tile. Tile pairs that
are entirely within the radius use pre-aggregated totals. Individual sites are compared only for
tile pairs that straddle the radius, which avoids a self-join on dense clusters of sensors. Dense
straddling pairs are subdivided until the number of site comparisons is small.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from rillwatch.functions.binding import with_pushdown_barrier
from rillwatch.functions.geo import (
    chord_length,
    distance_metres,
    parse_location,
    unit_vector,
)
from rillwatch.functions.times import HOUR, floor_time, shift_time
from rillwatch.operators.components import connected_components
from rillwatch.operators.joins import join_summary
from rillwatch.operators.neighborhood import (
    DEFAULT_RULE,
    AlertRule,
    compute_deviations,
    is_usable,
)
from rillwatch.operators.ordering import SUM, partition_ordered_rows
from rillwatch.operators.writes import first_write_wins
from rillwatch.sources.files import materialize

TILES_PER_RADIUS = 4
# Tile pairs that straddle the radius are subdivided while they exceed this many site pairs.
MAX_SITE_PAIRS = 4_096
# At this subdivision depth a tile is about as small as the margin below.
MAX_SUBDIVISIONS = 18

_AXES = range(3)
# Bounding boxes within this relative tolerance of the radius fall back to the exact distance
# check, so rounding errors cannot affect the result.
_MARGIN = 1e-6


def compute_surrounding_means(
    measurements: DataFrame, metres: float = 500.0
) -> DataFrame:
    """Return each sensor's hourly mean and the mean of other same-type sensors within ``metres``.

    A sensor's position for an hour comes from its latest measurement with a valid location.
    """
    layer = ["type", "hour_start"]
    sensors = materialize(
        _located(measurements.filter(is_usable() & col("type").isNotNull()))
        .groupBy(*layer, "sensor_id")
        .agg(
            avg("raw_value").alias("own_mean"),
            max_by("position", struct("ts", "seq")).alias("position"),
        )
        .withColumn("tile", _tile_key(layer, metres))
    )
    sites = materialize(
        sensors.withColumns({"sensors": lit(1), "total": col("own_mean")})
        .groupBy(*layer, "tile", "position")
        .agg(*_sum_aggregates())
    )
    partial_sums = reduce(DataFrame.unionByName, _cross_tile_sums(sites, layer, metres))
    cross_tile = partial_sums.groupBy(
        *[col("tile")[name].alias(name) for name in layer], "position"
    )
    # Sensors in the same tile are always within the radius of each other.
    same_tile = partition_ordered_rows(sensors, ["tile"], ["sensor_id"]).others(
        col("own_mean"), "mates", "own_tile"
    )
    neighbor_count = col("mates") + coalesce("sensors", lit(0))
    neighbor_sum = SUM.merge(col("own_tile"), col("total"))
    return join_summary(
        same_tile.rows, cross_tile.agg(*_sum_aggregates()), [*layer, "position"], "left"
    ).select(
        *layer,
        "sensor_id",
        "own_mean",
        neighbor_count.alias("neighbors"),
        try_divide(neighbor_sum, neighbor_count).alias("surrounding_mean"),
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum("sensors").alias("sensors"), F.sum("total").alias("total")]


def _cross_tile_sums(
    sites: DataFrame, layer: Sequence[str], metres: float
) -> Iterator[DataFrame]:
    """Yield partial sums over each site's neighbors in other tiles."""
    columns = ["tile", "position", "sensors", "total"]
    for tile_pairs, level_sites in border_levels(sites, layer, metres):
        tile_sums = tile_pairs.filter("wholly").groupBy("tile").agg(*_sum_aggregates())
        yield join_summary(level_sites.select("tile", "position"), tile_sums, ["tile"])
        yield _find_sites_within_radius(
            tile_pairs, level_sites.select(columns), metres
        ).select(columns)


def border_levels(
    sites: DataFrame, layer: Sequence[str], metres: float
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield, per level, the nearby tile pairs that need no further subdivision and their sites."""
    aggregates = [*_bounding_box(), count("*").alias("sites"), *_sum_aggregates()]
    tiles = sites.groupBy(*layer, "tile").agg(*aggregates)
    tile_pairs = _find_nearby_tiles(
        tiles.drop("sensors", "total"), tiles, layer, metres
    )
    tile_pairs = materialize(tile_pairs.filter(col("tile") != col("other")))
    needs_split = ~col("wholly") & (col("sites") * col("other_sites") > MAX_SITE_PAIRS)
    for depth in range(1, MAX_SUBDIVISIONS + 1):
        parent_pairs = (
            tile_pairs.filter(needs_split)
            .select("tile", "other")
            .toDF("parent", "other_parent")
        )
        if parent_pairs.isEmpty():
            break
        yield tile_pairs.filter(~needs_split), sites
        # The split condition is symmetric, so one side of the pairs covers every affected tile.
        sites = sites.withColumn("parent", col("tile"))
        sites = join_summary(
            sites, parent_pairs.select("parent").distinct(), ["parent"]
        )
        sites = materialize(sites.withColumn("tile", _tile_key(layer, metres, depth)))
        subtiles = sites.groupBy("parent", "tile").agg(*aggregates)
        pairs = parent_pairs.join(subtiles.drop("sensors", "total"), "parent")
        tile_pairs = materialize(
            _filter_pairs_within_radius(
                pairs.join(_rename_as_other(subtiles), "other_parent"), metres
            )
        )
    yield tile_pairs, sites


def find_outlier_regions(
    measurements: DataFrame, metres: float = 500.0, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Cluster outliers that are close in space and time into regions, such as a storm track.

    Each sensor's first outlier per hour is linked to those within ``metres`` in the same or the
    next hour. A region is a connected component of that graph, identified by its minimum ``seq``.
    """
    outliers = _located(
        compute_deviations(measurements, rule, keep=["location"]).filter("is_outlier")
    )
    key = ["sensor_id", "hour_start"]
    events = first_write_wins(outliers.select(*key, "seq", "position"), key)
    events = materialize(events.withColumn("tile", _tile_key(["hour_start"], metres)))
    labels = _find_tile_components(events, metres)
    labeled_events = materialize(
        join_summary(events, labels, ["tile"]).select(*key, "seq", "component")
    )
    regions = labeled_events.groupBy("component").agg(
        F.min("seq").alias("region"), count("*").alias("region_size")
    )
    return join_summary(labeled_events, regions, ["component"]).drop("component")


def _find_tile_components(events: DataFrame, metres: float) -> DataFrame:
    """Label each ``tile`` with its ``component``. Events in the same tile are always connected.

    Tile pairs entirely within the radius are merged first. This connects dense clusters, so
    individual sites are compared only between tiles that are still in different components.
    """
    min_seq = F.min("seq").alias("component")
    tiles = materialize(
        events.groupBy("hour_start", "tile").agg(*_bounding_box(), min_seq)
    )
    boxes, labels = tiles.drop("component"), tiles.select("tile", "component")
    probe_hours = explode(array("hour_start", shift_time("hour_start", HOUR)))
    probes = boxes.withColumn("hour_start", probe_hours)
    tile_pairs = materialize(_find_nearby_tiles(probes, boxes, ["hour_start"], metres))

    def find_unmerged_pairs(labels: DataFrame) -> DataFrame:
        pairs = tile_pairs.join(labels.toDF("tile", "a"), "tile").join(
            labels.toDF("other", "b"), "other"
        )
        return pairs.filter(col("a") != col("b"))

    def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
        components = connected_components(edges.select("a", "b").distinct())
        joined = join_summary(labels.toDF("tile", "node"), components, ["node"], "left")
        return joined.select("tile", coalesce("component", "node").alias("component"))

    labels = materialize(
        merge_components(labels, find_unmerged_pairs(labels).filter("wholly"))
    )
    sites = events.select("tile", "position").distinct()
    return merge_components(
        labels,
        _find_sites_within_radius(
            find_unmerged_pairs(labels), sites, metres, keep=["a", "b"]
        ),
    )


def _located(measurements: DataFrame) -> DataFrame:
    parsed = measurements.withColumn(
        "position", with_pushdown_barrier(parse_location(col("location")))
    )
    valid = parsed.filter(col("position").isNotNull())
    return valid.withColumn("hour_start", floor_time("ts", HOUR))


def _tile_key(layer: Sequence[str], metres: float, depth: int = 0) -> Column:
    tile_size = chord_length(metres) / TILES_PER_RADIUS / 2**depth
    indexes = [
        floor(coordinate / tile_size) for coordinate in unit_vector(col("position"))
    ]
    return struct(*layer, *[index.alias(name) for index, name in zip(indexes, "xyz")])


def _bounding_box() -> list[Column]:
    vector = unit_vector(col("position"))
    return [
        array(*map(F.min, vector)).alias("low"),
        array(*map(F.max, vector)).alias("high"),
    ]


def _find_nearby_tiles(
    tiles: DataFrame, other_tiles: DataFrame, layer: Sequence[str], metres: float
) -> DataFrame:
    """Pair each ``tile`` with every ``other`` tile in the same layer within ``metres``.

    The ``wholly`` column flags pairs that are entirely within the radius.
    """
    search_radius = chord_length(metres) * (1 + _MARGIN)
    low, high, other_low = map(col, ("low", "high", "other_low"))
    other_tiles = _rename_as_other(other_tiles)

    def to_block_index(coordinate: Column) -> Column:
        tile_index = floor(coordinate / (chord_length(metres) / TILES_PER_RADIUS))
        return floor(tile_index / (2 * TILES_PER_RADIUS))

    block_keys = [f"block_{axis}" for axis in _AXES]
    for axis, name in zip(_AXES, block_keys):
        block_range = sequence(
            to_block_index(low[axis] - search_radius),
            to_block_index(high[axis] + search_radius),
        )
        tiles = tiles.withColumn(name, explode(block_range))
        other_tiles = other_tiles.withColumn(name, to_block_index(other_low[axis]))

    return _filter_pairs_within_radius(
        tiles.join(other_tiles, [*layer, *block_keys]), metres
    ).drop(*layer, *block_keys)


def _rename_as_other(tiles: DataFrame) -> DataFrame:
    renames = {name: f"other_{name}" for name in ("low", "high", "sites", "parent")}
    return tiles.withColumnsRenamed({"tile": "other", **renames})


def _filter_pairs_within_radius(pairs: DataFrame, metres: float) -> DataFrame:
    """Keep the tile pairs whose bounding boxes come within ``metres`` of each other.

    The ``wholly`` column flags pairs that are entirely within the radius.
    """
    low, high, other_low, other_high = map(
        col, ("low", "high", "other_low", "other_high")
    )
    gaps = [
        greatest(low[a] - other_high[a], other_low[a] - high[a], lit(0.0))
        for a in _AXES
    ]
    spans = [greatest(high[a] - other_low[a], other_high[a] - low[a]) for a in _AXES]
    min_distance, max_distance = (
        sqrt(reduce(add, [d * d for d in deltas])) for deltas in (gaps, spans)
    )
    return (
        pairs.filter(min_distance <= chord_length(metres) * (1 + _MARGIN))
        .withColumn("wholly", max_distance <= chord_length(metres) * (1 - _MARGIN))
        .drop("low", "high", "other_low", "other_high")
    )


def _find_sites_within_radius(
    tile_pairs: DataFrame, sites: DataFrame, metres: float, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the site pairs within ``metres`` for tile pairs that straddle the radius."""
    other_sites = sites.withColumnsRenamed(
        {"tile": "other", "position": "other_position"}
    )
    # The pairs are small but expensive to process, so set the partition count explicitly to stop
    # AQE from coalescing partitions by size.
    num_partitions = int(
        tile_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        tile_pairs.filter(~col("wholly"))
        .select("tile", "other", *keep)
        .repartition(num_partitions, "tile")
        .join(sites.select("tile", "position"), "tile")
        .join(other_sites, "other")
        .filter(distance_metres(col("position"), col("other_position")) <= metres)
    )
