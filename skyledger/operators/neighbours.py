"""Exact distance searches that avoid all-pairs comparisons in dense areas.

Distances are great-circle distances, rounded to whole metres before they are compared.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    chord_distance,
    arc_to_chord,
    grid_cell_index,
    vector_norm,
    to_cartesian,
    great_circle_metres,
    z_order,
)
from skyledger.operators.components import label_components
from skyledger.operators.series import compute_quantile_boundaries, with_block
from skyledger.operators.skew import salted_join, top_per_group
from skyledger.schema import POSITION
from skyledger.session import materialize

# Bits per axis when packing a grid cell's three indices into one id.
_INDEX_BITS = 21
# Each subdivision divides the cell side by four. At this depth it reaches the coordinates' rounding error.
_MAX_DEPTH = 18
_CUBE = ["side", "cube"]


def _rounded_distance_metres(a: Column | str, b: Column | str) -> Column:
    return F.floor(great_circle_metres(a, b) + 0.5)


def _per_axis(value: Callable[[str], Column]) -> Column:
    return F.struct(*(value(axis).alias(axis) for axis in AXES))


def _explode_nearby_cells(
    rows: DataFrame, low: str, high: str, margin: Column | float, side: Column | float
) -> DataFrame:
    """Emit one row per grid cell (``cube``) within ``margin`` of the bounding box from ``low`` to ``high``."""
    for axis in AXES:
        lower = F.col(low)[axis] - margin
        upper = F.col(high)[axis] + margin
        rows = rows.withColumn(
            axis, F.explode(F.sequence(F.floor(lower / side), F.floor(upper / side)))
        )
    return rows.withColumn("cube", F.struct(*AXES)).drop(*AXES)


def _search_radii(targets: DataFrame, count: int, max_metres: int) -> DataFrame:
    """Compute a ``radius`` per position that contains its ``count`` nearest targets within ``max_metres``.

    Any ``count`` targets give an upper bound; adjacent targets on the Z-order curve give a tight one.
    """
    z_indexed = targets.withColumn("place", z_order(*POSITION))
    z_window = Window.partitionBy("block").orderBy("place").rowsBetween(-count, count)
    sampled = with_block(
        z_indexed, "place", compute_quantile_boundaries(z_indexed, "place")
    )
    sampled = sampled.withColumn("beside", F.collect_list("point").over(z_window))
    kth_distance = F.get(
        F.sort_array(
            F.transform(
                "beside", lambda other: _rounded_distance_metres("point", other)
            )
        ),
        count - 1,
    )
    # Pad by half a metre to include targets that tie after rounding.
    radius = F.least(kth_distance, F.lit(max_metres)) + 0.501
    return sampled.groupBy(*POSITION).agg(F.min(radius).alias("radius"))


def _bounding_box() -> list[Column]:
    bounds = {"low": F.min, "high": F.max}
    return [
        _per_axis(lambda axis, agg=agg: agg(F.col("point")[axis])).alias(name)
        for name, agg in bounds.items()
    ]


def _prune_distance_ties(
    indexed_targets: DataFrame, probes: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return targets and probes with a ``tied`` join key that limits comparisons in dense cells.

    A probe is tied when the whole cell lies at one rounded distance from it. Only the cell's ``count``
    lowest ids can win the tie-break, so tied probes join only with copies of those targets.
    """
    cells = indexed_targets.groupBy(*_CUBE).agg(
        F.count("*").alias("places"), *_bounding_box()
    )
    dense_cells = materialize(
        cells.filter(
            (F.col("places") > 2 * count) & (chord_distance("low", "high") <= 1)
        )
    )
    untied_targets = indexed_targets.withColumn("tied", F.lit(False))
    if dense_cells.isEmpty():
        return untied_targets, probes.withColumn("tied", F.lit(False))
    centre_dist = great_circle_metres(
        "origin", _per_axis(lambda axis: (F.col("low")[axis] + F.col("high")[axis]) / 2)
    )
    # Arc length changes faster than chord length, increasingly so with distance, so scale the margin to match.
    margin = (
        (chord_distance("low", "high") / 2 + 1e-6)
        / F.cos(centre_dist / (2 * EARTH_RADIUS_M))
        * 1.01
    )
    is_tied = F.col("low").isNotNull() & (
        F.floor(centre_dist - margin + 0.5) == F.floor(centre_dist + margin + 0.5)
    )
    top_targets = (
        top_per_group(indexed_targets, _CUBE, ["neighbour"], count)
        .join(dense_cells, _CUBE, "left_semi")
        .drop("rank")
    )
    flagged_probes = salted_join(probes, dense_cells, _CUBE, "left").select(
        *probes.columns, is_tied.alias("tied")
    )
    return untied_targets.unionByName(
        top_targets.withColumn("tied", F.lit(True))
    ), materialize(flagged_probes)


def nearest_to_positions(places: DataFrame, count: int, max_metres: int) -> DataFrame:
    """Find the ``count`` nearest places within ``max_metres`` of each position, including places at that position.

    ``places`` has a position and a unique ``id``, which breaks ties. The result has the position,
    ``neighbour`` and ``distance_m``. Each position searches a grid sized to its own radius, so dense
    areas produce as few candidates as sparse ones. Nearly coincident places, such as at a pole, are
    pruned to their lowest ids. Only clusters about a metre wide still need an all-pairs comparison.
    """
    # Only the lowest `count` ids at each position can win the tie-break.
    eligible = top_per_group(places, POSITION, ["id"], count)
    targets = materialize(
        eligible.select(*POSITION, "id", to_cartesian(*POSITION).alias("point"))
    )
    query_points = materialize(
        _search_radii(targets, count, max_metres).withColumns(
            {
                "origin": to_cartesian(*POSITION),
                "side": F.pow(2.0, F.ceil(F.log2("radius")) + 1).cast("bigint"),
            }
        )
    )
    # Cell sizes are powers of two bounded by the Earth's size, so at most 26 values are collected.
    cell_sizes = F.lit(query_points.agg(F.collect_set("side")).first()[0]).cast(
        "array<bigint>"
    )
    indexed_targets = targets.select(
        F.col("id").alias("neighbour"), "point", F.explode(cell_sizes).alias("side")
    )
    indexed_targets = indexed_targets.withColumn(
        "cube", grid_cell_index("point", F.col("side"))
    )
    probes = _explode_nearby_cells(
        query_points, "origin", "origin", F.col("radius"), F.col("side")
    )
    candidates = (
        salted_join(
            *_prune_distance_ties(indexed_targets, probes, count), [*_CUBE, "tied"]
        )
        .filter(chord_distance("origin", "point") <= F.col("radius"))
        .select(
            *POSITION,
            "neighbour",
            _rounded_distance_metres("origin", "point").alias("distance_m"),
        )
        .filter(F.col("distance_m") <= max_metres)
    )
    return top_per_group(candidates, POSITION, ["distance_m", "neighbour"], count).drop(
        "rank"
    )


def find_nearest_neighbours(
    places: DataFrame, count: int, max_metres: int
) -> DataFrame:
    """Find each place's ``count`` nearest neighbours within ``max_metres``, excluding itself.

    The result has ``id``, ``nearness`` (a 1-based rank), ``neighbour`` and ``distance_m``.
    """
    nearest = nearest_to_positions(places, count + 1, max_metres)
    neighbour_lists = nearest.groupBy(*POSITION).agg(
        F.collect_list(F.struct("distance_m", "neighbour")).alias("nearest")
    )
    neighbours = F.slice(
        F.sort_array(
            F.filter("nearest", lambda other: other["neighbour"] != F.col("id"))
        ),
        1,
        count,
    )
    ranked = salted_join(places, neighbour_lists, POSITION).select(
        "id", F.posexplode(neighbours)
    )
    return ranked.selectExpr(
        "id", "pos + 1 AS nearness", "col.neighbour", "col.distance_m"
    )


def _split_into_subcells(points: DataFrame, side: float, depth: int) -> DataFrame:
    """Split each ``node`` into subcells of size ``side / 4**depth``, each with a bounding box and a sample point."""
    index = _per_axis(lambda axis: F.floor(F.col("point")[axis] / side * 4**depth))
    return points.groupBy("node", index.alias("index")).agg(
        _per_axis(lambda axis: F.min(F.col("point")[axis])).alias("low"),
        _per_axis(lambda axis: F.max(F.col("point")[axis])).alias("high"),
        F.min("point").alias("sample"),
    )


def _screen_subcell_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Keep subcell pairs whose bounding boxes are within ``max_chord``; set ``linked`` if their samples are too."""
    gaps = (
        F.expr(
            f"greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0)"
        )
        for axis in AXES
    )
    is_linked = chord_distance("a.sample", "b.sample") <= max_chord
    edge = F.struct(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    return materialize(
        pairs.filter(vector_norm(*gaps) <= max_chord).select(
            "a", "b", edge.alias("edge"), is_linked.alias("linked")
        )
    )


def _find_cell_links(points: DataFrame, side: float, max_chord: float) -> DataFrame:
    """Return edges between nodes that have a pair of points within ``max_chord`` of each other.

    One such pair is enough, so cells are compared by sample point and bounding box. Only unresolved
    pairs are subdivided and compared again.
    """
    cells = _split_into_subcells(points, side, 0)
    cell_struct = F.struct(*cells.columns)
    # A tile spans five cells per axis, which bounds the candidates per cell.
    tile_size = 5 * side
    probes = _explode_nearby_cells(
        cells, "low", "high", max_chord + side, tile_size
    ).select("cube", cell_struct.alias("a"))
    indexed_cells = cells.select(
        grid_cell_index("sample", tile_size).alias("cube"), cell_struct.alias("b")
    )
    pairs = _screen_subcell_pairs(
        probes.join(indexed_cells, "cube").filter("a.node < b.node"), max_chord
    )
    edges = pairs.filter("linked").select("edge")
    for depth in range(1, _MAX_DEPTH + 2):
        unresolved = materialize(
            pairs.filter("NOT linked").join(pairs.filter("linked"), "edge", "left_anti")
        )
        if unresolved.isEmpty():
            return edges.select("edge.*")
        unresolved_nodes = unresolved.select(
            F.explode(F.array("a.node", "b.node")).alias("node")
        ).distinct()
        points = materialize(salted_join(points, unresolved_nodes, ["node"]))
        parent = _per_axis(lambda axis: F.shiftright(F.col("index")[axis], 2))
        subcells = _split_into_subcells(points, side, depth).select(
            parent.alias("parent"), cell_struct.alias("piece")
        )
        pairs = unresolved.selectExpr("a.index AS parent_a", "b.index AS parent_b")
        for endpoint in "ab":
            pairs = pairs.join(
                subcells.toDF(f"parent_{endpoint}", endpoint), f"parent_{endpoint}"
            )
        pairs = _screen_subcell_pairs(pairs, max_chord)
        edges = edges.unionByName(pairs.filter("linked").select("edge").distinct())
    raise RuntimeError(
        "the distance of some positions differs from the limit by less than its rounding error"
    )


def label_spatial_components(positions: DataFrame, link_metres: int) -> DataFrame:
    """Add a connected ``component`` label, treating positions within ``link_metres`` of each other as linked.

    Grid cells are small enough that all positions in a cell are linked. The graph uses these cells as
    nodes, so its size depends on the area covered rather than on point density.
    """
    max_chord = arc_to_chord(link_metres + 0.5)
    side = 0.999 * max_chord / math.sqrt(3)
    if arc_to_chord(math.inf) / side >= 2**_INDEX_BITS:
        raise ValueError("link_metres must be at least 11")
    cell = grid_cell_index("point", side)
    node_id = (cell["x"] * 2**_INDEX_BITS + cell["y"]) * 2**_INDEX_BITS + cell["z"]
    points = materialize(
        positions.withColumn("point", to_cartesian(*POSITION)).withColumn(
            "node", node_id
        )
    )
    edges = _find_cell_links(points.select("node", "point"), side, max_chord)
    labels = label_components(points.select("node").distinct(), edges)
    return salted_join(points, labels, ["node"]).select(*positions.columns, "component")
