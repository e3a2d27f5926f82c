"""Tests that compare connected components and distance searches with brute-force implementations."""

import random

import numpy as np
import pytest

from skyledger.operators import neighbours
from skyledger.operators.components import label_components
from skyledger.operators.neighbours import (
    label_spatial_components,
    find_nearest_neighbours,
)
from skyledger.schema import BIGINT, DOUBLE, struct_of
from tests.compare import assert_same_rows
from tests.odd_tables import EDGE_POSITIONS
from tests.rows import make_df

DEGREES_PER_METRE = 180 / np.pi / 6_371_000


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def group_by_label(df, id_col):
    groups = {}
    for row in df.collect():
        groups.setdefault(row.component, set()).add(row[id_col])
    return set(map(frozenset, groups.values()))


def compute_distance_matrix(positions):
    lat, lon = np.radians(positions).T[:, :, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    return np.floor(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(max=1))) + 0.5
    ).astype(int)


def generate_nearby_positions(rng, lat, lon, metres, count):
    max_offset = metres * DEGREES_PER_METRE
    offsets = [
        (rng.uniform(-1, 1) * max_offset, rng.uniform(-1, 1) * max_offset)
        for _ in range(count)
    ]
    return [(lat + dlat, (lon + dlon + 180) % 360 - 180) for dlat, dlon in offsets]


def places(spark, positions):
    rows = [
        {"id": index, "latitude": lat, "longitude": lon}
        for index, (lat, lon) in enumerate(positions)
    ]
    return make_df(spark, rows, struct_of(id=BIGINT, latitude=DOUBLE, longitude=DOUBLE))


@pytest.mark.parametrize("edges_per_task", [150, 10**6])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**61), 2**61), 1500)
    path_edges = list(zip(nodes[:500], nodes[1:500]))
    star_edges = [(nodes[500], leaf) for leaf in nodes[500:900]]
    edges = (
        path_edges
        + star_edges
        + [tuple(rng.choices(nodes[900:], k=2)) for _ in range(300)]
    )
    labelled_df = label_components(
        make_df(spark, [{"node": node} for node in nodes], struct_of(node=BIGINT)),
        make_df(
            spark, [{"a": a, "b": b} for a, b in edges], struct_of(a=BIGINT, b=BIGINT)
        ),
        edges_per_task,
    )
    assert labelled_df.count() == len(nodes)
    assert group_by_label(labelled_df, "node") == reference_connected_components(
        nodes, edges
    )


@pytest.mark.parametrize(
    ("count", "max_metres"), [(3, 50_000), (8, 900), (1, 20_100_000)]
)
def test_nearest_neighbours_match_brute_force_across_densities(
    spark, count, max_metres
):
    rng = random.Random(count)
    polar_positions = [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(80)]
    positions = EDGE_POSITIONS + [(48.0, 11.0)] * 300 + polar_positions
    # Add clusters with tied distances, and points whose distance to one cluster is on a half-metre rounding boundary.
    positions += [
        (90.0, lon / 2) for lon in range(-60, 60)
    ] + generate_nearby_positions(rng, 5, 5, 0.01, 60)
    positions += [(5 + metres * DEGREES_PER_METRE, 5.0) for metres in (0.5, -7.5, 30)]
    for metres in (1, 30, 2_000, 300_000):
        positions += generate_nearby_positions(
            rng, 48, 11, metres, 150
        ) + generate_nearby_positions(rng, -20, 180, metres, 50)
    rng.shuffle(positions)
    expected = []
    for place_id, distances in enumerate(compute_distance_matrix(positions).tolist()):
        candidates = [
            (metres, neighbour_id)
            for neighbour_id, metres in enumerate(distances)
            if neighbour_id != place_id and metres <= max_metres
        ]
        nearest = enumerate(sorted(candidates)[:count], start=1)
        expected += [
            (place_id, rank, neighbour_id, metres)
            for rank, (metres, neighbour_id) in nearest
        ]
    assert_same_rows(
        find_nearest_neighbours(places(spark, positions), count, max_metres), expected
    )


def test_nearest_neighbours_avoid_all_pairs_comparison_at_pole(spark, monkeypatch):
    candidate_dfs = []
    original_top_per_group = neighbours.top_per_group
    monkeypatch.setattr(
        neighbours,
        "top_per_group",
        lambda df, *args: candidate_dfs.append(df) or original_top_per_group(df, *args),
    )
    nearest_df = find_nearest_neighbours(
        places(spark, [(90.0, lon / 10) for lon in range(-1_000, 1_000)]), 3, 50_000
    )
    assert_same_rows(
        nearest_df.filter("id = 1999"),
        [(1999, 1 + neighbour_id, neighbour_id, 0) for neighbour_id in range(3)],
    )
    assert candidate_dfs[-1].count() <= 2_000 * 16


def test_spatial_components_raise_when_unresolved_at_max_depth(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MAX_DEPTH", 0)
    rng = random.Random(8)
    clustered_positions = [
        position
        for lat in (60, 60 + 150.6 * DEGREES_PER_METRE)
        for position in generate_nearby_positions(rng, lat, 0, 0.08, 25)
    ]
    with pytest.raises(RuntimeError, match="rounding error"):
        label_spatial_components(places(spark, clustered_positions), 150)


def test_spatial_components_match_brute_force(spark):
    rng = random.Random(8)
    positions = (
        EDGE_POSITIONS
        + generate_nearby_positions(rng, 0, 180, 1_800, 700)
        + generate_nearby_positions(rng, 40, 9, 100, 400)
    )
    positions += [(30 + step * 110 * DEGREES_PER_METRE, 5.0) for step in range(200)]
    # Add pairs of dense clusters just inside or just outside the distance threshold.
    for index, metres in enumerate([149, 150.4, 150.6, 150.7, 152]):
        for lat in (60, 60 + metres * DEGREES_PER_METRE):
            positions += generate_nearby_positions(rng, lat, index, 0.08, 25)
    expected = reference_connected_components(
        range(len(positions)),
        np.argwhere(compute_distance_matrix(positions) <= 150).tolist(),
    )
    assert 30 < len(expected) < 400
    assert (
        group_by_label(label_spatial_components(places(spark, positions), 150), "id")
        == expected
    )
