"""Tests for tiled graph searches against Python references. Small tiles force cross-tile paths."""

import random
from itertools import product

import pytest

from hourmesh.operators.mesh_graph import find_nearest_donors, with_connected_components
from tests.builders import make_df, values

NODES_SCHEMA = "layer bigint, cell_id bigint, row bigint, col bigint"
CELLS_SCHEMA = "cell_id bigint, row bigint, col bigint, is_donor boolean"


def are_adjacent(a, b) -> bool:
    return abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1


def reference_components(nodes, link_step):
    def has_edge(a, b):
        is_cross_layer_edge = a[1] == b[1] and abs(a[0] - b[0]) == link_step
        return is_cross_layer_edge or (a[0] == b[0] and are_adjacent(a[2:], b[2:]))

    labels, unvisited = [], set(nodes)
    while unvisited:
        root = min(unvisited)
        frontier = {root}
        while frontier:
            unvisited -= frontier
            labels += [(*node[:2], *root[:2]) for node in frontier]
            frontier = {b for b in unvisited if any(has_edge(a, b) for a in frontier)}
    return sorted(labels)


def compute_components(spark, nodes, link_step, **tile_options):
    labelled_df = with_connected_components(
        make_df(spark, NODES_SCHEMA, nodes), link_step, **tile_options
    )
    return values(
        labelled_df, "layer", "cell_id", "component.layer", "component.cell_id"
    )


@pytest.mark.parametrize("link_step", [None, 10])
def test_components_match_flood_fill(spark, link_step):
    rng = random.Random(2)
    positions = list(product(range(-6, 6), repeat=2))
    positions += rng.sample(positions, 15)
    cells = list(zip(rng.sample(range(2**60, 2**60 + 999), len(positions)), positions))
    nodes = [
        (layer, cell_id, *position)
        for layer in (-10, 0, 5, 10, 15, 20, 25, 40)
        for cell_id, position in cells
        if rng.random() < 0.28
    ]
    actual = compute_components(spark, nodes, link_step, tile_cells=4, tile_layers=2)
    assert actual == reference_components(nodes, link_step)


def test_chain_spanning_many_tiles_is_one_component(spark):
    ids = random.Random(3).sample(range(300), 300)
    nodes = [(0, cell_id, -n, n) for n, cell_id in enumerate(ids)]
    assert compute_components(spark, nodes, None, tile_cells=5) == [
        (0, n, 0, 0) for n in range(300)
    ]


def test_empty_graph_has_no_components(spark):
    assert compute_components(spark, [], None) == []


def test_nearest_donors_match_breadth_first_search(spark):
    rng = random.Random(4)
    positions = [
        position for position in product(range(-8, 8), repeat=2) if rng.random() < 0.5
    ]
    positions += [*rng.sample(positions, 20), (40, 40), (40, 41), (50, 50), (50, 50)]
    ids = rng.sample(range(2**60, 2**60 + 999), len(positions))
    donors = {*rng.sample(ids[:-4], 4), ids[-1]}
    position_by_id = dict(zip(ids, positions))

    visited, frontier, hops = {}, {donor: donor for donor in donors}, 0
    while frontier:
        hops += 1
        candidates = {
            cell: [
                d
                for other, d in frontier.items()
                if are_adjacent(position_by_id[cell], position_by_id[other])
            ]
            for cell in set(ids) - donors - set(visited)
        }
        frontier = {
            cell: min(donor_ids) for cell, donor_ids in candidates.items() if donor_ids
        }
        visited |= {cell: (hops, donor) for cell, donor in frontier.items()}
    expected = sorted(
        (cell, *visited.get(cell, (None, None))) for cell in set(ids) - donors
    )

    cells_df = make_df(
        spark,
        CELLS_SCHEMA,
        [(cell, *position_by_id[cell], cell in donors) for cell in ids],
    )
    assert hops > 5
    assert values(find_nearest_donors(cells_df, tile_cells=3)) == expected
