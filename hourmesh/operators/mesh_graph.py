"""Connected components and nearest donors over adjacent mesh cells, including diagonals.

Traversing the mesh with joins would take one shuffle per hop. Instead, it is partitioned into
tiles of bounded size that overlap by one cell. Each task solves its tile locally, and Spark
reconciles only the results for shared cells. No task needs to hold an entire component, regardless
of its size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hourmesh.config import MESH_STEP_DEG
from hourmesh.operators.components import find_component_roots
from hourmesh.operators.tile_kernels import UNREACHED, label_components, spread_donors
from hourmesh.schemas import prepend_columns
from hourmesh.session import materialize

# Tile dimensions, which limit a task to about 400,000 nodes for components and 66,000 for donors.
TILE_CELLS = 64
TILE_LAYERS = 96
DONOR_TILE_CELLS = 256


def compute_mesh_positions(
    grid_master: DataFrame, *extra_columns: Column, step_deg: float = MESH_STEP_DEG
) -> DataFrame:
    """Return each `cell_id` with its integer `row` and `col` on the mesh."""
    row, col = (
        F.round(F.col(axis).cast("double") * (1 / step_deg)).cast("bigint")
        for axis in ("latitude", "longitude")
    )
    return grid_master.select(
        "cell_id", row.alias("row"), col.alias("col"), *extra_columns
    )


def with_connected_components(
    nodes: DataFrame,
    link_step: int | None = None,
    tile_cells: int = TILE_CELLS,
    tile_layers: int = TILE_LAYERS,
) -> DataFrame:
    """Add `component`, the minimum (layer, cell_id) in each node's connected component.

    A node is a `cell_id` at `row` and `col` in an integer `layer`, such as a day or a timestamp.
    Adjacent cells in the same layer are connected. If `link_step` is given, so are nodes of the
    same cell whose layers are exactly `link_step` apart.
    """
    tiled_df = _assign_overlapping_tiles(nodes, "row", tile_cells, 1)
    tiled_df = _assign_overlapping_tiles(tiled_df, "col", tile_cells, 1)
    tiled_df = _assign_overlapping_tiles(
        tiled_df, "layer", tile_layers * (link_step or 1), link_step or 0
    )

    def label_local_components(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(["layer", "cell_id"])
        local_roots = tile.iloc[label_components(tile, link_step)]
        return tile.assign(
            piece_layer=local_roots["layer"].to_numpy(),
            piece_cell=local_roots["cell_id"].to_numpy(),
        )

    schema = prepend_columns(
        tiled_df.schema, piece_layer=LongType(), piece_cell=LongType()
    )
    local_components_df = materialize(
        tiled_df.groupBy("row_tile", "col_tile", "layer_tile")
        .applyInPandas(label_local_components, schema)
        .selectExpr(
            *nodes.columns,
            "named_struct('layer', piece_layer, 'cell_id', piece_cell) AS piece",
            "row_copy + col_copy + layer_copy = 0 AS is_original",
            "row_shared OR col_shared OR layer_shared AS is_shared",
        )
    )
    min_component = F.min("piece").over(Window.partitionBy("layer", "cell_id"))
    edges_df = local_components_df.where("is_shared").select(
        "piece", min_component.alias("parent")
    )
    roots_df = find_component_roots(edges_df.where("piece != parent").distinct())
    return (
        local_components_df.where("is_original")
        .join(roots_df, "piece", "left")
        .select(*nodes.columns, F.coalesce("parent", "piece").alias("component"))
    )


def find_nearest_donors(
    cells: DataFrame, tile_cells: int = DONOR_TILE_CELLS
) -> DataFrame:
    """Find each non-donor cell's nearest `donor_cell_id` and its `hops`. Ties go to the lowest id.

    `cells` has `cell_id`, `row`, `col` and `is_donor`. Both results are null if no donor is
    reachable. One iteration is needed per tile boundary crossed by the longest shortest path.
    """
    sites_df = cells.groupBy(
        "row", "col", F.when(F.col("is_donor"), 0).otherwise(UNREACHED).alias("hops")
    ).agg(
        F.min(F.when(F.col("is_donor"), F.col("cell_id")).otherwise(0)).alias("donor")
    )
    while True:
        tiled_df = _assign_overlapping_tiles(sites_df, "row", tile_cells, 1)
        tiled_df = _assign_overlapping_tiles(tiled_df, "col", tile_cells, 1)
        candidate = F.struct("hops", "donor")
        candidates_df = materialize(
            tiled_df.groupBy("row_tile", "col_tile")
            .applyInPandas(spread_donors, tiled_df.schema)
            .where("hops > 0")
            .groupBy("row", "col")
            .agg(F.min(candidate).alias("best"), F.max(candidate).alias("worst"))
        )
        sites_df = candidates_df.select("row", "col", "best.*")
        if candidates_df.where("best != worst").isEmpty():
            break
    reachable_df = sites_df.where(F.col("hops") < UNREACHED)
    return (
        cells.where("NOT is_donor")
        .join(reachable_df, ["row", "col"], "left")
        .selectExpr("cell_id", "hops", "donor AS donor_cell_id")
    )


def _assign_overlapping_tiles(
    nodes: DataFrame, axis: str, tile_size: int, overlap: int
) -> DataFrame:
    """Tile one axis, replicating nodes within `overlap` of a tile's start to the previous tile."""
    offset_expr = f"pmod({axis}, {tile_size})"
    tile_expr = f"({axis} - {offset_expr}) DIV {tile_size}"
    tile_array_expr = f"if({offset_expr} < {overlap}, array({tile_expr}, {tile_expr} - 1), array({tile_expr}))"
    return nodes.selectExpr(
        "*",
        f"{offset_expr} < {overlap} AS {axis}_shared",
        f"posexplode({tile_array_expr}) AS ({axis}_copy, {axis}_tile)",
    )
