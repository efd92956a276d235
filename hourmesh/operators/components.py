"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmesh.operators.joins import join_dimension
from hourmesh.session import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges from `piece` to a smaller `parent`, point each at its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations is logarithmic in the longest path.
    The root of a large component is a hot key, so parents are looked up with a skew-safe join.
    """
    min_parent = F.min("parent").over(Window.partitionBy("piece"))
    while True:
        edges = materialize(edges)
        unconverged_df = materialize(_find_unconverged_nodes(edges))
        if unconverged_df.isEmpty():
            return edges
        edges = (
            join_dimension(edges, unconverged_df, ["parent"])
            .select("piece", F.coalesce("grandparent", "parent").alias("parent"))
            .withColumn("least", min_parent)
            .selectExpr("if(parent = least, piece, parent) AS piece", "least AS parent")
            .distinct()
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and another edge as `parent`, with their minimum parent."""
    endpoints_df = edges.selectExpr(
        "stack(2, piece, parent, parent, NULL) AS (parent, grandparent)"
    )
    return (
        endpoints_df.groupBy("parent")
        .agg(F.min("grandparent").alias("grandparent"), F.count("*").alias("n"))
        .filter("grandparent IS NOT NULL AND n > 1")
        .drop("n")
    )
