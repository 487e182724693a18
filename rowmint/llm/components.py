"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.llm.frames import broadcast_if_small, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `doc_id` in `pairs` (`left_id`, `right_id`) to the smallest reachable id, as `component_id`.

    The smallest id in each component gets no row of its own. The edge count never grows, and the number of iterations
    is roughly logarithmic in the component size. A node's neighbours are only used in min aggregations and joins, so
    a node with a third of all edges is pre-aggregated and split like any other skewed key.
    """
    edges = pairs.selectExpr(
        "greatest(left_id, right_id) AS high", "least(left_id, right_id) AS low"
    )
    edges = materialize(edges.filter("high != low").distinct(), "edges")
    while True:
        min_neighbours = _find_min_neighbours(edges)
        if _is_star_forest(edges):
            return min_neighbours.selectExpr("node AS doc_id", "lowest AS component_id")
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        edges = edges.join(
            broadcast_if_small(min_neighbours), F.expr("low = node"), "left"
        )
        edges = edges.selectExpr("high", "nvl(lowest, low) AS low")
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        edges = edges.join(
            broadcast_if_small(_find_min_neighbours(edges)), F.expr("high = node")
        )
        edges = materialize(
            edges.selectExpr(
                "IF(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct(),
            "edges",
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest")),
        "neighbours",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    unconverged = (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
    )
    return unconverged.count() == 0
