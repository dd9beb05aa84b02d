"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyfacts.functions.sql import to_columns
from studyfacts.operators.rows import join_evenly
from studyfacts.scratch import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edge list ``a``, ``b`` to ``root``, the smallest node in its component.

    The edge count never grows, and in practice even long chains converge in a logarithmic number of iterations.
    Star centres are the only hot keys: they are pre-aggregated before the shuffle and spread evenly in the join.
    """
    edges = checkpoint(
        pairs.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = endpoints.groupBy("node").agg(
            *to_columns("min(low) AS root", "count(*) AS degree")
        )
        children = checkpoint(nodes.filter("root < node"))
        if not children.filter("degree > 1").count():
            return children.drop("degree")
        edges = checkpoint(
            _small_star(_large_star(edges, children.filter("degree > 1")))
        )


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = join_evenly(
        edges, inner_nodes.selectExpr("node AS low", "root"), ["low"], spread_by="high"
    )
    return joined.selectExpr("high", "coalesce(root, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_root = edges.selectExpr("*", "min(low) OVER (PARTITION BY high) AS root")
    return with_root.selectExpr(
        "if(low = root, high, low) AS high", "root AS low"
    ).distinct()
