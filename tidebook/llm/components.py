"""Distributed connected components for graphs too large for a single machine.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Neighbourhoods are salted to handle skew, as a star's centre may have any degree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    posexplode,
    struct,
)

from tidebook.llm.salting import min_aggregate, with_group_aggregates
from tidebook.session import materialize

NODE = "node"
ROOT = "root"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` must have two non-null integer columns. Roots get no output row of their own.
    Iterates until convergence, checkpointing every pass.
    """
    src, dst = input_edges.columns
    directed = input_edges.select(
        greatest(src, dst).alias(NODE), least(src, dst).alias(ROOT)
    )
    edges = materialize(_simplify_edges(directed))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional = edges.select(inline(array(_edge(NODE, ROOT), _edge(ROOT, NODE))))
    larger_neighbours = _with_min_neighbour(bidirectional).where(col(ROOT) > col(NODE))
    return larger_neighbours.select(
        col(ROOT).alias(NODE), least("least", NODE).alias(ROOT)
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    relinked = inline(array(_edge(NODE, "least"), _edge(ROOT, "least")))
    return _simplify_edges(_with_min_neighbour(edges).select(relinked))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array(NODE, ROOT)).alias("end", "at"))
    degrees = endpoints.groupBy("at").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.where((col("end") == 0) & (col("degree") > 1)).count() == 0


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, [NODE], ROOT, {"least": min_aggregate(ROOT)})


def _edge(node_col: str, root_col: str) -> Column:
    return struct(col(node_col).alias(NODE), col(root_col).alias(ROOT))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.where(col(NODE) != col(ROOT)).distinct()
