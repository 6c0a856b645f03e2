"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its minimum neighbour under a new pseudo-random ordering. This removes a
constant fraction of the nodes regardless of graph topology, so long chains take a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.sources.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node with an edge to another node.

    `edges` has columns `a` and `b` of the same sortable type. Each component is identified by one of its nodes.
    The graph is contracted until no edges remain. Each iteration is materialized to keep the query plan from growing.
    """
    graph = stage(_normalize_edges(edges), "edges")
    mappings = []
    while graph.count:
        mappings.append(
            stage(_min_neighbours(graph.rows, seed=len(mappings)), "merges").rows
        )
        graph = stage(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(graph.rows, "a", mappings[-1]), "b", mappings[-1]
                )
            ),
            "edges",
        )
    components = mappings.pop() if mappings else graph.rows.toDF("node", "component")
    for mapping in reversed(mappings):
        components = stage(
            _relabel_nodes(mapping, "component", components), "components"
        ).rows
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest seeded hash among itself and its neighbours."""
    min_endpoint = f"least(struct(xxhash64({seed}, a) AS place, a AS id), struct(xxhash64({seed}, b) AS place, b AS id))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS first"
    )
    return endpoints.groupBy("node").agg(F.expr("min(first).id AS component"))


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component ids, leaving unmatched nodes unchanged."""
    labels = components.selectExpr(f"node AS {column}", "component AS _name")
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("_name", column))
        .drop("_name")
    )
