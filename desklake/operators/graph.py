"""Graph traversal over ticket links, with an iteration count logarithmic in the path length.

Each iteration joins materialized tables, so lineage stays short, an executor failure recomputes at most
one iteration, and adaptive query execution can split partitions skewed by high in-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from desklake.sources.scratch import materialize, work_scope

# Pointer jumps per iteration. Three jumps quadruple the distance each pointer covers.
_HOPS_PER_PASS = 3


def _follow_pointers(paths: DataFrame, pointers: DataFrame) -> DataFrame:
    """Extend each path by one pointer jump. A node with no pointer is a root."""
    next_hops = pointers.toDF("root", "next_root", "next_depth", "next_arrived")
    return paths.join(next_hops, "root", "left").selectExpr(
        "node",
        "coalesce(next_root, root) AS root",
        "depth + coalesce(next_depth, 0) AS depth",
        "coalesce(next_arrived, true) AS arrived",
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given ``(node, parent)`` edges with one parent per node.

    Both are null if the node's ancestors form a cycle. Root nodes are omitted from the result.
    """
    with work_scope() as retain:
        return retain(_resolve_roots(edges))


def _resolve_roots(edges: DataFrame) -> DataFrame:
    pointers = materialize(
        edges.selectExpr("node", "parent AS root", "1L AS depth", "false AS arrived")
    )
    unresolved_count = None
    while unresolved_count != 0:
        paths = pointers.filter("NOT arrived")
        for _ in range(_HOPS_PER_PASS):
            paths = _follow_pointers(paths, pointers)
        pointers = materialize(pointers.filter("arrived").unionByName(paths))
        previous_count = unresolved_count
        unresolved_count = pointers.filter("NOT arrived").count()
        # An acyclic path has a node at every depth, so if an iteration resolves nothing, only cycles remain.
        if unresolved_count == previous_count:
            break
    return pointers.selectExpr(
        "node", "IF(arrived, root, NULL) AS root", "IF(arrived, depth, NULL) AS depth"
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``other``, dropping self-loops and duplicates."""
    src, dst = edges.columns
    non_loop_edges = edges.filter(col(src) != col(dst))
    return non_loop_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with ``root``, the smallest node in its connected component.

    ``edges`` is a two-column undirected edge list. Root nodes are omitted from the result. Each iteration
    links every node to its smallest neighbour, contracts the resulting trees to their roots, and continues
    with the edges between roots. Every two iterations at least halve the number of nodes that have edges.
    """
    with work_scope() as retain:
        edges = materialize(_orient_edges(edges))
        levels = []
        while not edges.isEmpty():
            roots = _resolve_roots(
                edges.groupBy("node").agg(F.min("other").alias("parent"))
            ).drop("depth")
            edges = materialize(
                _orient_edges(
                    _replace_with_roots(
                        _replace_with_roots(edges, "node", roots), "other", roots
                    )
                )
            )
            levels.append(roots)

        # Merge from the last (smallest) level so the first (largest) is joined only once.
        components = levels.pop() if levels else edges.toDF("node", "root")
        for roots in reversed(levels):
            components = materialize(
                _replace_with_roots(roots, "root", components).unionByName(components)
            )
        return retain(components.select("node", "root"))
