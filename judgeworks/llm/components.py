"""Connected components of a document graph, computed with joins and aggregations."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from judgeworks.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, NarrowTables
from judgeworks.llm.texts import Batches, map_arrow_columns

Node = tuple[int, int]

EDGE_SCHEMA = f"node struct<{KEY_SCHEMA}>, root struct<{KEY_SCHEMA}>"

_NODE_TYPE = pa.struct([(name, pa.int64()) for name in KEY_COLUMNS])
_EDGES_PER_CHUNK = 200_000


def connected_components(edges: DataFrame, tables: NarrowTables) -> DataFrame:
    """Reduce arbitrary ``(node, root)`` edges to one from each node to its component's minimum node.

    The minimum node itself has no row. Two steps alternate. Each task contracts its local edges;
    then pointer jumping links every node to its smallest neighbour's smallest neighbour and moves
    its other edges there too, halving long chains. Every step is materialized to survive executor
    loss.
    """
    node = col("node")
    root = col("root")
    parent = col("parent")
    is_tree_edge = root == parent
    target = coalesce("root_parent", "root")
    source = when(is_tree_edge, node).otherwise(parent)
    while True:
        by_root = edges.hint("rebalance", "root").coalesce(tables.n_tasks)
        contracted = map_arrow_columns(
            by_root.sortWithinPartitions(root, node), _contract_edges, EDGE_SCHEMA
        )
        edges = tables.store(contracted.distinct(), "links")
        if _is_star_forest(edges):
            return edges
        parents = tables.store(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        edges = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "root_parent"), "root", "left")
            .filter(source != target)
            .select(
                greatest(source, target).alias("node"),
                least(source, target).alias("root"),
            )
        )


def iter_nodes(column: pa.StructArray) -> Iterator[Node]:
    """Iterate over an Arrow struct column of nodes as tuples."""
    return zip(*(field.to_numpy().tolist() for field in column.flatten()))


def to_edge_batches(edges: Iterable[tuple[Node, Node]]) -> Iterator[Sequence]:
    """Yield node pairs as batches of ``EDGE_SCHEMA`` columns, with the smaller node as the root."""
    oriented_edges = (sorted(edge, reverse=True) for edge in edges)
    while batch := list(islice(oriented_edges, 10_000)):
        yield [pa.array(column, _NODE_TYPE) for column in zip(*batch)]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select("node", lit(1).alias("up")).union(
        edges.select("root", lit(0))
    )
    node_stats = endpoints.groupBy("node").agg(
        F.sum("up").alias("n_roots"), F.min("up").alias("is_leaf")
    )
    return not node_stats.filter(col("n_roots") > col("is_leaf")).count()


def _contract_edges(batches: Batches) -> Iterator[Sequence]:
    edges = (
        edge
        for b in batches
        for edge in zip(iter_nodes(b["node"]), iter_nodes(b["root"]))
    )
    while chunk := list(islice(edges, _EDGES_PER_CHUNK)):
        yield from to_edge_batches(_union_find_roots(chunk))


def _union_find_roots(edges: Iterable[tuple[Node, Node]]) -> list[tuple[Node, Node]]:
    parents: dict[Node, Node] = {}

    def find(node: Node) -> Node:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return [(node, find(node)) for node in parents]
