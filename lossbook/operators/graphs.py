"""Graph operators that run in a number of iterations logarithmic in the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from lossbook.operators.grids import union_by_name
from lossbook.operators.joins import find_hot_keys_if_large, lookup
from lossbook.operators.skew import HotKeys
from lossbook.storage import ScratchFolder, checkpoint, scratch_space


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` has two id columns. Root nodes have no row of their own in the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until each component is a star. The number of edges never
    grows, and a node's neighbours are aggregated to their minimum, never collected. The edges of
    high-degree nodes are salted, so a component may contain any fraction of all edges.
    """
    src_col, dst_col = edges.columns
    scratch = ScratchFolder(edges.sparkSession)
    star_edges = scratch.hold(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(star_edges):
        previous_scratch = scratch
        scratch = ScratchFolder(edges.sparkSession)
        # The large-star step changes only roots, so the hot nodes are the same after it.
        hot_roots, hot_nodes = (
            find_hot_keys_if_large(star_edges, [c]) for c in ("root", "node")
        )
        star_edges = scratch.hold(
            _small_star(_large_star(star_edges, hot_roots), hot_nodes)
        )
        previous_scratch.discard()
    return star_edges


def compute_chain_positions(edges: DataFrame) -> DataFrame:
    """Add the chain's ``root`` and the node's ``depth`` to each ``node`` -> ``previous`` edge.

    The edges must be acyclic. Uses pointer jumping: each iteration doubles the distance covered,
    and only nodes whose root is still unresolved are rewritten.
    """
    with scratch_space(edges.sparkSession) as scratch:
        pointers = scratch.hold(
            edges.select(
                "node",
                "previous",
                col("previous").alias("root"),
                lit(1).alias("depth"),
                lit(False).alias("is_settled"),
            )
        )
        resolved: list[DataFrame] = []
        while not pointers.isEmpty():
            pointers = scratch.hold(
                _jump_pointers(pointers, union_by_name([*resolved, pointers]))
            )
            resolved.append(pointers.filter("is_settled"))
            pointers = pointers.filter("not is_settled")
        return checkpoint(union_by_name([*resolved, pointers]).drop("is_settled"))


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each node's root pointer to the current root of that ancestor, if it has one."""
    ancestors = pointers.select(
        col("node").alias("root"), struct("root", "depth", "is_settled").alias("above")
    )
    return unresolved.join(ancestors, "root", "left").select(
        "node",
        "previous",
        coalesce("above.root", "root").alias("root"),
        (col("depth") + zeroifnull("above.depth")).alias("depth"),
        coalesce("above.is_settled", lit(True)).alias("is_settled"),
    )


def _smallest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame, hot_roots: HotKeys) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour."""
    joined = lookup(edges, _smallest_neighbours(edges, "root"), ["root"], hot=hot_roots)
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    min_neighbours = _smallest_neighbours(edges, "node")
    joined = lookup(
        edges.select("root", "node"), min_neighbours, ["node"], hot=hot_nodes
    )
    return joined.select(
        new_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = edges.select(posexplode(array("root", "node")).alias("is_leaf", "id"))
    degrees = nodes.groupBy("id").agg(
        count("*").alias("degree"), F.max("is_leaf").alias("leaf")
    )
    return degrees.filter("leaf = 1 and degree > 1").isEmpty()
