"""Following links of any length, in a number of passes that grows with the logarithm of that length.

Each pass is written to the shared folder, so plans stay short and a lost executor repeats little work.
"""

from __future__ import annotations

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
)

from dockmart.functions.choices import classify
from dockmart.operators.joins import lookup_join
from dockmart.operators.reshape import union_by_name
from dockmart.storage.workspace import materialize, make_iteration_materializer

ROOTED, BROKEN, LOOP = "ROOTED", "BROKEN", "LOOP"


def trace_roots(links: DataFrame) -> DataFrame:
    """Follow each ``node`` (unique) through its ``parent`` (null for a root) as far as it goes.

    Returns ``node``, ``status``, ``root`` and ``depth``. The status is 'ROOTED', 'BROKEN' if the path
    reaches a parent that is no node, or 'LOOP' if it never ends; only the first has a root and a depth.

    In each pass an unsettled node adopts the ancestor of its ancestor, which doubles its reach. Any path
    that ends has a node at every distance from that end, so once a pass settles nothing only loops remain.
    """
    unsettled = col("status").isNull()
    settled: list[DataFrame] = []
    latest = materialize(_init_ancestors(links), "ancestors")
    before = None
    remaining = latest.filter(unsettled).count()
    while remaining not in (0, before):
        known = union_by_name([*settled, latest])
        settled.append(latest.filter(~unsettled))
        latest = materialize(
            _pointer_jump(latest.filter(unsettled), known), "ancestors"
        )
        before = remaining
        remaining = latest.filter(unsettled).count()

    rooted = col("status") == ROOTED
    return union_by_name([*settled, latest]).select(
        "node",
        coalesce("status", lit(LOOP)).alias("status"),
        when(rooted, col("ancestor")).alias("root"),
        when(rooted, col("depth")).alias("depth"),
    )


def _init_ancestors(links: DataFrame) -> DataFrame:
    """Settle the roots, their children and the orphans. Every other node's ancestor is then a node."""
    parents = links.select(
        col("node").alias("parent"), col("parent").isNull().alias("below_root")
    )
    is_root = col("parent").isNull()
    below_root = col("below_root")
    return lookup_join(links, parents, ["parent"]).select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        classify({ROOTED: is_root | below_root, BROKEN: below_root.isNull()}).alias(
            "status"
        ),
    )


def _pointer_jump(nodes: DataFrame, known: DataFrame) -> DataFrame:
    """The join is an inner one, so that the last few ``nodes`` can be broadcast and ``known`` only scanned."""
    onward = known.select(
        col("node").alias("ancestor"), struct("ancestor", "depth", "status").alias("up")
    )
    return lookup_join(nodes, onward, ["ancestor"], "inner").select(
        "node",
        "up.ancestor",
        (col("depth") + col("up.depth")).alias("depth"),
        "up.status",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges between ``node`` and ``other``: each ``node`` with the least node of its ``component``.

    The least node itself gets no row, nor does one that is linked to nothing else.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They need only a minimum per node, never its list of neighbours, and they
    never add edges.
    """
    next_pass = make_iteration_materializer(edges.sparkSession, "edges")
    edges = next_pass(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = next_pass(_small_star(_large_star(edges)))
    return edges.select("node", col("other").alias("component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Each edge once, from its greater ``node`` to the lesser ``other``."""
    ends = ["node", "other"]
    proper = edges.filter(col("node") != col("other"))
    return proper.select(
        greatest(*ends).alias("node"), least(*ends).alias("other")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Move the lower end of each edge on to that end's least neighbour."""
    onward = _min_neighbours(edges).withColumnRenamed("node", "other")
    return (
        lookup_join(edges, onward, ["other"])
        .select("node", coalesce("least", "other").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all of its lesser neighbours, to the least of them."""
    linked = lookup_join(edges, _min_neighbours(edges), ["node"])
    upper_end = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return linked.select(
        upper_end.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether each node that points down has no other edge, which leaves one hub per component."""
    ends = edges.select(posexplode(array("node", "other")).alias("end", "node"))
    degrees = ends.groupBy("node").agg(
        count("*").alias("edges"), F.min("end").alias("first_end")
    )
    return degrees.filter((col("first_end") == 0) & (col("edges") > 1)).isEmpty()
