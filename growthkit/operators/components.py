"""Connected components of a large undirected graph with DataFrame joins.

Uses the alternating *large-star* / *small-star* rounds of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014), which converge in O(log² n) rounds
whatever the graph's diameter; plain minimum-label propagation needs as many
rounds as the longest chain.  Every round is a grouped minimum and a join
over the edge list, so no vertex's neighbourhood is ever gathered in one
place.

Edges and minima are written as tables under the shared folder
(``spark.checkpoint.dir``) before they are joined.  That cuts the lineage, so a
lost executor recomputes from the last step, and it lets adaptive execution
split the join where a hub vertex holds a large share of the edges, which it
does only when both sides come straight from a shuffle.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.sources.sinks import Stages


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_minima(edges: DataFrame) -> DataFrame:
    """The minimum of every vertex's closed neighbourhood."""
    return _both_ways(edges).groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))


def _large_star(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the minimum of u's closed neighbourhood."""
    return (_both_ways(edges).where(F.col("dst") > F.col("src")).join(minima, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_minima(edges: DataFrame) -> DataFrame:
    """The smallest of every vertex's smaller neighbours."""
    return _both_ways(edges).where(F.col("dst") <= F.col("src")).groupBy("src").agg(F.min("dst").alias("m"))


def _small_star(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the minimum of them."""
    moved = (_both_ways(edges).where(F.col("dst") <= F.col("src")).join(minima, "src")
             .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    own = minima.select("src", F.col("m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether the edges (larger id → smaller id) form stars around each component's minimum.

    That holds when no vertex is both a leaf and a centre and every leaf has
    a single centre.
    """
    leaves = edges.select(F.col("src").alias("v"))
    centres = edges.select(F.col("dst").alias("v"))
    if leaves.join(centres, "v", "left_semi").limit(1).count() > 0:
        return False
    return edges.groupBy("src").count().where(F.col("count") > 1).limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component`` for every vertex; vertices of one component share ``component``.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` of the
    same type as ``id`` (non-NULL).  Vertices that appear only in edges are
    included.  ``component`` is a ``bigint`` label of the component, the same
    for all its vertices; callers derive their own group key (such as the
    smallest member) from it.

    The rounds run on dense ``bigint`` ids, which aggregate with hash
    aggregation; the id table is written once, so ids stay fixed if a task
    is recomputed.
    """
    raw = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    names = vertices.select("id").unionByName(raw.select(F.col("src").alias("id"))) \
        .unionByName(raw.select(F.col("dst").alias("id"))).distinct()
    with Stages(edges.sparkSession, "components") as stages:
        ids = stages.keep(names.withColumn("vid", F.monotonically_increasing_id()), "ids")
        src_ids = ids.select(F.col("id").alias("src"), F.col("vid").alias("s"))
        dst_ids = ids.select(F.col("id").alias("dst"), F.col("vid").alias("d"))
        numbered = raw.join(src_ids, "src").join(dst_ids, "dst")
        # Orient every edge from the larger to the smaller id.
        e = numbered.select(F.greatest("s", "d").alias("src"), F.least("s", "d").alias("dst")).distinct()
        e = stages.keep(e, "edges-0")
        for i in count(1):
            large = stages.keep(_large_star(e, stages.keep(_large_minima(e), f"large-minima-{i}")), f"large-{i}")
            e = stages.keep(_small_star(large, stages.keep(_small_minima(large), f"small-minima-{i}")), f"edges-{i}")
            for name in (f"edges-{i - 1}", f"large-minima-{i}", f"large-{i}", f"small-minima-{i}"):
                stages.drop(f"steps/{name}")
            if _is_star_forest(e):
                break
        centre = e.select(F.col("src").alias("vid"), F.col("dst").alias("component"))
        return stages.result(ids.join(centre, "vid", "left").select("id", F.coalesce("component", "vid").alias("component")))
