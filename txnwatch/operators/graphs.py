"""Connected components and shortest paths over nodes linked by shared group membership.

The input is a table of (`node`, `group`) memberships. Groups are never expanded into pairwise
edges, so the cost scales with the number of memberships regardless of group size. Large groups and
the centers of large components are salted. Each iteration is materialized to scratch storage,
which truncates the lineage and tolerates executor loss.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    posexplode,
    struct,
    to_json,
)

from txnwatch.operators.joins import laid_out
from txnwatch.operators.salting import with_leader
from txnwatch.sources.scratch import IntermediateTables, materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for non-isolated nodes; a component's id is its smallest node."""
    with IntermediateTables() as intermediates:
        memberships = intermediates.materialize(memberships.distinct())
        return connected_components_from_edges(
            _shared_memberships(memberships).selectExpr("leader AS low", "node AS high")
        )


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Compute connected components from a table of (`low`, `high`) edges.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even a long path converges in a logarithmic number of rounds.
    """
    with IntermediateTables() as intermediates:
        edges = intermediates.materialize(
            edges.select("high", "low").filter("high <> low").distinct()
        )
        while not _is_star_forest(edges):
            edges = intermediates.materialize(_large_star(edges), replacing=edges)
            edges = intermediates.materialize(_small_star(edges), replacing=edges)
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        return materialize(endpoints.distinct().withColumnRenamed("low", "component"))


def shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (`node`, `hops`, `source`) for every reachable node, using multi-source BFS.

    `source` is the nearest node in `sources` (the smallest on ties), and `hops` is its distance.
    """
    memberships = memberships.select(
        "node", to_json(struct("group")).alias("group")
    ).distinct()
    initial_frontier = sources.distinct().select(
        "node", lit(0).alias("hops"), col("node").alias("source")
    )
    with IntermediateTables() as intermediates, ExitStack() as stack:
        edges = intermediates.materialize(
            _shared_memberships(memberships).select("node", "group")
        )
        join_groups = stack.enter_context(laid_out(edges, "node", "group"))
        join_members = stack.enter_context(laid_out(edges, "group", "node"))
        levels, previous_groups = [intermediates.materialize(initial_frontier)], []
        while not levels[-1].isEmpty():
            # Edges are undirected, so any already visited neighbor is in the last one or two levels.
            groups = intermediates.materialize(
                _next_frontier(join_groups(levels[-1]), "group", previous_groups)
            )
            intermediates.release(*previous_groups)
            previous_groups, candidates = [groups], join_members(groups).withColumn(
                "hops", col("hops") + 1
            )
            levels.append(
                intermediates.materialize(
                    _next_frontier(candidates, "node", levels[-2:])
                )
            )
        return materialize(reduce(DataFrame.unionByName, levels))


def _shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return the memberships of multi-node groups, with each group's smallest node as `leader`."""
    return with_leader(memberships, "group", "node", F.min("node"), how="inner")


def _next_frontier(
    candidates: DataFrame, key: str, visited: list[DataFrame]
) -> DataFrame:
    """Return the hops and smallest source for each `key` in `candidates` but not in `visited`."""
    tagged_dfs = [
        df.select(key, "hops", "source", lit(df is candidates).alias("is_new"))
        for df in (candidates, *visited)
    ]
    min_aggs = (F.min(name).alias(name) for name in ("hops", "source", "is_new"))
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(key)
        .agg(*min_aggs)
        .filter("is_new")
        .drop("is_new")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with the minimum of that node and its neighbors.

    This can create many duplicate edges. The old endpoint is kept as `via` so they can be salted.
    """
    bidirectional = edges.selectExpr("stack(2, low, high, high, low) AS (via, other)")
    with_leaders = with_leader(bidirectional, "via", "other", F.min("other")).filter(
        "via < other"
    )
    return with_leaders.selectExpr("other AS high", "least(leader, via) AS low", "via")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    with_leaders = with_leader(edges, "high", "via", F.min("low"))
    rewired = with_leaders.selectExpr(
        "if(leader < low, low, high) AS high", "least(leader, low) AS low"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star center or a leaf with one edge to a center."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
