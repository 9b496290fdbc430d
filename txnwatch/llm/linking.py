"""Find connected components of verified edges among bucketed candidates without testing all pairs.

A cluster of n similar texts has about n^2/2 candidate pairs, but n - 1 edges connect it. Each
member is therefore first compared with only a few others in its bucket. After that, only pairs
that span two components can change the result, and all of those are tested. The components are
exactly those that verifying every candidate pair would produce.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    pmod,
    struct,
    when,
    xxhash64,
)

from txnwatch.operators.graphs import connected_components_from_edges
from txnwatch.operators.salting import join_pair_contents, with_leader
from txnwatch.sources.scratch import IntermediateTables

# Target members per tile. Larger buckets are split into tiles to spread them across tasks.
TILE_MEMBERS = 256

# Pairs per verification pass, raised to the node count if that is larger. Verification joins pairs
# to their contents, so this keeps each pass's shuffle size proportional to nodes rather than pairs.
PASS_PAIRS = 1_000_000

# Join a tile's members to its probe rows from other components, matching each pair only once.
_CROSS_COMPONENT_CONDITION = """
    bucket = other.bucket AND tile = visited
    AND (component = largest OR component < other.component)
"""

LinkPredicate = Callable[[Column, Column], Column]


def verified_groups(
    members: DataFrame,
    contents: DataFrame,
    is_candidate: LinkPredicate,
    verify: Callable[[DataFrame], DataFrame],
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (`node`, `component`) for every node with an edge. A component's id is its min node.

    `members` holds distinct (`bucket`, `node`, `sketch`) rows and `contents` one (`node`,
    `content`) row per node; both should be cheap to rescan. Two nodes have an edge if they share a
    bucket, their sketches satisfy `is_candidate`, and `verify` keeps their
    (`low`, `high`, `low_content`, `high_content`) row.

    Two large components that almost match produce many pairs that sketches cannot rule out. Pass
    `prefilter` to avoid enumerating them. It receives their nodes as (`arena`, `node`, `component`,
    `content`), where `arena` groups the buckets that have the same largest component, and returns
    the (`low`, `high`) pairs to verify.
    """
    contents = contents.select("node", "content")

    def find_edges(pairs: DataFrame) -> DataFrame:
        return verify(join_pair_contents(pairs, contents)).select("low", "high")

    with IntermediateTables() as scratch:
        tiled = scratch.materialize(_assign_tiles(members))
        initial_pairs = scratch.materialize(_spanning_pairs(tiled, is_candidate))
        components = connected_components_from_edges(find_edges(initial_pairs))

        labeled = tiled.join(components, "node", "left").drop("leader")
        component = coalesce("component", "node")
        labeled = scratch.materialize(labeled.withColumn("component", component))
        tile_members, probes = _multi_component_tiles(labeled)
        join_condition = expr(_CROSS_COMPONENT_CONDITION) & is_candidate(
            col("sketch"), col("other.sketch")
        )
        if prefilter:
            probes = scratch.materialize(
                probes.join(tile_members, join_condition, "semi")
            )
            sides = tile_members.join(probes, join_condition, "semi"), probes.select(
                "other.*"
            )
            member_nodes, probe_nodes = (
                df.selectExpr("largest AS arena", "node", "component") for df in sides
            )
            cross_pairs = prefilter(
                member_nodes.union(probe_nodes).distinct().join(contents, "node")
            )
        else:
            cross_pairs = _distinct_pairs(tile_members.join(probes, join_condition))
        remaining_pairs = scratch.materialize(cross_pairs.subtract(initial_pairs))
        new_edges = [
            scratch.materialize(find_edges(batch))
            for batch in _split_into_passes(remaining_pairs, contents)
        ]
        if all(edges.isEmpty() for edges in new_edges):
            return components
        known_edges = components.selectExpr("component AS low", "node AS high")
        return connected_components_from_edges(
            reduce(DataFrame.unionByName, new_edges, known_edges)
        )


def _split_into_passes(pairs: DataFrame, contents: DataFrame) -> list[DataFrame]:
    """Split pairs into one DataFrame per verification pass. Empty input gives an empty list."""
    num_pairs = pairs.count()
    if num_pairs <= PASS_PAIRS:
        return [pairs] if num_pairs else []
    num_passes = math.ceil(num_pairs / max(PASS_PAIRS, contents.count()))
    return [
        pairs.filter(f"pmod(xxhash64(low, high), {num_passes}) = {i}")
        for i in range(num_passes)
    ]


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Add each member's tile and bucket leader (its minimum node), dropping singleton buckets."""
    min_member = F.min(struct("node", "sketch"))
    candidates = with_leader(members, "bucket", "node", min_member, how="inner")
    return (
        candidates.withColumn("tiles", ceil(col("group_size") / TILE_MEMBERS))
        .withColumn("tile", pmod(xxhash64("node", "bucket"), "tiles"))
        .drop("group_size")
    )


def _spanning_pairs(tiled: DataFrame, is_candidate: LinkPredicate) -> DataFrame:
    """Pair each member with its bucket's leader and with its predecessor in sketch order.

    Large buckets also get a second tiling. A quarter of their members pair with their predecessor
    in that tiling instead of the leader, which connects clusters across tiles even when they are
    not similar to the leader.
    """
    tile_ids_expr = "if(tiles > 1, array(tile, tiles + pmod(xxhash64(bucket, node), tiles)), array(tile))"
    tiled = tiled.withColumn("tile", explode(expr(tile_ids_expr)))
    tile_window = Window.partitionBy("bucket", "tile").orderBy("sketch", "node")
    with_previous = tiled.withColumn(
        "previous", lag(struct("node", "sketch")).over(tile_window)
    )
    neighbors = (
        when(col("tiles") == 1, array("leader", "previous"))
        .when(expr("tile < tiles OR hash(bucket, node) % 4 = 0"), array("previous"))
        .otherwise(array("leader"))
    )
    pairs = with_previous.withColumn("other", explode(neighbors))
    sketch_filter = is_candidate(col("sketch"), col("other.sketch"))
    return _distinct_pairs(pairs.filter("other.node <> node").filter(sketch_filter))


def _multi_component_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of multi-component buckets and the probe rows to join to their tiles.

    Every cross-component pair has at least one node outside the bucket's largest component. Only
    those nodes are replicated to each tile as probes, so already connected buckets add no work.
    """
    component_sizes = members.groupBy("bucket", "tiles", "component").count()
    largest_components = (
        component_sizes.groupBy("bucket", "tiles")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("groups"),
        )
        .filter("groups > 1")
        .selectExpr(
            "bucket",
            "largest.component AS largest",
            "explode(sequence(0, tiles - 1)) AS tile",
        )
    )
    tile_members = members.join(largest_components, ["bucket", "tile"])
    return tile_members, tile_members.filter("component <> largest").selectExpr(
        "explode(sequence(0, tiles - 1)) AS visited",
        "struct(bucket, largest, node, sketch, component) AS other",
    )


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    endpoint_exprs = (
        "least(node, other.node) AS low",
        "greatest(node, other.node) AS high",
    )
    return pairs.selectExpr(*endpoint_exprs).distinct()
