"""Graph algorithms built on iterative joins. Each iteration is materialized to truncate lineage and save progress."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from blockweir.functions.events import POSITION, position
from blockweir.operators.combine import union_all
from blockweir.operators.joins import lookup_join, repeated_join
from blockweir.sources.scratch import materialized, scratch_folder

# Each search iteration writes only the updated nodes. Compact these deltas at this interval to keep the plan small.
_COMPACTION_INTERVAL = 8


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component``, the smallest node id connected to it.

    Edges with a null endpoint are ignored. Implements the alternating star contraction of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): a chain takes logarithmically many iterations,
    the number of edges never grows, and no iteration collects a node's adjacency list.
    """
    df = df.dropna(subset=[src_col, dst_col])
    with scratch_folder(df.sparkSession, "components") as folder:
        # Order nodes by hash during contraction to break up chains of ascending ids.
        endpoints = [
            struct(xxhash64(col).alias("priority"), F.col(col).alias("id"))
            for col in (src_col, dst_col)
        ]
        input_edges = df.select(
            greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
        ).distinct()
        input_edges = materialized(input_edges, f"{folder}/given")
        edges = input_edges.filter(F.col("high") != F.col("low"))
        for iteration in count():
            edges = materialized(
                _small_star(_large_star(edges)), f"{folder}/{iteration}"
            )
            if _is_star_forest(edges):
                break
        star_centres = (
            edges.unionByName(input_edges)
            .select(explode(array("high.id", "low.id")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low")["id"].alias("centre"))
        )
        component_ids = star_centres.groupBy("centre").agg(
            F.min("node").alias("component")
        )
        return materialized(
            lookup_join(star_centres, component_ids, "centre").select(
                "node", "component"
            )
        )


def earliest_arrivals(
    events: DataFrame, src_col: str, dst_col: str, origins: DataFrame
) -> DataFrame:
    """Traverse ``events`` as edges from the ``node`` values of ``origins``, in strictly increasing position order.

    Returns each reachable ``node`` with its minimum number of ``hops`` and its ``first_block``, the earliest
    arrival over paths of any length. Origins have 0 hops and a null ``first_block``. Each iteration expands only
    the nodes whose arrival just improved, until none improves. The edges are shuffled only once.
    """
    start_position = struct(*(lit(-1).cast("long").alias(name) for name in POSITION))
    edges = events.select(
        F.col(src_col).alias("node"),
        F.col(dst_col).alias("next"),
        position().alias("at"),
    )
    with scratch_folder(events.sparkSession, "arrivals") as folder, repeated_join(
        edges, "node"
    ) as join_edges:
        frontier = origins.select("node", start_position.alias("arrival")).distinct()
        deltas: list[DataFrame] = []
        for hops in count():
            frontier = materialized(
                frontier.withColumn("hops", lit(hops)), f"{folder}/frontier-{hops}"
            )
            deltas.append(frontier)
            if frontier.isEmpty():
                break
            if len(deltas) > _COMPACTION_INTERVAL:
                deltas = [
                    materialized(
                        _best_arrivals(union_all(deltas)), f"{folder}/reached-{hops}"
                    )
                ]
            frontier = _improved_arrivals(join_edges(frontier), union_all(deltas))
        first_block = nullif("arrival.block_number", lit(-1)).alias("first_block")
        return materialized(
            _best_arrivals(union_all(deltas)).select("node", "hops", first_block)
        )


def _improved_arrivals(frontier_edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the nodes one hop from the frontier that are reached for the first time or earlier than before."""
    valid_edges = frontier_edges.filter(F.col("at") > F.col("arrival"))
    return (
        union_all(
            [
                valid_edges.select(
                    F.col("next").alias("node"), F.col("at").alias("offer")
                ),
                visited,
            ]
        )
        .groupBy("node")
        .agg(F.min("offer").alias("offer"), F.min("arrival").alias("known"))
        .filter(F.col("known").isNull() | (F.col("offer") < F.col("known")))
        .select("node", F.col("offer").alias("arrival"))
    )


def _best_arrivals(visited: DataFrame) -> DataFrame:
    return visited.groupBy("node").agg(
        F.min("arrival").alias("arrival"), F.min("hops").alias("hops")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("via")).agg(
        F.min("low").alias("lowest")
    )
    joined = lookup_join(edges.withColumnRenamed("low", "via"), min_neighbours, "via")
    return joined.select("high", coalesce("lowest", "via").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    minimums = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, minimums, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    return (
        edges.select(explode(array("high.id", "low.id")).alias("node"), "high.id")
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            bool_or(F.col("node") == F.col("id")).alias("has_lower"),
        )
        .filter(F.col("has_lower") & (F.col("degree") > 1))
        .isEmpty()
    )
