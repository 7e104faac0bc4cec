"""Distributed connected components for graphs too large for a single machine.

This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows logarithmically with path length, not linearly.
A node's neighbours are only aggregated and joined, never collected into an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.joins import join_aggregate
from starhouse.scratch import stage, temporary_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    The roots themselves are omitted, as are nodes that only have self-loops.
    """
    spark = edges.sparkSession
    id_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    with temporary_folder(spark, "components") as scratch_dir:
        current_edges = stage(
            directed_edges.filter(F.col("node") != F.col("root")).distinct(),
            scratch_dir,
        )
        while not _has_converged(current_edges):
            current_edges = stage(
                _small_star(stage(_large_star(current_edges), scratch_dir)), scratch_dir
            )
        return stage(current_edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each source node's smallest neighbour. Edges point from larger to smaller ids."""
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among it and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_aggregate(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_aggregate(edges, _min_neighbours(edges), "node")
        .select(source_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one edge and never appears as a ``root``."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
