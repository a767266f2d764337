"""Connected components for grouping records linked by shared values, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.operators.joins import lookup_join
from offerline.scratch import materialize


def group_by_shared_values(
    memberships: DataFrame, member_column: str, value_column: str
) -> DataFrame:
    """Label each member that shares a value with another with the minimum member id in its component.

    Members that share a value are linked to one hub rather than pairwise, so the number of edges
    is linear in the number of members. ``memberships`` is read twice.
    """
    member_values = memberships.select(
        F.col(member_column).alias("a"), F.col(value_column).alias("shared")
    )
    hubs = (
        member_values.groupBy("shared")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(member_values, hubs, ["shared"]).select("a", "b")
    return connected_components(edges).withColumnRenamed("node", member_column)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` linked to another by an edge (``a``, ``b``), with its component's minimum node as ``group_id``.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each iteration relabels every node
    as the node with the smallest hash within two hops. A star collapses in one iteration, and any
    graph shrinks by a constant factor, so a chain needs O(log n) iterations.
    """
    mappings = []
    edges = _materialize_edges(input_edges)
    empty_mapping = edges.select(
        F.col("a").alias("node"), F.col("b").alias("name")
    ).limit(0)
    while not edges.isEmpty():
        mapping = materialize(_build_contraction_mapping(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _materialize_edges(_relabel_nodes(edges, mapping, "a", "b"))

    # Compose the mappings in reverse so that each join is only as large as the graph in that iteration.
    labels = mappings.pop() if mappings else empty_mapping
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, labels, "name")
    labels = materialize(labels)
    group_ids = labels.groupBy("name").agg(F.min("node").alias("group_id"))
    return lookup_join(labels, group_ids, ["name"]).drop("name")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _build_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.unionByName(edges.toDF("b", "a"))
    priorities = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("holder"),
        )
        for endpoint in "ab"
    )
    one_hop_minima = symmetric_edges.groupBy("b").agg(
        F.min(F.least(*priorities)).alias("least")
    )
    return (
        lookup_join(symmetric_edges, one_hop_minima, ["b"])
        .groupBy(F.col("a").alias("node"))
        .agg(F.min("least")["holder"].alias("name"))
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    relabeled = df
    for column in columns:
        new_labels = mapping.select(
            F.col("node").alias(column), F.col("name").alias("_new_name")
        )
        joined = lookup_join(relabeled, new_labels, [column], "left", origin=df)
        relabeled = joined.withColumn(column, F.coalesce("_new_name", column)).drop(
            "_new_name"
        )
    return relabeled
