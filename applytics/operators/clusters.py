"""Cluster spellings into connected components, with edges between spellings at edit distance 1."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    length,
    lit,
    md5,
    overlay,
    sequence,
    unhex,
    xxhash64,
)

from applytics.operators.joins import lookup
from applytics.session import task_count
from applytics.sources.scratch import materialize, scratch_scope

# Bounds per-task memory: two million edges at the default Arrow batch size.
BATCHES_PER_CHUNK = 200


def build_typo_edges(spellings: DataFrame) -> DataFrame:
    """Return edges (``node``, ``other``) that connect exactly the rows whose ``spelling`` is one edit apart.

    Each spelling gets a blocking key for every way to split it into a prefix, at most one character, and a suffix.
    Two spellings share a key if and only if they are at edit distance 1, so linking each to the key's smallest
    node is sufficient and avoids enumerating pairs. Each key has at most one spelling per character.
    """
    spelling = col("spelling")

    def build_blocking_key(prefix_length: Column, n_deleted: int) -> Column:
        remainder = overlay(spelling, lit(""), prefix_length + 1, lit(n_deleted))
        return unhex(md5(concat_ws(":", prefix_length.cast("string"), remainder)))

    prefix_length = col("head")
    return (
        spellings.repartition(task_count(spellings.sparkSession), "node")
        .select(
            "node",
            "spelling",
            explode(sequence(lit(0), length(spelling))).alias("head"),
        )
        .select(
            "node",
            explode(
                array(
                    build_blocking_key(prefix_length, 0),
                    build_blocking_key(prefix_length, 1),
                )
            ).alias("slot"),
        )
        .select("node", F.min("node").over(Window.partitionBy("slot")).alias("other"))
        .filter(col("node") != col("other"))
    )


def with_connected_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies the connected component of each ``node``."""
    # XXH64 is a bijection on 64-bit integers. Its pseudorandom ordering makes each contraction round remove
    # a constant fraction of a chain's nodes; in sorted order, a chain would shrink by only one node per round.
    hashed = xxhash64("node"), xxhash64("other")
    roots = _find_component_roots(
        edges.select(greatest(*hashed).alias("node"), least(*hashed).alias("other"))
    )
    joined = nodes.withColumn("_hashed", hashed[0]).join(
        roots.toDF("_hashed", "component"), "_hashed", "left"
    )
    return joined.withColumn("component", coalesce("component", "_hashed")).drop(
        "_hashed"
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component. Edges must point from the larger node to the smaller.

    Each task contracts its own edges in chunks. A node assigned to several local roots creates edges between
    those roots, and the much smaller graph of roots is solved recursively.
    """
    with scratch_scope() as keep:
        sorted_edges = edges.hint("rebalance", "node").sortWithinPartitions("node")
        local_roots = materialize(
            sorted_edges.mapInArrow(_contract_edges, "node long, local_root long")
        )
        parents = materialize(
            local_roots.groupBy("node").agg(F.min("local_root").alias("root"))
        )
        root_edges = (
            lookup(local_roots, parents, ["node"], spread_by="local_root")
            .filter(col("local_root") != col("root"))
            .select(col("local_root").alias("node"), col("root").alias("other"))
        )
        if root_edges.isEmpty():
            return keep(parents)
        global_roots = _find_component_roots(root_edges.distinct()).toDF(
            "root", "upper_root"
        )
        joined = lookup(parents, global_roots, ["root"], spread_by="node")
        return keep(
            materialize(
                joined.select("node", coalesce("upper_root", "root").alias("root"))
            )
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        yield _find_local_roots(
            np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
        )


def _find_local_roots(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node to its root using vectorized union-find.

    Larger roots are attached to smaller ones, with path compression, until both endpoints of every edge share a root.
    """
    nodes, inverse = np.unique(edges, return_inverse=True)
    endpoints = inverse.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch({"node": nodes, "local_root": nodes[roots]})
