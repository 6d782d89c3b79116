"""Resolve rename chains by pointer jumping, which takes log2(n) joins for a chain of length n."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from applytics.operators.joins import lookup
from applytics.sources.scratch import materialize, release


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Return ``final_name``, the number of ``hops`` to it, and ``in_cycle`` for each ``name``.

    Each ``name`` must have exactly one ``target``. A chain ends at a name that points to itself or has no outgoing
    pointer. A chain that enters a cycle ends at the cycle's smallest name: the first pass finds those names, and a
    second pass stops at them.
    """
    pointers = materialize(pointers)
    paths = _run_pointer_jumping(pointers)
    cyclic_paths = paths.filter(col("ending") == "ring")
    resolved = _format_resolved_chains(
        paths.filter(col("ending") == "end"), in_cycle=False
    )
    if cyclic_paths.isEmpty():
        return resolved
    target = when(col("least") == col("name"), col("name")).otherwise(col("target"))
    acyclic_pointers = pointers.join(
        cyclic_paths.select("name", "least"), "name"
    ).select("name", target.alias("target"))
    return resolved.union(
        _format_resolved_chains(
            _run_pointer_jumping(materialize(acyclic_pointers)), in_cycle=True
        )
    )


def _run_pointer_jumping(pointers: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its ``target``, until all have an ``ending``.

    ``least`` is the smallest name visited along a path. If both halves of a path have the same minimum,
    the path has traversed a full cycle, and that minimum is the cycle's smallest name.
    """
    paths = pointers.selectExpr(
        "name",
        "target",
        "target AS least",
        "if(name = target, 0L, 1L) AS hops",
        "if(name = target, 'end', NULL) AS ending",
    )
    is_unresolved = col("ending").isNull()
    while not paths.filter(is_unresolved).isEmpty():
        next_paths = paths.toDF(
            "target", "next_target", "next_least", "next_hops", "next_ending"
        )
        extended = lookup(
            paths.filter(is_unresolved), next_paths, ["target"], spread_by="name"
        ).selectExpr(
            "name",
            "coalesce(next_target, target) AS target",
            "least(least, next_least) AS least",
            "hops + coalesce(next_hops, 0) AS hops",
            """CASE WHEN next_target IS NULL THEN 'end'
                    WHEN next_ending IS NOT NULL THEN next_ending
                    WHEN least = next_least THEN 'ring' END AS ending""",
        )
        paths, previous_paths = (
            materialize(paths.filter(~is_unresolved).union(extended).hint("rebalance")),
            paths,
        )
        release(previous_paths)
    return paths


def _format_resolved_chains(paths: DataFrame, in_cycle: bool) -> DataFrame:
    return paths.select(
        "name",
        col("target").alias("final_name"),
        col("hops").cast("int"),
        lit(in_cycle).alias("in_cycle"),
    )
