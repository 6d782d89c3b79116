"""A Merkle manifest of a corpus: one root hash that commits to every row, and a short inclusion proof per row.

Rows are the leaves of one tree per group, such as a language. The roots of those trees, the subroots, are the leaves
of a top-level tree. A parent is the SHA-256 of the hexadecimal digests of up to ``fanout`` consecutive nodes.

Only every ``stride``-th level is stored. Between two stored levels, a tree splits into aligned subtrees of bounded
size. To build proofs, each subtree is recomputed from its stored descendants, gives each of them its sibling
digests followed by the subtree's own proof, and is then discarded. No aggregation group holds more than one subtree,
however large the tree is, and all steps are native Spark.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from applytics.llm.corpus import with_join_hint, stored
from applytics.operators import running
from applytics.operators.joins import lookup
from applytics.operators.rows import with_pushdown_barrier
from applytics.sources.files import FileSystem
from applytics.sources.scratch import scratch_scope

MAX_SUBTREE_SIZE = 4096

# Columns of every stored node: its tree key, its position within its level, that level's size, and its digest.
_NODE_COLUMNS = ("tree", "position", "width", "node")
_PROOF_SCHEMA = "array<struct<left string, right string>>"


@dataclass(frozen=True)
class ManifestLayout:
    """The ``fields`` hashed into each leaf, the column that groups rows into trees, and the shape of the trees."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fanout: int = 2
    stride: int = 6

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.stride < 1 or self.span > MAX_SUBTREE_SIZE:
            raise ValueError(
                f"fanout must be 2 or more, stride 1 or more, and their power at most {MAX_SUBTREE_SIZE}"
            )

    @property
    def span(self) -> int:
        """The number of nodes in a stored level under one node of the next stored level."""
        return self.fanout**self.stride

    def leaf(self) -> Column:
        """Return a row's digest. Each field is encoded as ``<bytes>:<text>``, or as ``-`` if it is null."""
        values = (col(field).cast("string") for field in self.fields)
        encoded = (
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
        return sha2(concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the per-group trees and the top-level tree, lowest first. ``root`` is None if empty."""

    layout: ManifestLayout
    row_levels: Sequence[DataFrame]
    group_levels: Sequence[DataFrame]
    root: str | None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        header = json.loads(FileSystem(spark, path).read_text(f"{path}/manifest.json"))
        levels = (
            [spark.read.parquet(f"{path}/{name}") for name in header[part]]
            for part in ("rows", "groups")
        )
        return cls(ManifestLayout(**header["layout"]), *levels, header["root"])


def write_manifest(
    docs: DataFrame, path: str, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Write a manifest of all rows to the new directory ``path``. The texts are read once; only digests are shuffled.

    Leaves are sorted by ascending ``doc_id`` and groups in byte order, both with nulls first. In a level with several
    nodes, each run of siblings gets a parent, even a final run of one. A group's only leaf is its own subroot.

    Null and empty values hash differently, and texts are never truncated. Rows with equal ids are sorted by digest,
    and each duplicate row gets its own leaf. Empty input has no root. Other columns are ignored.
    """
    spark = docs.sparkSession

    def write_levels(part: str, leaves: DataFrame, order: Sequence[str]) -> list[str]:
        aggregates = dict(
            position=running.total(lit(1)), width=running.group_total(lit(1))
        )
        level = running.with_running_aggregates(
            leaves, ["tree"], order, **aggregates
        ).drop("row")
        level_paths = []
        while True:
            level_paths.append(f"{part}/level-{len(level_paths) * layout.stride}")
            level.write.parquet(f"{path}/{level_paths[-1]}")
            level = spark.read.schema(level.schema).parquet(f"{path}/{level_paths[-1]}")
            if level.filter("width > 1").isEmpty():
                return level_paths
            level = _build_next_level(level, layout)

    with scratch_scope():
        leaves = docs.select(
            _tree_key(col(layout.group_by)),
            layout.leaf().alias("node"),
            col("doc_id").cast("long"),
            # Used only as a tiebreaker between duplicate rows.
            monotonically_increasing_id().alias("row"),
        )
        row_paths = write_levels("rows", leaves, ["doc_id", "node", "row"])
        subroots = spark.read.parquet(f"{path}/{row_paths[-1]}").select(
            col("tree").alias("group"), "node"
        )
        group_paths = write_levels(
            "groups", subroots.select("*", _tree_key(lit(None))), ["group"]
        )
    root_row = spark.read.parquet(f"{path}/{group_paths[-1]}").first()
    header = {
        "layout": asdict(layout),
        "rows": row_paths,
        "groups": group_paths,
        "root": root_row and root_row.node,
    }
    FileSystem(spark, path).create_text(f"{path}/manifest.json", json.dumps(header))
    return Manifest.read(spark, path)


def build_inclusion_proofs(
    manifest: Manifest, ids: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for all leaves, or only those in ``ids``.

    A proof has one step per level, from the leaf through the subroot to the root. Each step holds the concatenated
    digests of the ``left`` and ``right`` siblings. With ``ids``, only the subtrees above those leaves are recomputed.
    Null and unknown ids produce no rows, and duplicate ids count once.
    """
    leaves, *upper_levels = manifest.row_levels
    if ids is None:
        return _build_proofs(manifest, [leaves, *upper_levels])
    ids = stored(ids.select(col("doc_id").cast("long")).distinct())
    target_leaves = stored(
        lookup(leaves, ids, ["doc_id"], spread_by="position", how="left_semi").select(
            "tree", "position"
        )
    )

    def prune_level(level: DataFrame, level_index: int) -> DataFrame:
        span = manifest.layout.span
        subtree_keys = stored(
            target_leaves.selectExpr(
                "tree", f"position div {span ** (level_index + 1)} AS subtree"
            ).distinct()
        )
        nodes = level.withColumn("subtree", expr(f"position div {span}"))
        return nodes.join(
            with_join_hint(subtree_keys), subtree_keys.columns, "left_semi"
        ).drop("subtree")

    proofs = _build_proofs(
        manifest,
        [
            prune_level(level, level_index)
            for level_index, level in enumerate(manifest.row_levels)
        ],
    )
    return lookup(proofs, ids, ["doc_id"], spread_by="proof", how="left_semi")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. Comparing it with a trusted root is enough to verify the row."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def verify_corpus(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of the corpus, adding ``folded_root`` and ``verified`` to the :func:`build_inclusion_proofs` columns.

    For each leaf, the matching row in the copy is hashed and combined with the leaf's proof. The matching row is the
    one with the same content or, failing that, the new row with the same id and the smallest digest. If neither
    exists, ``folded_root`` is null. A new row that replaces no leaf is returned with only its ``doc_id`` and fails
    verification. Duplicate rows in the copy count once, and null ids compare as equal.
    """
    leaves, *upper_levels = manifest.row_levels
    key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    copy_leaves = docs.select(
        key, manifest.layout.leaf().alias("node"), lit(True).alias("is_new")
    )
    unmatched = stored(
        copy_leaves.union(leaves.select(key, "node", lit(False)))
        .groupBy("key", "node")
        .agg(F.min("is_new").alias("is_new"), F.max("is_new").alias("is_offered"))
        .filter("is_new = is_offered")
    )
    replacements = unmatched.groupBy("key").agg(
        F.min(when(col("is_new"), col("node"))).alias("stand_in"),
        F.min("is_new").alias("are_all_new"),
    )
    changes = stored(lookup(unmatched, stored(replacements), ["key"], spread_by="node"))
    missing = changes.filter("NOT is_new").select("node", "is_offered", "stand_in")
    actual_digest = when(col("is_offered").isNull(), col("node")).otherwise(
        col("stand_in")
    )
    leaves_to_verify = lookup(leaves, missing, ["node"], spread_by="position").select(
        *leaves.columns, actual_digest.alias("claim")
    )

    with_roots = with_pushdown_barrier(
        _build_proofs(manifest, [leaves_to_verify, *upper_levels]),
        folded_root=compute_root_from_proof(col("claim"), col("proof")),
    )
    added = changes.filter("is_new AND (are_all_new OR node != stand_in)").select(
        "key.doc_id"
    )
    results = with_roots.drop("claim").unionByName(added, allowMissingColumns=True)
    return results.withColumn(
        "verified", coalesce(col("folded_root") == col("root"), lit(False))
    )


def find_corrupt_nodes(manifest: Manifest) -> DataFrame:
    """Return the manifest's stored nodes that differ from the digests recomputed from their stored descendants.

    Corruption in a stored level invalidates the proofs of many intact rows; this narrows it down to one subtree. A
    node is identified by ``part`` (``rows``, ``subroots``, ``groups`` or ``root``), ``group``, ``level`` and
    ``position``. Each row has the ``stored`` and ``regenerated`` digests, either of which is null if missing. An
    intact manifest, including that of an empty table, returns no rows.
    """
    layout = manifest.layout
    row_levels = manifest.row_levels
    group_levels = manifest.group_levels

    def find_mismatches(
        part: str, level: int, stored_nodes: DataFrame, recomputed_nodes: DataFrame
    ) -> DataFrame:
        stored_nodes = stored_nodes.selectExpr("tree", "position", "node AS stored")
        joined = stored_nodes.join(
            recomputed_nodes.withColumnRenamed("node", "regenerated"),
            ["tree", "position"],
            "full",
        )
        key_exprs = (
            f"'{part}' AS part",
            "tree.name AS group",
            f"{level} AS level",
            "position",
        )
        return joined.filter("NOT stored <=> regenerated").selectExpr(
            *key_exprs, "stored", "regenerated"
        )

    mismatches = [
        find_mismatches(
            part, level_index * layout.stride, upper, _build_next_level(lower, layout)
        )
        for part, levels in (("rows", row_levels), ("groups", group_levels))
        for level_index, (lower, upper) in enumerate(pairwise(levels), start=1)
    ]
    subroots = group_levels[0].selectExpr("group AS tree", "0L AS position", "node")
    root = (
        row_levels[0]
        .sparkSession.range(1)
        .select(_tree_key(lit(None)), "id", lit(manifest.root).cast("string"))
    )
    mismatches.append(find_mismatches("subroots", 0, subroots, row_levels[-1]))
    mismatches.append(
        find_mismatches("root", 0, root.toDF(*subroots.columns), group_levels[-1])
    )
    return reduce(DataFrame.union, mismatches)


def _tree_key(name: Column) -> Column:
    """Wrap the tree name in a struct to make it a null-safe join key."""
    return struct(name.cast("string").alias("name")).alias("tree")


def _build_subtrees(level: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Return one row per node of the next stored level, with its ``members`` and the ``levels`` of digests up to it.

    For each of those levels except the last, ``spans`` holds the number of members under one of its nodes.
    """

    def hash_parents(nodes: Column) -> Column:
        starts = sequence(lit(1), size(nodes), lit(layout.fanout))
        return transform(
            starts,
            lambda start: sha2(
                array_join(F.slice(nodes, start, layout.fanout), ""), 256
            ),
        )

    member = struct(
        "position",
        *(
            column
            for column in level.columns
            if column not in ("tree", "position", "width")
        ),
    )
    spans = F.filter(
        lit([layout.fanout**height for height in range(layout.stride)]),
        lambda span: span < col("width"),
    )
    grouped = (
        level.groupBy(
            "tree", "width", expr(f"position div {layout.span}").alias("subtree")
        )
        .agg(sort_array(collect_list(member)).alias("members"))
        .select(
            "tree",
            "width",
            col("subtree").alias("position"),
            "members",
            spans.alias("spans"),
        )
    )
    base_level = array("members.node")
    levels = aggregate(
        "spans",
        base_level,
        lambda acc, _: array_append(acc, hash_parents(element_at(acc, -1))),
    )
    return with_pushdown_barrier(grouped, levels=levels)


def _build_next_level(level: DataFrame, layout: ManifestLayout) -> DataFrame:
    parents = _build_subtrees(level.select(*_NODE_COLUMNS), layout).withColumn(
        "node", element_at("levels", -1)[0]
    )
    return parents.withColumn(
        "width", expr(f"(width - 1) div {layout.span} + 1")
    ).select(*_NODE_COLUMNS)


def _descend(
    roots: DataFrame, levels: Sequence[DataFrame], layout: ManifestLayout
) -> DataFrame:
    """Propagate the ``proof`` and any other columns of each ``tree``'s root down to its leaves, extending the proof."""

    def with_proof(member: Column, member_index: Column) -> Column:
        def build_proof_step(span: Column, height: Column) -> Column:
            node_index = floor(member_index / span).cast("int")
            n_left = node_index % layout.fanout
            nodes = get("levels", height)
            left = F.slice(nodes, node_index - n_left + 1, n_left)
            right = F.slice(nodes, node_index + 2, layout.fanout - n_left - 1)
            return struct(
                array_join(left, "").alias("left"), array_join(right, "").alias("right")
            )

        return member.withField(
            "proof", concat(transform("spans", build_proof_step), "proof")
        )

    inherited_columns = [column for column in roots.columns if column != "proof"]
    frontier = roots.withColumn("position", lit(0).cast("long"))
    # The highest level holds the roots themselves, so skip it unless it is the only level.
    for level in reversed(levels[:-1] or levels):
        subtrees = _build_subtrees(level, layout).join(
            frontier.select("position", *roots.columns), ["tree", "position"]
        )
        frontier = subtrees.select(
            *inherited_columns, inline(transform("members", with_proof))
        )
    return frontier


def _build_proofs(manifest: Manifest, row_levels: Sequence[DataFrame]) -> DataFrame:
    root = manifest.group_levels[-1].select(
        "tree", array().cast(_PROOF_SCHEMA).alias("proof")
    )
    subroots = _descend(root, manifest.group_levels, manifest.layout)
    leaves = _descend(
        subroots.selectExpr("group AS tree", "proof", "node AS subroot"),
        row_levels,
        manifest.layout,
    )
    extra_columns = (
        column
        for column in row_levels[0].columns
        if column not in (*_NODE_COLUMNS, "doc_id")
    )
    expected_root = lit(manifest.root).cast("string").alias("root")
    return leaves.select(
        "doc_id",
        col("node").alias("leaf"),
        "subroot",
        expected_root,
        "proof",
        *extra_columns,
    )
