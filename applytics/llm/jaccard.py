"""Exact Jaccard similarity self-join on word shingles, using count vectors indexed in R-trees.

Each document's shingles are hashed into buckets to form a count vector. An R-tree over the vectors yields
candidate pairs whose overlap upper bound meets the threshold (see :mod:`applytics.llm.rtree`), and the
candidates are then verified against their shingle sets.

An index over the whole corpus would not fit in one task, so sets are grouped by pivot, a blocking key derived
from a shared rare shingle (see :mod:`applytics.llm.prefixes`). Matching sets always share a pivot, and each pair
is counted only under its smallest shared pivot. Most documents have no pivot, so their text is not shuffled.

Identical sets are deduplicated before the join. A pivot group too large for one task is split into size-bounded
partitions (slabs), and each pair of slabs (a tile) gets its own R-tree. An R-tree cannot prune a dense group of
near-duplicates, so such groups are first verified as cliques (see :mod:`applytics.llm.cliques`) and only the
remaining pairs are compared. Each tile returns a spanning forest and link counts rather than its matching pairs.
Shingles are compared by their 64-bit fingerprints.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from applytics.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    element_row_indices,
    slice_by_budget,
)
from applytics.llm.bundles import BUNDLE_BYTES, BundledCorpus, assign_buckets
from applytics.llm.cliques import build_clique_forest, find_cliques
from applytics.llm.corpus import with_join_hint, row_key, stored, texts
from applytics.llm.prefixes import with_pivots
from applytics.llm.rtree import PackedRTree, meets_jaccard_threshold
from applytics.llm.shingles import ShingleSets
from applytics.operators.clusters import with_connected_component
from applytics.operators.joins import lookup
from applytics.sources.scratch import scratch_scope

SLAB_BYTES = 1 << 20
# Bytes charged per set on top of its text size; limits a slab to roughly a thousand sets.
_SET_OVERHEAD = 1024

_FEWEST_GROUPS = 8
_MOST_DIMENSIONS = 1024
_SHINGLES_PER_DIMENSION = 4
_WORD_BATCH_SIZE = 1 << 19

# Together these columns form a 128-bit digest of a shingle set.
_DIGEST_COLUMNS = ["set_hash", "set_check"]
_FOREST_SCHEMA = "node long, other long, n_links long"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    bundle_bytes: int = BUNDLE_BYTES,
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the row's connected component, including its own) and ``n_links`` (the number of other
    rows directly linked to it).

    Null and empty texts have no shingles and never match. Texts are never truncated. Rows with duplicate or
    null ids, including fully duplicated rows, are treated as separate documents; ``component_id`` is null only
    if every id in the cluster is null. Empty input returns no rows. Other columns are ignored.
    """
    clusters = _assign_clusters(
        docs, shingle_words, threshold, bundle_bytes, slab_bytes
    )
    return clusters.select(
        "row_key.doc_id",
        "n_shingles",
        col("first_row.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_near_duplicates` cluster, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the row. Rows with no words are always kept.
    """
    linked = _assign_clusters(
        docs, shingle_words, threshold, BUNDLE_BYTES, SLAB_BYTES
    ).filter(col("n_links") > 0)
    key_counts = linked.groupBy("row_key").agg(
        count_if(col("row_key") == col("first_row")).alias("n_first")
    )
    # Keys to drop (n_first = 0), plus retained keys that are shared by several rows (n_first > 1).
    duplicate_keys = stored(key_counts.filter(col("n_first") != 1))
    keyed_rows = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    deduped = keyed_rows.join(
        with_join_hint(duplicate_keys.select("row_key")), "row_key", "left_anti"
    )
    if not (tied_keys := duplicate_keys.filter(col("n_first") > 1)).isEmpty():
        tied_rows = keyed_rows.join(
            with_join_hint(tied_keys.select("row_key")), "row_key", "left_semi"
        )
        representatives = tied_rows.groupBy("row_key").agg(
            min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        )
        deduped = deduped.unionByName(representatives)
    return deduped.select("row.*")


def _assign_clusters(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    bundle_bytes: int,
    slab_bytes: int,
) -> DataFrame:
    """Return ``row_key``, ``n_shingles``, ``n_links`` and ``first_row`` (the cluster representative's key) per row."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    with scratch_scope() as retain:
        bundles = BundledCorpus.deal(
            texts(docs).withColumn("text_hash", row_key().text_hash), bundle_bytes
        )
        min_similarity = Fraction(threshold).limit_denominator(1_000_000)
        rows = with_pivots(bundles, shingle_words, min_similarity).withColumn(
            "row_key", struct("doc_id", "text_hash")
        )

        sort_key = struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
        sets = stored(
            rows.filter(col("n_shingles") > 0)
            .groupBy(*_DIGEST_COLUMNS)
            .agg(
                count("*").alias("n_rows"),
                F.min(sort_key).alias("first"),
                *(first(column).alias(column) for column in ("pivots", "text")),
            )
            .filter((col("n_rows") > 1) | col("text").isNotNull())
            .withColumn("node", monotonically_increasing_id())
        )
        cliques = find_cliques(
            _find_skewed_sets(sets, slab_bytes), shingle_words, min_similarity
        )
        tiles = _assign_tiles(sets, cliques, slab_bytes).groupBy(
            "pivot", "low_slab", "high_slab"
        )
        tile_forests = tiles.applyInArrow(
            lambda tile: _link_similar_sets(tile, shingle_words, min_similarity),
            _FOREST_SCHEMA,
        )
        forest = stored(tile_forests.unionByName(build_clique_forest(cliques)))

        row_digests = rows.select("row_key", "n_shingles", *_DIGEST_COLUMNS)
        clustered = lookup(
            row_digests,
            _cluster_sets(sets, forest),
            _DIGEST_COLUMNS,
            spread_by="row_key",
        )
        first_row = coalesce("first.row_key", "row_key")
        n_links = zeroifnull("n_links")
        result = clustered.select(
            "row_key",
            "n_shingles",
            first_row.alias("first_row"),
            n_links.alias("n_links"),
        )
        return retain(stored(result))


def _members(sets: DataFrame) -> DataFrame:
    """Explode sets to one row per ``pivot`` and add ``load``, the set's estimated size in bytes within a slab."""
    return sets.select(
        "*",
        (octet_length("text") + _SET_OVERHEAD).alias("load"),
        explode("pivots").alias("pivot"),
    )


def _find_skewed_sets(sets: DataFrame, slab_bytes: int) -> DataFrame:
    """Return the sets in pivot groups larger than one slab, with the pivot of their largest group as ``crowd``."""
    members = _members(sets)
    skewed_pivots = stored(
        members.groupBy("pivot")
        .agg(F.sum("load").alias("load"))
        .filter(col("load") > slab_bytes)
    )
    skewed_nodes = stored(
        lookup(
            members.select("node", "pivot"),
            skewed_pivots,
            ["pivot"],
            spread_by="node",
            how="inner",
        )
        .groupBy("node")
        .agg(max_by("pivot", struct("load", "pivot")).alias("crowd"))
    )
    return sets.select("node", "n_rows", "text").join(
        with_join_hint(skewed_nodes), "node"
    )


def _assign_tiles(sets: DataFrame, cliques: DataFrame, slab_bytes: int) -> DataFrame:
    """Assign each set to a slab in each of its pivot groups, and replicate it to every tile containing that slab.

    A group's largest clique occupies the last slabs. These are paired only with the preceding ``n_loose`` slabs,
    which hold all other sets.
    """
    sets = sets.select("node", "set_hash", "n_rows", "text", "pivots")
    cliques = with_join_hint(cliques.drop("n_rows"))
    n_slabs = least(ceil(F.sum("load") / slab_bytes), count("*"))
    largest = F.max(when(col("clique").isNotNull(), struct("n_slabs", "clique")))
    layouts = stored(
        _members(sets)
        .join(cliques, "node", "left")
        .groupBy("pivot", "clique")
        .agg(n_slabs.alias("n_slabs"))
        .groupBy("pivot")
        .agg(
            F.sum("n_slabs").alias("n_slabs"),
            (F.sum("n_slabs") - zeroifnull(largest.n_slabs)).alias("n_loose"),
            largest.clique.alias("largest_clique"),
        )
        .filter((col("n_slabs") > 1) | (col("n_loose") == 0))
    )
    is_loose = coalesce(col("clique") != col("largest_clique"), lit(True))
    slab_hash = xxhash64("set_hash")
    n_total = col("n_slabs")
    n_loose = col("n_loose")
    return (
        lookup(
            _members(sets.join(cliques, "node", "left")),
            layouts,
            ["pivot"],
            spread_by="node",
        )
        .fillna({"n_slabs": 1, "n_loose": 1})
        .filter(n_loose > 0)
        .withColumn(
            "slab",
            when(is_loose, pmod(slab_hash, n_loose)).otherwise(
                n_loose + pmod(slab_hash, n_total - n_loose)
            ),
        )
        .withColumn(
            "other_slab",
            explode(sequence(lit(0), when(is_loose, n_total).otherwise(n_loose) - 1)),
        )
        .withColumns(
            {
                "low_slab": least("slab", "other_slab"),
                "high_slab": greatest("slab", "other_slab"),
            }
        )
        .select(
            "pivot",
            "low_slab",
            "high_slab",
            "slab",
            "node",
            "n_rows",
            "clique",
            "pivots",
            "text",
        )
    )


def _cluster_sets(sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Return each digest's cluster representative (``first``) and the link count of each of its rows (``n_links``)."""
    edges = forest.filter(col("node") != col("other"))
    components = stored(
        with_connected_component(
            sets.select(*_DIGEST_COLUMNS, "node", "n_rows", "first"), edges
        )
    )
    representatives = stored(
        components.groupBy("component").agg(F.min("first").alias("first"))
    )
    external_link_counts = forest.groupBy("node").agg(F.sum("n_links").alias("outward"))
    return stored(
        lookup(
            components.drop("first"), representatives, ["component"], spread_by="node"
        )
        .join(external_link_counts, "node", "left")
        .select(
            *_DIGEST_COLUMNS,
            "first",
            (col("n_rows") - 1 + zeroifnull("outward")).alias("n_links"),
        )
    )


def _build_count_vectors(sets: ShingleSets) -> np.ndarray:
    n_dims = int(
        np.clip(
            sets.sizes.mean() // _SHINGLES_PER_DIMENSION,
            _FEWEST_GROUPS,
            _MOST_DIMENSIONS,
        )
    )
    flat_indices = sets.row * n_dims + assign_buckets(sets.tokens, n_dims).astype(
        np.int64
    )
    return np.bincount(flat_indices, minlength=len(sets.sizes) * n_dims).reshape(
        -1, n_dims
    )


class _SetBitmaps:
    """Bitmap encoding of sets for computing intersection sizes. Only items found in two or more sets get a bit."""

    def __init__(self, row: np.ndarray, items: np.ndarray, n_rows: int):
        codes, _ = pd.factorize(items)
        is_shared = np.bincount(codes) > 1
        mask = is_shared[codes]
        bits = lengths_to_offsets(is_shared)[codes[mask]]
        self._words = np.zeros((n_rows, is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            self._words.reshape(-1),
            row[mask] * self._words.shape[1] + bits // 64,
            1 << (bits % 64).astype("u8"),
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps = np.zeros(len(left), np.int64)
        for batch in slice_by_budget(
            np.full(len(left), self._words.shape[1]), _WORD_BATCH_SIZE
        ):
            overlaps[batch] = np.bitwise_count(
                self._words[left[batch]] & self._words[right[batch]]
            ).sum(axis=1)
        return overlaps


def _link_similar_sets(
    tile: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.Table:
    """Return the spanning forest root and the number of linked rows for each set with a match in the tile."""
    sets = ShingleSets(tile["text"], shingle_words)
    n_rows = tile["n_rows"].to_numpy()
    shingle_bitmaps = _SetBitmaps(sets.row, sets.tokens, len(tile))
    pivots, n_pivots = from_lists(tile["pivots"])
    is_smaller = pivots < tile["pivot"][0].as_py()
    smaller_pivots = _SetBitmaps(
        element_row_indices(n_pivots)[is_smaller], pivots[is_smaller], len(tile)
    )
    low_slab = tile["low_slab"][0].as_py()
    high_slab = tile["high_slab"][0].as_py()
    tree = PackedRTree(
        _build_count_vectors(sets),
        None if low_slab == high_slab else tile["slab"].to_numpy() == low_slab,
    )
    clique = tile["clique"].fill_null(0).to_numpy()
    has_clique = tile["clique"].is_valid().to_numpy()

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for left, right in tree.candidate_pairs(threshold):
        in_same_clique = (
            has_clique[left] & has_clique[right] & (clique[left] == clique[right])
        )
        should_verify = ~in_same_clique & (smaller_pivots.overlaps(left, right) == 0)
        left = left[should_verify]
        right = right[should_verify]
        is_match = meets_jaccard_threshold(
            shingle_bitmaps.overlaps(left, right),
            sets.sizes[left] + sets.sizes[right],
            threshold,
        )
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, n_rows[right])
        np.add.at(n_links, right, n_rows[left])
        roots = _union_roots(roots, left, right)
    nodes = tile["node"].to_numpy()
    return pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a fully path-compressed union-find forest and return the updated roots."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
