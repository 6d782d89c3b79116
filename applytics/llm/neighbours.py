"""Approximate nearest neighbour search by cosine similarity, using an NN-descent graph and greedy beam search.

NN-descent starts from random neighbours and relies on a neighbour of a neighbour being a likely neighbour. A node's
neighbourhood consists of the node, its neighbours and its nearest reverse neighbours. Each pass compares the members
of every neighbourhood pairwise, and each node keeps its nearest candidates. Search maintains a beam of the nearest
nodes seen so far and expands the best unexpanded ones until none remain.

Both process nodes or queries in blocks. A block fetches each vector it needs once, with a join, and the block size
bounds task memory. All comparisons use double precision, and a *score* is the cosine similarity minus one, which
preserves precision for near-duplicate vectors. A vector is shuffled in half precision only if it has no neighbour
close enough for quantization error to matter. Final results are rescored on the original vectors.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    array_remove,
    array_repeat,
    array_union,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from applytics.llm.arrays import (
    from_binary,
    from_lists,
    element_row_indices,
    pad_rows,
    concat_ranges,
    find_runs,
    slice_by_budget,
    to_binary,
    to_lists,
)
from applytics.llm.bundles import lookup_indices
from applytics.llm.corpus import with_join_hint, stored
from applytics.operators import running
from applytics.operators.joins import lookup
from applytics.operators.rows import top_n_per_key
from applytics.sources.scratch import release

log = logging.getLogger(__name__)

# Maximum number of vector components and of neighbourhoods per block.
BLOCK_COMPONENTS, BLOCK_CIRCLES = 1 << 24, 10_000

_SCORE_BATCH_SIZE = 1 << 19
_CANDIDATES_PER_NEIGHBOURHOOD = 4
_RANDOM_ENTRY_POINTS = 8
_UNKNOWN_SCORE = -3.0

_LINKS_SCHEMA = (
    "node long, neighbours array<long>, scores array<float>, is_fresh array<boolean>"
)
_CANDIDATES_SCHEMA = "node long, neighbours binary, scores binary"
_BEAMS_SCHEMA = "query_id long, code binary, nodes array<long>, scores array<float>, is_open array<boolean>"


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest neighbour index backed by materialized DataFrames.

    ``points`` has one ``node`` per distinct ``vector``, and ``codes`` has the binary ``code`` used to shuffle it.
    ``members`` maps each ``vec_id`` to its node, and ``links`` lists each node's ``neighbours``, nearest first.
    """

    points: DataFrame
    codes: DataFrame
    members: DataFrame
    links: DataFrame
    n_nodes: int
    dimension: int
    degree: int


def build_graph(
    vectors: DataFrame,
    degree: int = 48,
    *,
    max_passes: int = 12,
    tolerance: float = 0.15,
    exact_within: float = 1e-3,
) -> NeighbourGraph:
    """Index the valid rows of ``vectors`` (``vec_id``, ``embedding``), with ``degree`` neighbours per node.

    NN-descent stops after ``max_passes``, or once the fraction of links replaced in a pass is at most ``tolerance``.
    A vector keeps full precision once it has a neighbour within cosine distance ``exact_within``; at 2 or more, all do.

    Rows are dropped if the id is null, or if the vector is null, empty or zero or has a null or non-finite component.
    Shorter vectors are treated as zero-padded. They are shuffled unpadded, but tasks pad them to the longest length,
    so a single very long vector reduces the size of every block. Duplicate ids are indexed once, using the minimum
    vector. Identical vectors share one node, regardless of how many there are. Other columns are ignored.
    """
    valid_df = stored(_clean_vectors(vectors))
    distinct_df = stored(
        valid_df.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    )
    n_nodes, dimension = distinct_df.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    numbered_df = running.with_running_aggregates(
        distinct_df, [], ["first_id"], node=running.total(lit(1))
    )
    encoded_df = stored(
        numbered_df.select(
            "node",
            "vector",
            _encode_vector(np.float16).alias("rounded"),
            _encode_vector().alias("exact"),
        )
    )
    points = encoded_df.select("node", "vector")
    members = stored(
        lookup(valid_df, points, ["vector"], spread_by="vec_id").drop("vector")
    )
    release(valid_df, distinct_df)

    neighbours = array_remove(_sample_nodes("node", degree, n_nodes), col("node"))
    links = points.select("node", neighbours.alias("neighbours")).withColumns(
        _init_score_columns("neighbours", "is_fresh")
    )
    # Cap scores involving quantized vectors. A pair at the cap is close enough for both to use full precision next pass.
    max_quantized_score = -exact_within / 2

    def graph_from_links(links: DataFrame) -> NeighbourGraph:
        has_near_duplicate = greatest(get("scores", 0), lit(-2)) >= -exact_within
        worst_score = (
            coalesce(get("scores", degree - 1), lit(_UNKNOWN_SCORE))
            .cast("float")
            .alias("to_beat")
        )
        near_duplicates = stored(
            links.filter(has_near_duplicate).select("node", worst_score)
        )
        other_nodes = links.filter(~has_near_duplicate)
        exact_codes = encoded_df.select("node", col("exact").alias("code")).join(
            with_join_hint(near_duplicates), "node"
        )
        codes = stored(
            exact_codes.union(
                encoded_df.select("node", "rounded").join(
                    other_nodes.select("node", worst_score), "node"
                )
            )
        )
        release(near_duplicates)
        return NeighbourGraph(points, codes, members, links, n_nodes, dimension, degree)

    graph = graph_from_links(links)
    for _ in range(max_passes):
        graph, previous_graph = (
            graph_from_links(_descend(graph, max_quantized_score)),
            graph,
        )
        release(previous_graph.links, previous_graph.codes)
        if _count_flags(graph.links, "is_fresh") <= tolerance * n_nodes * degree:
            return graph
    log.warning("the neighbour graph had not settled after %d passes", max_passes)
    return graph


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int = 5, *, beam_width: int = 96
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties are broken by the smaller id. A larger ``beam_width`` improves recall
    at a higher cost. Queries are filtered and deduplicated as in :func:`build_graph`. A query with fewer than ``k``
    candidates returns all of them, so an empty index or empty ``queries`` produces no rows.
    """
    beam_width = max(beam_width, k + 1)
    valid_queries = stored(
        _clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    neighbourhoods = stored(
        _build_neighbourhoods(graph.links, graph.degree).select("node", "members")
    )

    # Every query starts from a few random entry points, plus its own node if its vector is in the index.
    random_entry_points = _sample_nodes(
        "query_id",
        beam_width if graph.n_nodes <= beam_width else _RANDOM_ENTRY_POINTS,
        graph.n_nodes,
    )
    entry_points = array_union(array_compact(array("node")), random_entry_points)
    beams = stored(
        lookup(valid_queries, graph.points, ["vector"], spread_by="query_id")
        .select(
            "query_id",
            _encode_vector(dimension=graph.dimension).alias("code"),
            entry_points.alias("nodes"),
        )
        .withColumns(_init_score_columns("nodes", "is_open"))
    )
    is_active = array_contains("is_open", True)
    while n_open := _count_flags(beams, "is_open"):
        n_blocks = _choose_block_count(graph, n_open)
        advanced_beams = _advance_beams(
            beams.filter(is_active), neighbourhoods, graph, beam_width, n_blocks
        )
        beams, previous_beams = (
            stored(advanced_beams.unionByName(beams.filter(~is_active))),
            beams,
        )
        release(previous_beams)
    release(neighbourhoods)

    # Ties are broken by id, so only a node's k + 1 smallest ids can appear in the result.
    smallest_ids = top_n_per_key(graph.members, ["node"], ["vec_id"], k + 1).groupBy(
        "node"
    )
    points_with_ids = stored(
        smallest_ids.agg(collect_list("vec_id").alias("vec_ids")).join(
            graph.points, "node"
        )
    )
    candidates = beams.join(valid_queries, "query_id").selectExpr(
        "query_id", "vector AS query", "explode(nodes) AS node"
    )
    scored_df = (
        lookup(candidates, points_with_ids, ["node"], spread_by="query_id", how="inner")
        .withColumn("score", _cosine_similarity(col("query"), col("vector")))
        .select("query_id", "score", explode("vec_ids").alias("vec_id"))
        .filter(col("vec_id") != col("query_id"))
    )
    top_k_df = top_n_per_key(scored_df, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # A null component makes the squared norm null, and Spark orders NaN above infinity, so both are filtered out.
    squared_norm = _dot(col("vector"), col("vector"))
    is_valid = (
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < float("inf"))
    )
    return (
        typed_df.filter(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _dot(left: Column, right: Column) -> Column:
    min_length = least(size(left), size(right))
    products = F.slice(zip_with(left, right, lambda x, y: x * y), 1, min_length)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _cosine_similarity(left: Column, right: Column) -> Column:
    return _dot(left, right) / (sqrt(_dot(left, left)) * sqrt(_dot(right, right)))


def _encode_vector(dtype: type = np.float64, dimension: int | None = None) -> Column:
    """Encode ``vector`` as a one-byte header with the item size, followed by the L2-normalized components."""

    @arrow_udf("binary")
    def normalize_vectors(vectors: pa.Array) -> pa.Array:
        components, sizes = from_lists(vectors)
        squared_norms = np.maximum(
            np.bincount(element_row_indices(sizes), components**2, len(sizes)),
            np.finfo(float).tiny,
        )
        return to_binary(
            (components / np.sqrt(squared_norms).repeat(sizes)).astype(dtype), sizes
        )

    # Query components beyond the index dimension do not affect the ranking.
    vector = F.slice("vector", 1, dimension) if dimension else col("vector")
    return concat(lit(bytes([np.dtype(dtype).itemsize])), normalize_vectors(vector))


def _sample_nodes(seed_col: str, count: int, n_nodes: int) -> Column:
    """Sample approximately ``count`` distinct nodes, or return all nodes if there are at most ``count``."""
    if n_nodes <= count:
        return lit(list(range(n_nodes))).cast("array<long>")
    sample_indices = sequence(lit(1), lit(count))
    return array_distinct(
        transform(sample_indices, lambda i: pmod(xxhash64(seed_col, i), n_nodes))
    )


def _init_score_columns(nodes_col: str, flag_col: str) -> dict[str, Column]:
    """Return the initial score and flag arrays for an array of unprocessed nodes."""
    defaults = {"scores": lit(_UNKNOWN_SCORE).cast("float"), flag_col: lit(True)}
    return {
        name: array_repeat(default, size(nodes_col))
        for name, default in defaults.items()
    }


def _count_flags(df: DataFrame, flag_col: str) -> int:
    return df.agg(F.sum(size(array_remove(flag_col, False)))).first()[0] or 0


def _choose_block_count(graph: NeighbourGraph, n_neighbourhoods: int) -> int:
    """Return the fewest blocks that use all cores and fit in memory, since each extra block refetches many vectors."""
    fits_in_one_block = graph.n_nodes * graph.dimension <= BLOCK_COMPONENTS
    n_components = (
        0
        if fits_in_one_block
        else n_neighbourhoods * 2 * graph.degree * graph.dimension
    )
    n_cores = graph.links.sparkSession.sparkContext.defaultParallelism
    return max(
        n_cores,
        -(-n_components // BLOCK_COMPONENTS),
        -(-n_neighbourhoods // BLOCK_CIRCLES),
    )


def _assign_blocks(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    return df.withColumn("block", pmod(xxhash64(key), n_blocks))


def _build_neighbourhoods(links: DataFrame, degree: int) -> DataFrame:
    """Return each node's ``members``: the node itself, its neighbours and its ``degree`` nearest reverse neighbours.

    Spark applies that limit in each task before the shuffle, so hub nodes do not cause skew. ``locality`` is a MinHash
    of the node and its reverse neighbours. Neighbourhoods with the same value overlap, and at most ``degree`` + 1 share it.
    """
    edges = links.select(
        col("node").alias("source"),
        inline(arrays_zip("neighbours", "scores", "is_fresh")),
    )
    top_incoming_edges = top_n_per_key(
        edges, ["neighbours"], [desc("scores"), "source"], degree
    )
    reverse_links = top_incoming_edges.groupBy(col("neighbours").alias("node")).agg(
        collect_list("source").alias("sources"),
        collect_list(when(col("is_fresh"), col("source"))).alias("fresh"),
    )
    reverse_only_nodes = sort_array(
        array_except(coalesce("sources", array()), "neighbours")
    )
    return (
        links.join(reverse_links, "node", "left")
        .withColumn("others", reverse_only_nodes)
        .select(
            "node",
            concat(array("node"), "neighbours", "others").alias("members"),
            concat(
                lit([False]),
                "is_fresh",
                transform("others", lambda node: array_contains("fresh", node)),
            ).alias("is_fresh"),
            least(
                F.hash("node"),
                array_min(transform("sources", lambda node: F.hash(node))),
            ).alias("locality"),
        )
    )


def _fetch_member_rows(neighbourhoods: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Join the distinct neighbourhood members of each block to their rows in ``nodes_df``."""
    return (
        neighbourhoods.select("block", explode("members").alias("node"))
        .distinct()
        .join(nodes_df, "node")
    )


def _descend(graph: NeighbourGraph, max_quantized_score: float) -> DataFrame:
    """Run one pass of NN-descent and return the updated links."""
    degree = graph.degree
    dimension = graph.dimension
    n_blocks = _choose_block_count(graph, graph.n_nodes)
    active_df = _build_neighbourhoods(graph.links, degree).filter(
        array_contains("is_fresh", True)
    )
    neighbourhoods = stored(
        _assign_blocks(active_df, "locality", n_blocks).select(
            "block", "members", "is_fresh"
        )
    )
    # Per node, allow each block twice its share of the ``degree`` neighbour slots.
    max_candidates = max(2 * _CANDIDATES_PER_NEIGHBOURHOOD, 2 * degree // n_blocks)
    candidates = (
        neighbourhoods.groupBy("block")
        .cogroup(
            _fetch_member_rows(neighbourhoods, graph.codes)
            .withColumnRenamed("block", "fetched_for")
            .groupBy("fetched_for")
        )
        .applyInArrow(
            lambda block, known: _generate_candidates(
                block, known, dimension, max_quantized_score, max_candidates
            ),
            _CANDIDATES_SCHEMA,
        )
    )
    links = stored(
        _assign_blocks(graph.links, "node", 2 * n_blocks)
        .groupBy("block")
        .cogroup(_assign_blocks(candidates, "node", 2 * n_blocks).groupBy("block"))
        .applyInArrow(
            lambda block_links, block_candidates: _update_neighbours(
                block_links, block_candidates, degree
            ),
            _LINKS_SCHEMA,
        )
    )
    release(neighbourhoods)
    return links


def _advance_beams(
    beams: DataFrame,
    neighbourhoods: DataFrame,
    graph: NeighbourGraph,
    beam_width: int,
    n_blocks: int,
) -> DataFrame:
    """Run one step of beam search, expanding each beam with the neighbourhoods of its open (unexpanded) nodes."""
    beams = _assign_blocks(beams, "query_id", n_blocks)
    dimension = graph.dimension
    open_nodes = F.filter("nodes", lambda _, i: get("is_open", i))
    frontier_df = (
        beams.select("block", explode(open_nodes).alias("node"))
        .distinct()
        .join(neighbourhoods, "node")
    )
    fetched_df = frontier_df.unionByName(
        _fetch_member_rows(frontier_df, graph.codes.select("node", "code")),
        allowMissingColumns=True,
    )
    return (
        beams.groupBy("block")
        .cogroup(
            fetched_df.withColumnsRenamed(
                {"block": "fetched_for", "code": "node_code"}
            ).groupBy("fetched_for")
        )
        .applyInArrow(
            lambda block, known: _expand_beams(block, known, beam_width, dimension),
            _BEAMS_SCHEMA,
        )
    )


def _decode_vectors(
    codes: pa.ChunkedArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and a mask of the quantized ones. Renormalize, as quantization affects norm more than direction."""
    data, sizes = from_binary(codes)
    vectors = np.zeros((len(codes), dimension))
    item_sizes = data[np.cumsum(sizes) - sizes]
    for item_size in np.unique(item_sizes):
        components = pc.binary_replace_slice(
            codes.filter(item_sizes == item_size), 0, 1, b""
        )
        vectors[item_sizes == item_size] = pad_rows(
            *from_binary(components, f"f{item_size}"), dimension, 0
        )
    vectors /= np.sqrt(
        np.maximum(np.einsum("ij,ij->i", vectors, vectors), np.finfo(float).tiny)
    )[:, None]
    return vectors, item_sizes < 8


def _generate_candidates(
    neighbourhoods: pa.Table,
    known: pa.Table,
    dimension: int,
    max_quantized_score: float,
    max_candidates: int,
) -> pa.Table:
    """Run the NN-descent local join: for each member, find the nearest other members that outscore its worst neighbour.

    Pairs where both members were already in the neighbourhood are skipped, because an earlier pass compared them.
    """
    nodes = known["node"].to_numpy()
    worst_scores = known["to_beat"].to_numpy()
    vectors, is_quantized = _decode_vectors(known["code"], dimension)
    flat_members, sizes = from_lists(neighbourhoods["members"])
    width = max(sizes.max(), _CANDIDATES_PER_NEIGHBOURHOOD)
    members = pad_rows(
        lookup_indices(nodes, flat_members).astype(np.int32), sizes, width, -1
    )
    is_fresh = pad_rows(*from_lists(neighbourhoods["is_fresh"]), width, False)
    candidates = []
    for batch in slice_by_budget(
        np.full(len(members), width * width), _SCORE_BATCH_SIZE
    ):
        batch_members = members[batch]
        is_old = ~is_fresh[batch]
        scores = (
            (batch_vectors := vectors[batch_members]) @ batch_vectors.transpose(0, 2, 1)
            - 1
        ).astype(np.float32)
        is_masked = (
            is_old[:, :, None] & is_old[:, None, :]
            | (batch_members < 0)[:, None, :]
            | np.eye(width, dtype=bool)
        )
        np.putmask(scores, is_masked, _UNKNOWN_SCORE)
        score_rows = scores.reshape(-1, width)
        thresholds = np.where(
            batch_members < 0, np.inf, worst_scores[batch_members]
        ).ravel()
        for _ in range(_CANDIDATES_PER_NEIGHBOURHOOD):
            best = score_rows.argmax(axis=1)
            improved = np.flatnonzero(
                score_rows[np.arange(len(score_rows)), best] > thresholds
            )
            candidates.append(
                (
                    batch_members.ravel()[improved],
                    batch_members[improved // width, best[improved]],
                    score_rows[improved, best[improved]],
                )
            )
            score_rows[improved, best[improved]] = _UNKNOWN_SCORE
    sources, targets, scores = map(np.concatenate, zip(*candidates))
    np.minimum(
        scores,
        max_quantized_score,
        out=scores,
        where=is_quantized[sources] | is_quantized[targets],
    )
    top_indices, counts = _top_k_distinct(
        sources, targets, scores, len(nodes), max_candidates
    )
    columns = {
        "neighbours": to_binary(nodes[targets[top_indices]], counts),
        "scores": to_binary(scores[top_indices], counts),
    }
    return pa.table({"node": nodes, **columns}).filter(counts > 0)


def _update_neighbours(links: pa.Table, candidates: pa.Table, degree: int) -> pa.Table:
    """Merge candidates into each node's neighbours, keep the nearest ``degree`` and flag new ones as ``is_fresh``."""
    (old_neighbours, n_old), (new_neighbours, n_new) = from_lists(
        links["neighbours"]
    ), from_binary(candidates["neighbours"], np.int64)
    candidate_rows = lookup_indices(
        links["node"].to_numpy(), candidates["node"].to_numpy()
    )
    row_indices = np.concatenate(
        [element_row_indices(n_old), np.repeat(candidate_rows, n_new)]
    )
    neighbours = np.concatenate([old_neighbours, new_neighbours])
    scores = np.concatenate(
        [
            from_lists(links["scores"])[0],
            from_binary(candidates["scores"], np.float32)[0],
        ]
    )
    top_indices, counts = _top_k_distinct(
        row_indices, neighbours, scores, len(links), degree
    )
    columns = {
        "neighbours": neighbours[top_indices],
        "scores": scores[top_indices],
        "is_fresh": top_indices >= len(old_neighbours),
    }
    return pa.table(
        {
            "node": links["node"],
            **{name: to_lists(values, counts) for name, values in columns.items()},
        }
    )


def _expand_beams(
    beams: pa.Table, known: pa.Table, beam_width: int, dimension: int
) -> pa.Table:
    """Score the neighbourhoods of each beam's open nodes, keep the nearest nodes and flag new ones as ``is_open``."""
    neighbourhoods = known.filter(known["members"].is_valid())
    points = known.filter(known["node_code"].is_valid())
    (vectors, _), (members, sizes) = _decode_vectors(
        points["node_code"], dimension
    ), from_lists(neighbourhoods["members"])
    vector_indices = lookup_indices(points["node"].to_numpy(), members)
    member_offsets = np.cumsum(sizes) - sizes
    (nodes, n_nodes), (scores, _), (is_open, _) = (
        from_lists(beams[name]) for name in ("nodes", "scores", "is_open")
    )
    neighbourhood_indices = lookup_indices(neighbourhoods["node"].to_numpy(), nodes)
    split_offsets = np.cumsum(n_nodes)[:-1]

    columns = {"nodes": [], "scores": [], "is_open": []}
    for query, beam_indices in zip(
        _decode_vectors(beams["code"], dimension)[0],
        np.split(np.arange(len(nodes)), split_offsets),
    ):
        frontier = neighbourhood_indices[beam_indices[is_open[beam_indices]]]
        member_indices = concat_ranges(member_offsets[frontier], sizes[frontier])
        beam_scores = scores[beam_indices]
        # Each node is the first member of its own neighbourhood, which is how entry points get their initial score.
        beam_scores[is_open[beam_indices]] = (
            np.einsum(
                "ij,j->i", vectors[vector_indices[member_offsets[frontier]]], query
            )
            - 1
        )
        all_nodes = np.concatenate([nodes[beam_indices], members[member_indices]])
        new_scores = (
            np.einsum("ij,j->i", vectors[vector_indices[member_indices]], query) - 1
        )
        all_scores = np.concatenate([beam_scores, new_scores], dtype=np.float32)
        top_indices, _ = _top_k_distinct(
            np.zeros_like(all_nodes), all_nodes, all_scores, 1, beam_width
        )
        for values, beam_values in zip(
            columns.values(),
            (
                all_nodes[top_indices],
                all_scores[top_indices],
                top_indices >= len(beam_indices),
            ),
        ):
            values.append(beam_values)
    return pa.table({"query_id": beams["query_id"], "code": beams["code"], **columns})


def _top_k_distinct(
    row_indices: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    n_rows: int,
    limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``limit`` distinct nodes, by descending score then node id, and the count per row.

    Duplicate nodes within a row are deduplicated by keeping the highest score, with ties going to the first occurrence.
    """
    # Non-negative floats sort in the same order as their bits, so a row and a distance pack into one integer sort key.
    distances = np.abs(np.minimum(scores, 0)).view(np.int32)
    pair_keys = row_indices.astype(np.int64) * (nodes.max(initial=0) + 1) + nodes
    order = np.argsort(pair_keys)
    indices = (
        np.minimum.reduceat(
            distances[order].astype(np.int64) << 32 | order,
            find_runs(pair_keys[order])[0],
        )
        & 0xFFFFFFFF
    )
    indices = indices[
        np.argsort(
            row_indices[indices].astype(np.int64) << 32 | distances[indices],
            kind="stable",
        )
    ]
    counts = np.bincount(row_indices[indices], minlength=n_rows)
    return indices[concat_ranges(0, counts) < limit], np.minimum(counts, limit)
