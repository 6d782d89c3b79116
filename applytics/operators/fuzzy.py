"""Similarity joins between spellings and canonical names.

Each join prunes candidate pairs with a cheap necessary condition and scores only the remaining pairs.
Texts are expected to be (nearly) distinct, so cost scales with vocabulary size rather than row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    collect_set,
    concat,
    count,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from applytics.functions.name_index import candidates
from applytics.functions.similarity import ratio, similarity
from applytics.functions.text import char_ngrams
from applytics.operators import running
from applytics.operators.joins import lookup
from applytics.operators.rows import last_per_key
from applytics.session import BROADCAST_NAMES_CONF, get_size_limit, task_count
from applytics.sources.scratch import materialize

# Size limit, in characters, for each name block and text shard when the names are too large to broadcast.
BLOCK_CHARACTERS = 2_000_000

_MAX_BROADCAST_NAME_LENGTH = 1000


def cutoff_for_kind(cutoffs: Mapping[str, float]) -> Column:
    """Return the similarity cutoff for each row's ``kind``."""
    return create_map(*(lit(part) for pair in cutoffs.items() for part in pair))[
        col("kind")
    ]


def match_similar_names(
    texts: DataFrame, names: DataFrame, cutoffs: Mapping[str, float]
) -> DataFrame:
    """Left-join each ``text`` to every ``name`` of the same ``kind`` whose ``similarity`` meets that kind's cutoff.

    There are no false negatives. Null texts never match. Name lists within the broadcast limit are indexed
    in every task. Larger lists are partitioned into blocks by length, and each text is joined to the blocks with
    a compatible length range. In both cases, only pairs that pass the ``functions.name_index`` filters are scored.
    """
    return _fuzzy_join(texts, names, cutoffs, best_only=False)


def match_best_name(
    texts: DataFrame, names: DataFrame, cutoffs: Mapping[str, float]
) -> DataFrame:
    """Like :func:`match_similar_names`, but keep only the best match per row. Ties go to the name that sorts last."""
    return _fuzzy_join(texts, names, cutoffs, best_only=True)


def match_best_names_with_ties(
    texts: DataFrame, names: DataFrame, cutoffs: Mapping[str, float]
) -> DataFrame:
    """Like :func:`match_best_name`, but keep all tied names so the caller can break the tie."""
    return _fuzzy_join(texts, names, cutoffs, best_only=True, ties=True)


def _fuzzy_join(
    texts: DataFrame,
    names: DataFrame,
    cutoffs: Mapping[str, float],
    best_only: bool,
    ties: bool = False,
) -> DataFrame:
    if not all(0 < cutoff <= 1 for cutoff in cutoffs.values()):
        raise ValueError("a cutoff must be above 0 and at most 1")
    names = names.filter(col("kind").isin(*cutoffs)).select("kind", "name")
    limit = get_size_limit(texts.sparkSession, BROADCAST_NAMES_CONF)
    broadcastable_name = when(length("name") <= _MAX_BROADCAST_NAME_LENGTH, col("name"))
    name_rows = names.select("kind", broadcastable_name).limit(limit + 1).collect()
    if len(name_rows) <= limit and all(name is not None for _, name in name_rows):
        return _probe_index(texts, name_rows, cutoffs, best_only, ties)

    texts = materialize(texts)
    matches = _probe_blocks(
        texts.select("kind", "text").dropna().distinct(),
        names,
        dict(cutoffs),
        best_only,
        ties,
    )
    if ties:
        rank = F.rank().over(
            Window.partitionBy("kind", "text").orderBy(desc("similarity"))
        )
        matches = matches.withColumn("rank", rank).filter("rank = 1").drop("rank")
    elif best_only:
        matches = last_per_key(matches, ["kind", "text"], ["similarity", "name"])
    joined = texts.filter(col("text").isNotNull()).join(
        matches, ["kind", "text"], "left"
    )
    return texts.filter(col("text").isNull()).unionByName(
        joined, allowMissingColumns=True
    )


def match_by_rare_trigrams(
    texts: DataFrame, names: DataFrame, cutoff: float, edits: int
) -> DataFrame:
    """Return ``text`` and ``name`` pairs whose ``similarity`` meets the cutoff. Intended for very large name lists.

    Regardless of its length, each string is joined on a small, fixed number of the rarest trigrams it shares with
    the list. Recall is guaranteed for pairs within ``edits`` edits; more distant pairs are usually found too.
    """
    n_unseen_grams = F.size(F.filter("ranked", lambda gram: gram["n_names"] == 0))
    return _filter_by_similarity(
        _prefix_filter_candidates(texts, names, 3, n_unseen_grams + 3 * edits),
        lit(cutoff),
    )


def match_within_edit_distance(
    texts: DataFrame, names: DataFrame, edit_pct: int
) -> DataFrame:
    """Return all ``text`` and ``name`` pairs with an edit ``distance`` of at most ``edit_pct``% of the longer one."""
    max_edits = floor(length("text") * edit_pct / (100 - edit_pct))
    threshold = floor(greatest(length("text"), length("name")) * edit_pct / 100).cast(
        "int"
    )
    pairs = _prefix_filter_candidates(texts, names, 3, 3 * max_edits)
    return (
        pairs.filter(F.abs(length("text") - length("name")) <= threshold)
        .distinct()
        .withColumn("distance", call_function("levenshtein", "text", "name", threshold))
        .filter(col("distance") >= 0)
    )


def _find_matches(
    texts: list[str], names: list[str], cutoff: float, best_only: bool, ties: bool
) -> list[tuple[int, float, str]]:
    """Return ``(text index, similarity, name)`` tuples for all matches, or only for each text's best match."""
    pairs = candidates(texts, names, cutoff)
    if not best_only:
        return [
            (idx, score, name)
            for _, idx, name in pairs
            if (score := ratio(name, texts[idx], cutoff))
        ]
    if ties:
        return _best_matches_with_ties(texts, pairs, cutoff)
    best: dict[int, tuple[float, str]] = {}
    for upper_bound, idx, name in pairs:
        current_best = best.get(idx, (cutoff, ""))
        if (upper_bound, name) > current_best and (
            score := ratio(name, texts[idx], current_best[0])
        ):
            best[idx] = max(current_best, (score, name))
    return [(idx, *match) for idx, match in best.items()]


def _best_matches_with_ties(
    texts: list[str], pairs: Iterator[tuple[float, int, str]], cutoff: float
) -> list[tuple[int, float, str]]:
    best_scores = [cutoff] * len(texts)
    tied_names = [[] for _ in texts]
    for upper_bound, idx, name in pairs:
        if upper_bound >= best_scores[idx] and (
            score := ratio(name, texts[idx], best_scores[idx])
        ):
            if score > best_scores[idx]:
                best_scores[idx], tied_names[idx] = score, []
            tied_names[idx].append(name)
    return [
        (idx, best_scores[idx], name)
        for idx, names in enumerate(tied_names)
        for name in names
    ]


def _probe_index(
    texts: DataFrame,
    listed: Sequence[tuple[str, str]],
    cutoffs: Mapping[str, float],
    best_only: bool,
    ties: bool,
) -> DataFrame:
    spark = texts.sparkSession
    names_by_kind = spark.sparkContext.broadcast(
        {kind: [name for k, name in listed if k == kind] for kind in cutoffs}
    )
    cutoffs = dict(cutoffs)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, strings, results = (
                batch["kind"].to_pylist(),
                batch["text"].to_pylist(),
                [],
            )
            for kind, names in names_by_kind.value.items():
                row_ids = [
                    i for i, text in enumerate(strings) if text and kinds[i] == kind
                ]
                matches = _find_matches(
                    [strings[i] for i in row_ids], names, cutoffs[kind], best_only, ties
                )
                results += [(row_ids[idx], score, name) for idx, score, name in matches]
            results += [
                (i, None, None)
                for i in set(range(len(strings))) - {i for i, _, _ in results}
            ]
            if results:
                row_ids, scores, names = zip(*results)
                matched = batch.take(list(row_ids)).append_column(
                    "name", pa.array(names, batch["text"].type)
                )
                yield matched.append_column(
                    "similarity", pa.array(scores, pa.float64())
                )

    schema = StructType(
        [
            *texts.schema,
            StructField("name", StringType()),
            StructField("similarity", DoubleType()),
        ]
    )
    return texts.repartition(task_count(spark), *texts.columns).mapInArrow(
        match_batches, schema
    )


def _probe_blocks(
    texts: DataFrame,
    names: DataFrame,
    cutoffs: dict[str, float],
    best_only: bool,
    ties: bool,
) -> DataFrame:
    """Find matches by cogrouping each block of names with each shard of the texts of compatible length."""
    with_length = names.withColumn("length", length("name"))
    offsets = running.with_running_aggregates(
        with_length, ["kind"], ["length", "name"], ahead=running.total("length")
    )
    blocks = materialize(
        offsets.selectExpr(
            "kind", f"ahead div {BLOCK_CHARACTERS} AS block", "name", "length"
        )
    )
    max_length_ratio = 2 / cutoff_for_kind(cutoffs) - 1
    length_range = sequence(
        floor(F.min("length") / max_length_ratio),
        ceil(F.max("length") * max_length_ratio),
    )
    block_index = blocks.groupBy("kind", "block").agg(length_range.alias("fitting"))
    block_index = materialize(
        block_index.select("kind", "block", explode("fitting").alias("length"))
    )

    texts = materialize(texts.withColumn("length", length("text").cast("long")))
    n_characters = texts.agg(F.sum("length")).first()[0] or 0
    n_blocks = max(1, block_index.select("kind", "block").distinct().count())
    n_shards = max(
        -(-n_characters // BLOCK_CHARACTERS),
        -(-2 * task_count(texts.sparkSession) // n_blocks),
    )
    probes = lookup(
        texts, block_index, ["kind", "length"], spread_by="text", how="inner"
    )
    probes = probes.withColumn("shard", pmod(F.hash("text"), n_shards))
    replicated = blocks.select(
        "kind", "block", explode(sequence(lit(0), lit(n_shards - 1))), "name"
    )
    replicated = replicated.toDF("of_kind", "of_block", "for_shard", "name")

    def match_group(text_table: pa.Table, name_table: pa.Table) -> pa.Table:
        cutoff = cutoffs[name_table["of_kind"][0].as_py()]
        matches = _find_matches(
            text_table["text"].to_pylist(),
            name_table["name"].to_pylist(),
            cutoff,
            best_only,
            ties,
        )
        indices, scores, names = zip(*matches) if matches else ((), (), ())
        matched = text_table.select(["kind", "text"]).take(
            pa.array(indices, pa.int64())
        )
        matched = matched.append_column("name", pa.array(names, pa.string()))
        return matched.append_column("similarity", pa.array(scores, pa.float64()))

    # Groups are CPU-heavy for their size, so set the partition count explicitly instead of relying on AQE coalescing.
    n_tasks = min(n_blocks * n_shards, 4 * task_count(texts.sparkSession))
    group_keys = ["kind", "block", "shard"]
    left = probes.repartition(n_tasks, *group_keys)
    right = replicated.repartition(n_tasks, *replicated.columns[:3])
    cogrouped = left.groupBy(*group_keys).cogroup(
        right.groupBy(*replicated.columns[:3])
    )
    return cogrouped.applyInArrow(
        match_group, "kind string, text string, name string, similarity double"
    )


def _prefix_filter_candidates(
    texts: DataFrame, names: DataFrame, size: int, max_missing: Column
) -> DataFrame:
    """Generate candidate pairs by prefix filtering. The result may contain duplicates.

    If each of two strings lacks at most ``max_missing`` of the other's n-grams, their rarest shared n-gram is
    among the ``max_missing + 1`` rarest n-grams of both, so frequent n-grams are seldom used as join keys.
    ``max_missing`` is an expression over a string's ``text`` and its ``ranked`` n-grams.
    """
    padding = lit("\x01" * (size - 1))

    def build_postings(df: DataFrame) -> DataFrame:
        return df.select(
            "kind",
            "text",
            explode(char_ngrams(concat(padding, "text", padding), size)).alias("gram"),
        )

    name_postings = build_postings(names.select("kind", col("name").alias("text")))
    gram_counts = materialize(
        name_postings.groupBy("kind", "gram").agg(count("*").alias("n_names"))
    )

    def keep_rarest(postings: DataFrame) -> DataFrame:
        ranked = sort_array(
            collect_set(struct(zeroifnull("n_names").alias("n_names"), "gram"))
        )
        return (
            lookup(postings, gram_counts, ["kind", "gram"], spread_by="text")
            .groupBy("kind", "text")
            .agg(ranked.alias("ranked"))
            .select(
                "kind",
                "text",
                inline(F.slice("ranked", lit(1), (max_missing + 1).cast("int"))),
            )
            .filter(col("n_names") > 0)
            .drop("n_names")
        )

    probes = texts.filter(col("text").isNotNull()).repartition(
        task_count(texts.sparkSession), "kind", "text"
    )
    index = materialize(keep_rarest(name_postings).withColumnRenamed("text", "name"))
    return lookup(
        keep_rarest(build_postings(probes)),
        index,
        ["kind", "gram"],
        spread_by="text",
        how="inner",
    ).drop("gram")


def _filter_by_similarity(pairs: DataFrame, cutoff: Column) -> DataFrame:
    lengths = length("text"), length("name")
    return (
        pairs.filter(2 * least(*lengths) / (lengths[0] + lengths[1]) >= cutoff)
        .distinct()
        .withColumn("similarity", explode(array(similarity("name", "text", cutoff))))
        .filter(col("similarity").isNotNull())
    )
