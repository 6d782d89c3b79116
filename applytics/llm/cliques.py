"""Find cliques of near-duplicates within a candidate group without pairwise comparisons.

Take any set C as a centroid. If a set is missing r of C's shingles and has e extra ones, then two sets have an
intersection of at least |C| - r1 - r2 shingles and a union of at most |C| + e1 + e2. So all sets with

    r + t * e <= (1 - t) * |C| / 2

have a pairwise Jaccard similarity of at least t: they form a clique, verified with one comparison per set.
A group's centroid is chosen by majority vote over a small sample of its members. A poor centroid makes the
clique smaller, but never causes false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from applytics.llm.arrays import from_binary, element_row_indices
from applytics.llm.corpus import stored
from applytics.llm.shingles import ShingleSets
from applytics.llm.words import iter_text_chunks
from applytics.operators.joins import lookup
from applytics.operators.rows import top_n_per_key

_CENTROID_SAMPLE_SIZE = 7


def find_cliques(
    sets_df: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Find the rows of ``sets_df`` (``node``, ``n_rows``, ``crowd``, ``text``) that are near their group's centroid.

    The ``crowd`` column identifies the candidate group. Returns a materialized table of ``node``, ``n_rows`` and
    ``clique``. Groups with the same centroid share a clique.
    """
    samples = top_n_per_key(
        sets_df.select("crowd", "text"),
        ["crowd"],
        [xxhash64("text")],
        _CENTROID_SAMPLE_SIZE,
    ).groupBy("crowd")
    centroids_df = stored(
        samples.applyInArrow(
            lambda sample: _compute_centroid(sample, shingle_words),
            "crowd long, centre binary",
        )
    )
    joined_df = lookup(sets_df, centroids_df, ["crowd"], spread_by="node").withColumn(
        "clique", xxhash64("centre")
    )
    filter_batches = partial(
        _filter_near_centroid, shingle_words=shingle_words, threshold=threshold
    )
    return stored(
        joined_df.mapInArrow(filter_batches, "node long, n_rows long, clique long")
    )


def build_clique_forest(cliques_df: DataFrame) -> DataFrame:
    """Convert each clique to a star graph (``node``, ``other``). ``n_links`` counts the rows of the other members."""
    roots_df = stored(
        cliques_df.groupBy("clique").agg(
            F.min("node").alias("other"), F.sum("n_rows").alias("n_in_clique")
        )
    )
    edges_df = lookup(cliques_df, roots_df, ["clique"], spread_by="node")
    return edges_df.select(
        "node", "other", (col("n_in_clique") - col("n_rows")).alias("n_links")
    )


def _compute_centroid(sample: pa.Table, shingle_words: int) -> pa.Table:
    chunk_tokens = [
        ShingleSets(chunk["text"], shingle_words).tokens
        for chunk in iter_text_chunks([sample])
    ]
    tokens, counts = np.unique(np.concatenate(chunk_tokens), return_counts=True)
    return pa.table(
        {
            "crowd": sample["crowd"][:1],
            "centre": [tokens[2 * counts > len(sample)].tobytes()],
        }
    )


def _filter_near_centroid(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = threshold.as_integer_ratio()
    for chunk in iter_text_chunks(batches):
        sets, (centroid_tokens, centroid_sizes) = ShingleSets(
            chunk["text"], shingle_words
        ), from_binary(chunk["centre"], np.int64)
        # Offset each hash by its row index so that a shingle only matches its own row's centroid.
        in_centroid = pd.Index(sets.tokens.view(np.int64) + sets.row).isin(
            centroid_tokens + element_row_indices(centroid_sizes)
        )
        n_shared = np.bincount(sets.row[in_centroid], minlength=len(chunk))
        distance = (centroid_sizes - n_shared) * denominator + (
            sets.sizes - n_shared
        ) * numerator
        yield chunk.select(["node", "n_rows", "clique"]).filter(
            2 * distance <= (denominator - numerator) * centroid_sizes
        )
