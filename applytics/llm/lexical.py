"""Ranked lexical search: exact BM25 top-k retrieval, pruned with hashed max-sketches.

A document's score is the sum, over the query's terms, of the term's weight times its *impact* in the document.
The index hashes each term to a few coordinates of a short vector, the document's sketch, and each coordinate
stores the maximum impact hashed to it. The minimum over a term's coordinates is therefore an upper bound on its
impact, and one vectorized lookup gives upper bounds on the scores of all queries. Documents are then scored exactly
in descending order of upper bound, until the next bound is below the query's current k-th best score.

The index is a Parquet table of independent blocks of documents. A search scans the blocks without shuffling them,
carries the score thresholds from block to block, and shuffles only the top k per task and query. A large index is
searched in waves of increasing size. Each wave starts from the thresholds set by earlier waves, so its tasks score
few documents exactly and the shuffle size does not grow with the number of tasks.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    translate,
    zeroifnull,
)
from pyspark.sql.types import StructType

from applytics.llm.arrays import (
    mix64,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    find_runs,
    slice_by_budget,
    to_lists,
)
from applytics.llm.corpus import (
    PARQUET_OPTIONS,
    with_join_hint,
    single_row_batches,
    stored,
    texts,
)
from applytics.llm.words import TokenizedTexts, iter_text_chunks
from applytics.operators import running
from applytics.operators.joins import lookup
from applytics.operators.rows import top_n_per_key
from applytics.sources.files import FileSystem
from applytics.sources.store import empty_dataframe
from applytics.sources.tables import repartition_for_parsing

TERM_PATTERN = "[a-z0-9\u0080-\U0010ffff]+"
BLOCK_BYTES = 4 << 20
TERMS_PER_PASS = 1_000_000
WAVE_GROWTH = 8

_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Impacts are below one million. Sketches quantize them to one byte, rounding up to a multiple of this step.
_IMPACT_STEP = -(-1_000_000 // 255)
_LOOKUP_BATCH_SIZE = 1 << 20

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, terms array<string>, n_docs array<int>, "
    "n_postings binary, postings binary, impacts binary, sketches binary"
)
_HITS_SCHEMA = "query long, doc_id long, score long, bound long"


@dataclass(frozen=True)
class IndexConfig:
    """BM25 parameters (k1 in tenths, b in percent) and sketch dimensions.

    A wider sketch uses more storage and prunes more documents before exact scoring. It never changes the results.
    """

    k1_tenths: int = 8
    b_pct: int = 75
    sketch_width: int = 1024
    n_hashes: int = 3

    def __post_init__(self) -> None:
        if (
            self.k1_tenths < 0
            or not 0 <= self.b_pct <= 100
            or min(self.sketch_width, self.n_hashes) < 1
        ):
            raise ValueError(
                "k1_tenths must not be negative, b_pct from 0 to 100, and a sketch's sizes positive"
            )

    def coordinates(self, terms: pa.Array) -> np.ndarray:
        """Return the sketch coordinate of each term, with one row per hash function."""
        seeds = np.arange(self.n_hashes, dtype=np.uint64)[:, None]
        hashes = mix64(
            mix64(TokenizedTexts.split(terms, _IS_TERM_BYTE).hashes()) + seeds
        )
        return (hashes % np.uint64(self.sketch_width)).astype(np.int64)


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted index: its ``blocks``, each term's document frequency, and the number of documents with any term."""

    blocks: DataFrame
    terms: DataFrame
    n_docs: int
    indexing: IndexConfig

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> LexicalIndex:
        header = json.loads(FileSystem(spark, path).read_text(f"{path}/index.json"))
        terms = spark.read.schema("term string, n_docs long").parquet(f"{path}/terms")
        return cls(
            _read_blocks(spark, path),
            terms,
            header["n_docs"],
            IndexConfig(**header["indexing"]),
        )


def write_index(
    docs: DataFrame,
    path: str,
    indexing: IndexConfig = IndexConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> LexicalIndex:
    """Index all documents into the new directory ``path``. Only per-task term counts are shuffled, not the text.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Given N documents with
    L terms in total, a term that occurs tf times in a document of n terms has, using floor division,

        impact = 10^9 * tf / (1000 * tf + k1_tenths * m),   m = 100 - b_pct + b_pct * n * N / L

    Null and empty texts have no terms and do not count towards N. Texts are never truncated. Rows with null or
    duplicate ids, including duplicate rows, are indexed as separate documents. Empty input produces an index
    that matches nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    corpus = repartition_for_parsing(texts(docs))
    stats = corpus.select("text").mapInArrow(
        _compute_corpus_stats, "n_docs long, n_terms long"
    )
    n_docs, n_terms = stats.agg(
        *(zeroifnull(F.sum(column)) for column in stats.columns)
    ).first()
    pack = partial(
        _pack_blocks,
        indexing=indexing,
        n_docs=n_docs,
        n_terms=n_terms,
        block_bytes=block_bytes,
    )
    corpus.mapInArrow(pack, _BLOCKS_SCHEMA).write.options(**PARQUET_OPTIONS).parquet(
        f"{path}/blocks", compression="zstd"
    )
    with single_row_batches(spark):
        doc_freqs = (
            _read_blocks(spark, path)
            .select(inline(arrays_zip("terms", "n_docs")))
            .toDF("term", "n_docs")
        )
        doc_freqs.groupBy("term").agg(F.sum("n_docs").alias("n_docs")).write.parquet(
            f"{path}/terms"
        )
    FileSystem(spark, path).create_text(
        f"{path}/index.json",
        json.dumps({"n_docs": n_docs, "indexing": asdict(indexing)}),
    )
    return LexicalIndex.read(spark, path)


def rank_documents(
    index: LexicalIndex,
    items: DataFrame,
    k: int = 10,
    *,
    terms_per_pass: int = TERMS_PER_PASS,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each of the ``items`` (``item_id``, ``text``).

    The columns are ``item_id``, ``rank`` (1-based), ``doc_id``, ``score`` and the sketch's upper ``bound`` on the score.
    A term with document frequency df has weight floor(1000 * ln((2N + 2) / (2 df + 1))) per occurrence in the item.
    The index is scanned once per ``terms_per_pass`` query terms, which limits the broadcast size.

    Ties are broken by ascending id, nulls last. An item with null or empty text has no results, and texts are never
    truncated. Duplicate items are deduplicated; different texts with the same id, or a null id, are ranked
    separately. Empty input returns no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distinct_items = items.select("item_id", col("text").cast("string")).distinct()
    queries = stored(distinct_items.withColumn("query", monotonically_increasing_id()))
    query_terms = _weight_query_terms(index, queries)
    term_counts = running.with_running_aggregates(
        query_terms.groupBy("query").count(),
        [],
        ["query"],
        ahead=running.total("count"),
    )
    passes = stored(
        term_counts.selectExpr("query", f"ahead div {terms_per_pass} AS pass")
    )

    def search_pass(pass_id: int) -> DataFrame:
        return _retrieve_top_k(
            index,
            query_terms.join(
                passes.filter(col("pass") == pass_id), "query", "left_semi"
            ),
            k,
        )

    pass_ids = [
        pass_id for (pass_id,) in passes.select("pass").distinct().collect()
    ] or [0]
    top_k = reduce(DataFrame.union, map(search_pass, pass_ids))
    return top_k.join(queries.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score", "bound"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _retrieve_top_k(index: LexicalIndex, query_terms: DataFrame, k: int) -> DataFrame:
    """Find each query's top ``k`` in one index scan. ``floor`` is its k-th best score so far and never decreases."""
    spark = query_terms.sparkSession
    order = [desc("score"), asc_nulls_last("doc_id"), "bound"]
    top_k = empty_dataframe(spark, StructType.fromDDL(f"{_HITS_SCHEMA}, rank int"))
    for blocks in _split_into_waves(index.blocks):
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query", "score AS floor"
        )
        entries = query_terms.join(thresholds, "query", "left").fillna({"floor": 1})
        queries = spark.sparkContext.broadcast(entries.toArrow().sort_by("query"))
        scan = partial(_search_blocks, queries=queries, indexing=index.indexing, k=k)
        with single_row_batches(spark):
            hits = stored(blocks.drop("n_docs").mapInArrow(scan, _HITS_SCHEMA))
        queries.destroy()
        top_k = stored(
            top_n_per_key(hits.union(top_k.drop("rank")), ["query"], order, k)
        )
    return top_k


def _split_into_waves(blocks: DataFrame) -> list[DataFrame]:
    """Split the blocks by file into geometrically growing waves, the first of which fills only a few tasks."""
    boundaries = [0, 1]
    n_tasks = blocks.rdd.getNumPartitions()
    while boundaries[-1] * WAVE_GROWTH < n_tasks:
        boundaries.append(boundaries[-1] * WAVE_GROWTH)
    bucket = (
        regexp_extract("_metadata.file_name", r"\d+", 0).cast("long") % boundaries[-1]
    )
    return [
        blocks.filter(bucket.between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    ]


def _weight_query_terms(index: LexicalIndex, queries: DataFrame) -> DataFrame:
    """Return each ``query`` and ``term`` that can contribute to a score, with its ``weight`` (term count times IDF)."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = queries.select(
        "query",
        explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias("term"),
    )
    term_counts = stored(terms.groupBy("query", "term").count())
    # The vocabulary grows with the corpus, so filter it with a semi join first to avoid shuffling it.
    doc_freqs = stored(
        index.terms.join(
            with_join_hint(stored(term_counts.select("term").distinct())),
            "term",
            "left_semi",
        )
    )
    matched_terms = lookup(
        term_counts, doc_freqs, ["term"], spread_by="query", how="inner"
    )
    idf = floor(1000 * log(lit(2.0 * index.n_docs + 2) / (2 * col("n_docs") + 1)))
    return stored(
        matched_terms.select(
            "query", "term", (col("count") * idf).alias("weight")
        ).filter("weight > 0")
    )


def _compute_corpus_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        counts = TokenizedTexts.split(chunk["text"], _IS_TERM_BYTE).counts
        yield pa.record_batch(
            {"n_docs": [np.count_nonzero(counts)], "n_terms": [counts.sum()]}
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch],
    indexing: IndexConfig,
    n_docs: int,
    n_terms: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Pack documents into blocks. ``postings`` are indices into the block's ``terms``, sorted within each document."""
    for batch in batches:
        for chunk in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy() + indexing.sketch_width,
            block_bytes,
        ):
            docs = batch[chunk]
            tokens = TokenizedTexts.split(pc.ascii_lower(docs["text"]), _IS_TERM_BYTE)
            if not tokens.counts.any():
                continue
            encoded = tokens.strings().dictionary_encode()
            pairs = np.sort(
                element_row_indices(tokens.counts) << 32 | encoded.indices.to_numpy()
            )
            run_starts, tf = find_runs(pairs)
            doc, term = np.divmod(pairs[run_starts], 1 << 32)

            # Use Python integers because the product overflows 64 bits on a large corpus.
            length_norm = np.array(
                [indexing.b_pct * n * n_docs // n_terms for n in tokens.counts.tolist()]
            )
            impacts = (
                10**9
                * tf
                // (
                    1000 * tf
                    + indexing.k1_tenths * (100 - indexing.b_pct + length_norm[doc])
                )
            )
            quantized = (-(-impacts // _IMPACT_STEP)).astype(np.uint8)
            sketches = np.zeros(indexing.sketch_width * len(docs), np.uint8)
            for coordinates in indexing.coordinates(encoded.dictionary):
                np.maximum.at(sketches, coordinates[term] * len(docs) + doc, quantized)

            list_columns = {
                "doc_ids": docs["doc_id"],
                "terms": encoded.dictionary,
                "n_docs": np.bincount(term).astype("i4"),
            }
            binary_columns = {
                "n_postings": np.bincount(doc, minlength=len(docs)),
                "postings": term,
                "impacts": impacts,
            }
            yield pa.record_batch(
                {
                    name: to_lists(values, np.array([len(values)]))
                    for name, values in list_columns.items()
                }
                | {
                    name: [values.astype("<i4").tobytes()]
                    for name, values in binary_columns.items()
                }
                | {"sketches": [sketches.tobytes()]}
            )


def _search_blocks(
    batches: Iterator[pa.RecordBatch],
    queries: Broadcast[pa.Table],
    indexing: IndexConfig,
    k: int,
) -> Iterator[pa.RecordBatch]:
    ranker = _TopKRanker(queries.value, indexing, k)
    for batch in batches:
        for row in batch.to_struct_array():
            ranker.take_in(_IndexBlock(row))
    yield ranker.leaders()


class _IndexBlock:
    """A deserialized row of the index."""

    def __init__(self, row: pa.StructScalar):
        n_postings, postings, self._impacts = (
            np.frombuffer(row[name].as_buffer(), "<i4")
            for name in ("n_postings", "postings", "impacts")
        )
        self._pairs = element_row_indices(n_postings) << 32 | postings
        doc_ids = row["doc_ids"].values
        self.terms = row["terms"].values
        self.ids = doc_ids.fill_null(0).to_numpy()
        self.lacks_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self.sketches = np.frombuffer(row["sketches"].as_buffer(), np.uint8).reshape(
            -1, len(doc_ids)
        )

    def impacts(self, doc: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Return the impact of each (document, term) pair, or 0 if the term does not occur in the document."""
        pairs = doc << 32 | term
        positions = np.minimum(
            np.searchsorted(self._pairs, pairs), len(self._pairs) - 1
        )
        return np.where(self._pairs[positions] == pairs, self._impacts[positions], 0)


class _TopKRanker:
    """Tracks the top ``k`` documents per query across the blocks seen so far.

    ``queries`` has one *entry* per query and term, sorted by query. Scores below a query's ``floor`` are discarded.
    """

    def __init__(self, queries: pa.Table, indexing: IndexConfig, k: int):
        self._queries, self._entry_query = np.unique(
            queries["query"].to_numpy(), return_inverse=True
        )
        self._terms = queries["term"].combine_chunks()
        self._weights = queries["weight"].to_numpy()
        self._coordinates = indexing.coordinates(self._terms)
        self._k = k
        self._floors = np.zeros((len(self._queries), 1), np.int64)
        self._floors[self._entry_query, 0] = queries["floor"].to_numpy()
        # Sort keys per query and rank, best first: negated score, null-id flag, id and upper bound.
        self._best = np.zeros((4, len(self._queries), k), np.int64)
        self.n_rescored = 0

    def take_in(self, block: _IndexBlock) -> None:
        term_ids = (
            pc.index_in(self._terms, block.terms.cast(self._terms.type))
            .fill_null(-1)
            .to_numpy()
        )
        entries = np.flatnonzero(term_ids >= 0)
        offsets = np.searchsorted(
            self._entry_query[entries], np.arange(len(self._queries) + 1)
        )
        for chunk in slice_by_budget(
            np.full(len(self._queries), len(block.ids)), _LOOKUP_BATCH_SIZE
        ):
            chunk_entries = entries[offsets[chunk.start] : offsets[chunk.stop]]
            n_entries = np.diff(offsets)[chunk]
            bounds = self._bounds(block, chunk_entries, n_entries)
            score_exactly = partial(
                self._scores,
                block,
                term_ids[chunk_entries],
                self._weights[chunk_entries],
                n_entries,
            )
            order, start = np.argsort(-bounds, axis=1), 0
            # Double the number of documents each round, since a query that is still active has loose bounds.
            while (docs := order[:, start : 2 * start + self._k]).size:
                doc_bounds = np.take_along_axis(bounds, docs, axis=1)
                top_k = self._best[:, chunk]
                is_candidate = doc_bounds >= np.maximum(
                    -top_k[0, :, -1:], self._floors[chunk]
                )
                if not len(active := np.flatnonzero(is_candidate[:, 0])):
                    break
                scores = np.zeros_like(doc_bounds)
                scores[is_candidate] = score_exactly(
                    np.nonzero(is_candidate)[0], docs[is_candidate]
                )
                candidates = np.stack(
                    [-scores, block.lacks_id[docs], block.ids[docs], doc_bounds]
                )[:, active]
                merged = np.concatenate([top_k[:, active], candidates], axis=2)
                top_k[:, active] = np.take_along_axis(
                    merged, np.lexsort(merged[::-1])[None, :, : self._k], axis=2
                )
                start += docs.shape[1]

    def leaders(self) -> pa.RecordBatch:
        query, rank = np.nonzero(-self._best[0] >= self._floors)
        neg_scores, is_null_id, ids, bounds = self._best[:, query, rank]
        doc_ids = pa.array(ids, mask=is_null_id.astype(bool))
        return pa.record_batch(
            {
                "query": self._queries[query],
                "doc_id": doc_ids,
                "score": -neg_scores,
                "bound": bounds,
            }
        )

    def _bounds(
        self, block: _IndexBlock, entries: np.ndarray, n_entries: np.ndarray
    ) -> np.ndarray:
        """Return score upper bounds as a matrix with one row per query and one column per document in the block."""
        query = element_row_indices(n_entries)
        bounds = np.zeros((len(n_entries), len(block.ids)), np.int64)
        for chunk in slice_by_budget(
            np.full(len(entries), len(block.ids)), _LOOKUP_BATCH_SIZE
        ):
            quantized = block.sketches[self._coordinates[:, entries[chunk]]].min(axis=0)
            run_starts, _ = find_runs(query[chunk])
            bounds[query[chunk][run_starts]] += np.add.reduceat(
                quantized * self._weights[entries[chunk], None], run_starts
            )
        return bounds * _IMPACT_STEP

    def _scores(
        self,
        block: _IndexBlock,
        terms: np.ndarray,
        weights: np.ndarray,
        n_entries: np.ndarray,
        *pairs: np.ndarray,
    ) -> np.ndarray:
        """Compute the exact score of each (query, document) pair."""
        (query, doc), offsets, scores = pairs, lengths_to_offsets(n_entries), []
        for chunk in slice_by_budget(n_entries[query], _LOOKUP_BATCH_SIZE):
            counts = n_entries[query[chunk]]
            entries = concat_ranges(offsets[query[chunk]], counts)
            term_scores = weights[entries] * block.impacts(
                np.repeat(doc[chunk], counts), terms[entries]
            )
            scores.append(np.add.reduceat(term_scores, lengths_to_offsets(counts)[:-1]))
        self.n_rescored += len(query)
        return np.concatenate(scores)
