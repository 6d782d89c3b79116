"""Join helpers for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from applytics.functions.text import char_ngrams
from applytics.session import task_count
from applytics.sources.scratch import is_plain_scan, is_broadcastable, materialize

FRAGMENT_PREFIX_LENGTH = 6
_MIN_SKEW_BUCKETS = 8
_TRACKED_KEYS_PER_BUCKET = 8
# Maximum number of items that approx_top_k can track.
_SKETCH_CAPACITY = 1_000_000
_FILTER_WORDS = 1 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows``, salting hot keys to avoid skew. ``rows`` is evaluated only once.

    ``table`` should be read directly from files (see ``materialize``) so that its size can be checked.
    If it fits the broadcast limit, it is broadcast and ``rows`` is not shuffled. Otherwise, rows with a hot key
    are salted by a hash of the ``spread_by`` column, and only the hot keys of ``table`` are replicated.
    If a column of ``table`` already holds the row count per key, pass its name as ``counted_in`` to skip
    the scan for hot keys. ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(on), how)
    if counted_in:
        is_hot = _hot_key_predicate_from_counts(table, on, counted_in)
    else:
        rows = rows if is_plain_scan(rows.select(*on)) else materialize(rows)
        is_hot = hot_key_predicate(rows, on)
    if is_hot is None:
        return rows.join(table.hint("merge"), list(on), how)
    n_salts = when(is_hot, task_count(rows.sparkSession)).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


class KeyBloomFilter:
    """Fixed-size Bloom filter over the columns of ``keys``, reusable across scans of rows with the given ``schema``.

    Each key sets two bits in one word. Tens of millions of keys saturate the filter, which only adds false positives.
    """

    def __init__(self, keys: DataFrame, schema: StructType):
        self.on = keys.columns
        masks = keys.select(
            *_bloom_word_and_mask(
                *(col(name).try_cast(schema[name].dataType) for name in self.on)
            )
        )
        self.words = materialize(
            masks.groupBy("_word").agg(bit_or("_mask").alias("_bits"))
        )


def sparse_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    keys: KeyBloomFilter | None = None,
    then: Callable[[DataFrame], DataFrame] = lambda joined: joined,
) -> DataFrame:
    """Join ``table`` to mostly unmatched ``rows``, using a Bloom filter to avoid shuffling the unmatched rows.

    Both inputs should be materialized. ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    If ``keys`` is a Bloom filter containing every key of ``table``, the table need not be materialized and
    ``how`` may also be ``full``. ``then`` is applied to the join output, but not to rows that bypass the join.
    """
    if keys is None and is_broadcastable(table):
        return then(rows.join(broadcast(table), list(on), how))
    candidates, unmatched = split_by_bloom_filter(rows, keys or table.select(*on))
    joined = then(candidates.join(table, list(on), how))
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame | KeyBloomFilter
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``keys`` on the key columns and those that definitely do not.

    Membership is tested against a broadcast :class:`KeyBloomFilter`.
    """
    keys = (
        keys if isinstance(keys, KeyBloomFilter) else KeyBloomFilter(keys, rows.schema)
    )
    probed = rows.select("*", *_bloom_word_and_mask(*keys.on)).join(
        broadcast(keys.words), "_word", "left"
    )
    might_match = expr("zeroifnull(_bits) & _mask = _mask")
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def substring_join(rows: DataFrame, column: str, fragments: DataFrame) -> DataFrame:
    """Inner-join ``rows`` to ``fragments`` where the text in ``column`` contains the literal ``fragment``.

    A text can only contain a fragment if it contains its prefix, so the search runs as an equi-join on prefixes.
    """
    prefixes = materialize(
        fragments.withColumn("_head", substring("fragment", 1, FRAGMENT_PREFIX_LENGTH))
    )
    prefix_lengths = prefixes.agg(collect_set(F.length("_head"))).first()[0] or [
        FRAGMENT_PREFIX_LENGTH
    ]
    substrings = array_distinct(
        concat(*(char_ngrams(column, length) for length in prefix_lengths))
    )
    joined = lookup(
        rows.withColumn("_head", explode(substrings)),
        prefixes,
        ["_head"],
        spread_by=column,
        how="inner",
    )
    return joined.filter(col(column).contains(col("fragment"))).drop("_head")


def hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate for rows with a hot key, or None if there are none. Uses a one-pass frequent-items sketch.

    A key is hot if it has more than half the average number of rows per task, so there are at most two per task.
    """
    n_buckets = _skew_bucket_count(rows)
    if n_buckets * _TRACKED_KEYS_PER_BUCKET > _SKETCH_CAPACITY:
        return _hot_key_predicate_from_counts(
            materialize(rows.groupBy(*key).agg(F.count("*").alias("_n"))), key, "_n"
        )
    sketch = f"approx_top_k({_hashed(key)}, {n_buckets}, {_TRACKED_KEYS_PER_BUCKET * n_buckets})"
    n_rows, top_keys = rows.selectExpr("count(*)", sketch).first()
    return _key_hash_in(
        key, [key_hash for key_hash, count in top_keys if count * n_buckets > n_rows]
    )


def _hot_key_predicate_from_counts(
    counts: DataFrame, key: Sequence[str], count: str
) -> Column | None:
    n_rows = counts.agg(F.sum(count)).scalar()
    hot_keys = counts.filter(
        col(count) * _skew_bucket_count(counts) > n_rows
    ).selectExpr(_hashed(key))
    return _key_hash_in(key, [key_hash for (key_hash,) in hot_keys.collect()])


def _bloom_word_and_mask(*key: Column | str) -> list[Column]:
    key_hash = xxhash64(*key)
    one = lit(1).cast("long")
    low, high = (
        call_function("shiftleft", one, shiftright(key_hash, shift).cast("int"))
        for shift in (40, 50)
    )
    return [
        pmod(key_hash, _FILTER_WORDS).alias("_word"),
        low.bitwiseOR(high).alias("_mask"),
    ]


def _skew_bucket_count(rows: DataFrame) -> int:
    return max(2 * task_count(rows.sparkSession), _MIN_SKEW_BUCKETS)


def _hashed(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _key_hash_in(key: Sequence[str], hashes: Sequence[int]) -> Column | None:
    return (
        expr(f"{_hashed(key)} IN ({', '.join(map(str, hashes))})") if hashes else None
    )
