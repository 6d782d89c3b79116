"""Compare fingerprints across a corpus without creating a Spark row per fingerprint.

Documents are hash-partitioned into bundles of a few megabytes, and fingerprints into the same number of buckets.
A bundle sends each bucket one packed message and receives one packed reply. Fingerprints are deduplicated within
a bundle, so a passage that makes up a third of the corpus costs only one entry per bundle.
As the corpus grows, the number of bundles and buckets increases while their size stays constant.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from applytics.llm.arrays import from_binary, find_runs, to_binary
from applytics.llm.corpus import stored
from applytics.operators.joins import lookup
from applytics.session import task_count
from applytics.sources.scratch import release

BUNDLE_BYTES = 6 << 20

_ROW_OVERHEAD = 64

Fields = Mapping[str, type]
Entries = dict[str, np.ndarray]


@dataclass(frozen=True)
class BundledCorpus:
    """The ``doc_id`` and ``text`` columns of a corpus, partitioned into ``count`` bundles."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(
        cls, texts_df: DataFrame, bundle_bytes: int = BUNDLE_BYTES
    ) -> BundledCorpus:
        """Hash-partition rows into bundles. Duplicates that would overflow a bundle are salted and materialized."""
        row_hash = xxhash64("doc_id", "text")
        row_bytes = octet_length("text").cast("long") + _ROW_OVERHEAD
        stats_df = stored(
            texts_df.groupBy(row_hash.alias("lot")).agg(
                F.sum(row_bytes).alias("size"), F.count("*").alias("n_rows")
            )
        )
        is_hot_key = (col("n_rows") > 1) & (col("size") > bundle_bytes)
        total_bytes, n_hot_keys = stats_df.agg(
            zeroifnull(F.sum("size")), count_if(is_hot_key)
        ).first()
        n_bundles = max(
            task_count(texts_df.sparkSession), -(-total_bytes // bundle_bytes)
        )
        df = texts_df.withColumn("lot", row_hash)
        if n_hot_keys:
            hot_keys_df = stored(stats_df.filter(is_hot_key))
            df = df.withColumn("place", monotonically_increasing_id())
            join_hot_keys = partial(
                lookup, df, hot_keys_df, ["lot"], spread_by="place", counted_in="n_rows"
            )
            # Materialize the nondeterministic salt so that a row stays in the same bundle on every pass.
            salted_df = stored(
                join_hot_keys(how="left_semi").withColumn("lot", xxhash64("place"))
            )
            df = join_hot_keys(how="left_anti").unionByName(salted_df)
        release(stats_df)
        return cls(
            df.select(*texts_df.columns, pmod("lot", n_bundles).alias("bundle")),
            n_bundles,
        )

    def send(
        self,
        build_entries: Callable[[pa.Table], tuple[np.ndarray, Entries]],
        fields: Fields,
    ) -> DataFrame:
        """Build the messages of all bundles. ``build_entries`` maps a bundle's documents to bucket ids and entries."""

        def build_messages(docs):
            return _pack_messages(
                docs["bundle"][0].as_py(), *build_entries(docs), fields
            )

        return self.rows.groupBy("bundle").applyInArrow(
            build_messages, _message_schema(fields)
        )

    def receive(
        self,
        replies_df: DataFrame,
        fields: Fields,
        handler: Callable[[pa.Table, Entries], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``handler`` to each bundle's documents and the reply entries addressed to that bundle."""

        def process_bundle(docs, messages):
            return handler(docs, _unpack_messages(messages, fields)[1])

        return (
            self.rows.groupBy("bundle")
            .cogroup(replies_df.groupBy("receiver"))
            .applyInArrow(process_bundle, schema)
        )

    def follow_up(
        self,
        replies_df: DataFrame,
        reply_fields: Fields,
        build_entries: Callable[[pa.Table, Entries], tuple[np.ndarray, Entries]],
        fields: Fields,
    ) -> DataFrame:
        """Like :meth:`send`, for messages that depend on earlier replies."""

        def build_messages(docs: pa.Table, entries: Entries) -> pa.Table:
            return _pack_messages(
                docs["bundle"][0].as_py(), *build_entries(docs, entries), fields
            )

        return self.receive(
            replies_df, reply_fields, build_messages, _message_schema(fields)
        )


def answer(
    messages_df: DataFrame,
    fields: Fields,
    handler: Callable[[int, Entries], tuple[np.ndarray, Entries]],
    reply_fields: Fields,
) -> DataFrame:
    """Build the replies of all buckets. ``handler`` maps a bucket's id and entries to a selector and its replies."""

    def build_replies(messages):
        bucket, (senders, entries) = messages["receiver"][0].as_py(), _unpack_messages(
            messages, fields
        )
        selected, reply_entries = handler(bucket, entries)
        return _pack_messages(bucket, senders[selected], reply_entries, reply_fields)

    return messages_df.groupBy("receiver").applyInArrow(
        build_replies, _message_schema(reply_fields)
    )


def assign_buckets(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each fingerprint to a bucket using its upper 32 bits."""
    return (fingerprints >> 32) * np.uint64(n_buckets) >> 32


def find_min_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize the keys. Return each entry's key code and, per code, the index of the first entry with
    the minimum owner and whether the key has more than one owner."""
    codes, unique_keys = pd.factorize(keys)
    min_owners, first_indices = np.full((2, len(unique_keys)), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, codes, owners)
    is_min_owner = owners == min_owners[codes]
    np.minimum.at(first_indices, codes[is_min_owner], np.flatnonzero(is_min_owner))
    is_shared = np.zeros(len(unique_keys), bool)
    is_shared[codes[~is_min_owner]] = True
    return codes, first_indices, is_shared


def lookup_indices(unique_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``unique_keys``, or -1 if it is missing."""
    return pd.Index(unique_keys).get_indexer(keys)


def _message_schema(fields: Fields) -> str:
    return ", ".join(
        ["sender long", "receiver long", *(f"{name} binary" for name in fields)]
    )


def _pack_messages(
    sender: int, receivers: np.ndarray, entries: Entries, fields: Fields
) -> pa.Table:
    # Downcast to the smallest dtype so that NumPy can use radix sort.
    receivers = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(receivers, kind="stable")
    starts, lengths = find_runs(receivers[order])
    headers = {
        "sender": np.full(len(starts), sender),
        "receiver": receivers[order[starts]].astype(np.int64),
    }
    payload = {
        name: to_binary(entries[name].astype(dtype, copy=False)[order], lengths)
        for name, dtype in fields.items()
    }
    return pa.table(headers | payload)


def _unpack_messages(messages: pa.Table, fields: Fields) -> tuple[np.ndarray, Entries]:
    columns = {
        name: from_binary(messages[name], dtype) for name, dtype in fields.items()
    }
    _, lengths = next(iter(columns.values()))
    return np.repeat(messages["sender"].to_numpy(), lengths), {
        name: values for name, (values, _) in columns.items()
    }
