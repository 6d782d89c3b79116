"""Tokenize a corpus into Huffman-coded files and read them back.

All documents are concatenated into one token stream, ordered by ``doc_id``. The output is two Parquet tables, so
it works with Spark's commit protocol and any Hadoop file system:

``frames``    Each frame holds the token ids of one or more whole documents. ``first_token`` is its offset in the
              stream, and ``doc_ids`` and ``doc_tokens`` give each document's id and token count. ``bits`` is the
              encoded payload, and ``checkpoints`` holds the bit offset of every ``block_tokens``-th token, so
              that each block can be decoded independently.
``codebook``  ``token_id`` and ``n_bits``, which define the canonical Huffman code. This table is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from applytics.llm.arrays import lengths_to_offsets, to_binary, to_lists
from applytics.llm.corpus import PARQUET_OPTIONS, stored, texts
from applytics.llm.huffman import CanonicalCode, compute_code_lengths
from applytics.llm.text_encoder import shared_encoder
from applytics.llm.words import iter_text_chunks
from applytics.sources.scratch import scratch_scope

FRAME_TEXT_BYTES = 2 << 20

_DOCUMENT_COLUMNS_DDL = "doc_ids array<long>, doc_tokens array<long>"
_RAW_FRAMES_SCHEMA = (
    f"part long, first_token long, n_tokens long, {_DOCUMENT_COLUMNS_DDL}, ids binary"
)
_FRAMES_SCHEMA = f"first_token long, n_tokens long, {_DOCUMENT_COLUMNS_DDL}, block_tokens long, checkpoints array<long>, bits binary"
_CODEBOOK_SCHEMA = "token_id long, n_bits long"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    max_bits: int = 18,
    block_tokens: int = 128,
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write the ids to a new directory ``path``.

    The Huffman code is optimal for the corpus-wide token counts, subject to a maximum code length of ``max_bits``.

    Null and empty texts produce only ``end_id``, and long texts are never truncated. Null ``doc_id`` values sort
    first, ties on ``doc_id`` are broken by a hash of the text, and duplicate rows are all written. Empty input
    produces valid files with no frames. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    n_ids = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = np.min_scalar_type(n_ids)
    sort_keys = col("doc_id"), xxhash64("text")
    sorted_docs = (
        texts(docs).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    with scratch_scope():
        tokenize = partial(
            _tokenize, definition=definition, end_id=end_id, id_type=id_type
        )
        raw_frames = stored(
            sorted_docs.mapInArrow(tokenize, _RAW_FRAMES_SCHEMA), compression="zstd"
        )
        partial_counts = raw_frames.select("ids").mapInArrow(
            partial(_count_tokens, n_ids=n_ids, id_type=id_type),
            "token_id long, n long",
        )
        counts = _collect_by_token_id(
            partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")), "n"
        )
        lengths = compute_code_lengths(counts, max_bits)

        part_sizes = dict(sorted(raw_frames.groupBy("part").sum("n_tokens").collect()))
        part_starts = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))
        encode = partial(
            _encode_frames,
            lengths=lengths,
            part_starts=part_starts,
            block_tokens=block_tokens,
            id_type=id_type,
        )
        raw_frames.mapInArrow(encode, _FRAMES_SCHEMA).write.options(
            **PARQUET_OPTIONS
        ).parquet(f"{path}/frames")
    codebook = pa.table(
        {"token_id": np.flatnonzero(lengths), "n_bits": lengths[lengths > 0]}
    )
    docs.sparkSession.createDataFrame(codebook, _CODEBOOK_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/codebook")


def read_tokens(spark: SparkSession, path: str, *, packed: bool = False) -> DataFrame:
    """Return one row per document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is true, a binary value of little-endian unsigned 32-bit integers.
    """
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    decode = partial(
        _decode_frames, lengths=_read_code_lengths(spark, path), packed=packed
    )
    return (
        spark.read.schema(_FRAMES_SCHEMA)
        .parquet(f"{path}/frames")
        .mapInArrow(decode, schema)
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the token ids in the stream range ``[start, stop)``, as one (``start``, ``ids``) row per frame.

    Only the frames and blocks that overlap the range are read and decoded.
    """
    frames = spark.read.schema(_FRAMES_SCHEMA).parquet(f"{path}/frames")
    overlaps_range = (col("first_token") < stop) & (
        col("first_token") + col("n_tokens") > start
    )
    first_frame_start = (
        frames.filter(overlaps_range).agg(F.min("first_token")).first()[0]
        if start < stop
        else None
    )
    overlapping_frames = frames.filter(
        col("first_token").between(lit(first_frame_start), stop - 1)
    )
    slice_frames = partial(
        _slice_frames, lengths=_read_code_lengths(spark, path), start=start, stop=stop
    )
    return overlapping_frames.mapInArrow(slice_frames, "start long, ids array<int>")


def _tokenize(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    encoder, first_token = None, 0
    for docs in iter_text_chunks(batches, FRAME_TEXT_BYTES):
        encoder = encoder or shared_encoder(definition, id_type)
        ids, doc_lengths = encoder.encode(docs["text"])
        ids = np.insert(ids, lengths_to_offsets(doc_lengths)[1:], end_id)
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "first_token": [first_token],
                "n_tokens": [len(ids)],
                "doc_ids": to_lists(docs["doc_id"], [len(docs)]),
                "doc_tokens": [doc_lengths + 1],
                "ids": [ids.tobytes()],
            }
        )
        first_token += len(ids)


def _count_tokens(
    batches: Iterator[pa.RecordBatch], n_ids: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for frame in _iter_frames(batches):
        counts += np.bincount(
            np.frombuffer(frame["ids"].as_buffer(), id_type), minlength=n_ids
        )
    yield pa.record_batch({"token_id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _encode_frames(
    batches: Iterator[pa.RecordBatch],
    lengths: np.ndarray,
    part_starts: dict[int, int],
    block_tokens: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    for frame in _iter_frames(batches):
        bits, checkpoints = code.encode(
            np.frombuffer(frame["ids"].as_buffer(), id_type), block_tokens
        )
        yield pa.record_batch(
            {
                "first_token": [
                    part_starts[frame["part"].as_py()] + frame["first_token"].as_py()
                ],
                **{
                    name: pa.repeat(frame[name], 1)
                    for name in ("n_tokens", "doc_ids", "doc_tokens")
                },
                "block_tokens": [block_tokens],
                "checkpoints": [checkpoints],
                "bits": [bits],
            }
        )


def _decode_frames(
    batches: Iterator[pa.RecordBatch], lengths: np.ndarray, packed: bool
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    for frame in _iter_frames(batches):
        ids = _decode_frame_range(code, frame, 0, frame["n_tokens"].as_py())
        doc_lengths = frame["doc_tokens"].values.to_numpy()
        yield pa.record_batch(
            {
                "doc_id": frame["doc_ids"].values,
                "start": frame["first_token"].as_py()
                + lengths_to_offsets(doc_lengths)[:-1],
                "n_tokens": doc_lengths,
                "ids": (
                    to_binary(ids.astype("<u4", copy=False), doc_lengths)
                    if packed
                    else to_lists(ids.view("i4"), doc_lengths)
                ),
            }
        )


def _slice_frames(
    batches: Iterator[pa.RecordBatch], lengths: np.ndarray, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    for frame in _iter_frames(batches):
        frame_start = frame["first_token"].as_py()
        ids = _decode_frame_range(
            code,
            frame,
            max(0, start - frame_start),
            min(frame["n_tokens"].as_py(), stop - frame_start),
        )
        yield pa.record_batch(
            {"start": [max(start, frame_start)], "ids": [ids.view("i4")]}
        )


def _decode_frame_range(
    code: CanonicalCode, frame: pa.StructScalar, start: int, stop: int
) -> np.ndarray:
    """Decode a frame's token ids in ``[start, stop)``, using only the blocks that overlap the range."""
    block_size = frame["block_tokens"].as_py()
    checkpoints = frame["checkpoints"].values.to_numpy()[
        start // block_size : -(-stop // block_size)
    ]
    return code.decode(
        frame["bits"].as_py(),
        checkpoints,
        block_size,
        stop - start + start % block_size,
    )[start % block_size :]


def _iter_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _read_code_lengths(spark: SparkSession, path: str) -> np.ndarray:
    return _collect_by_token_id(
        spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{path}/codebook"), "n_bits"
    )


def _collect_by_token_id(df: DataFrame, column: str) -> np.ndarray:
    """Collect ``column`` to the driver as an array indexed by token id.

    ``df`` has one row per ``token_id``, so its size is bounded by the vocabulary.
    """
    table = df.toArrow()
    ids = table["token_id"].to_numpy()
    values = np.zeros(ids.max(initial=0) + 1, np.int64)
    values[ids] = table[column].to_numpy()
    return values
