"""Tests for generating rows in Python with flat_map."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa

from applytics.operators.rows import flat_map


def test_flat_map_converts_one_row_at_a_time_to_python_objects(spark):
    map_batches = flat_map(
        SimpleNamespace(mapInArrow=lambda func, _: func),
        lambda n, text: [(n + len(text),)],
        "size long",
    )
    batch = pa.record_batch({"n": range(200), "text": ["x" * 100_000] * 200})
    tracemalloc.start()
    try:
        sizes = [
            size
            for output_batch in map_batches([batch])
            for size in output_batch["size"].to_pylist()
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == list(range(100_000, 100_200)) and peak_bytes < batch.nbytes / 10
