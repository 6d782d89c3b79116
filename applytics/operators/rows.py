"""Row-level helpers: deduplication, top-N per key, a predicate pushdown barrier and an Arrow-based flat map."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, inline, max_by, min_by, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 1000


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order`` values.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return _deduplicate_by_key(rows, key, order, min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order`` values; see :func:`first_per_key`."""
    return _deduplicate_by_key(rows, key, order, max_by)


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with their ``rank``. Each task shuffles at most ``n`` per key."""
    return rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*key).orderBy(*order))
    ).filter(f"rank <= {n}")


def with_pushdown_barrier(rows: DataFrame, /, **values: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions,
    which repeats any parsing in them. It cannot push a filter on a generator's output below the generator.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in values.items())))),
    )


def flat_map(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the results.

    Intended for input rows that each represent a large unit of work, such as a file.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row
            for batch in batches
            for args in _iter_row_values(batch)
            for row in func(*args)
        )
        for chunk in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return rows.mapInArrow(process_partition, schema)


def _iter_row_values(batch: pa.RecordBatch) -> Iterator[list]:
    """Convert rows lazily, since a batch of long strings uses several times more memory as Python objects."""
    return ([value.as_py() for value in row] for row in zip(*batch.columns))


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_columns = [column for column in rows.columns if column not in key]
    deduplicated_df = rows.groupBy(*key).agg(
        agg_func(struct(*non_key_columns), struct(*order)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *(column if column in key else f"_row.{column}" for column in rows.columns)
    )
