"""Shared helpers for building test tables and comparing results."""

import datetime
import math
import re
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from applytics.plans.analysis_sql import scorecard_of
from applytics.schemas import RECORD_SCHEMA, TABLE_SCHEMAS

MAY_FIRST = datetime.datetime(2026, 5, 1)


class Tables:
    """A directory of Parquet tables that can be read as lists of dicts or queried with DuckDB."""

    def __init__(self, folder, **preloaded_rows):
        self.folder = str(folder)
        self._rows = preloaded_rows

    @classmethod
    def write(cls, folder, **rows):
        """Write all tables as Parquet. Omitted tables are empty and omitted columns are null."""
        folder.mkdir(parents=True, exist_ok=True)
        for name in TABLE_SCHEMAS:
            pq.write_table(
                make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
            )
        return cls(folder)

    def __getitem__(self, name):
        if name not in self._rows:
            self._rows[name] = pq.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return self._rows[name]

    def sql(self, query):
        result = self._database.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def scorecard_of(self, posts):
        self._database.register("given_posts", make_arrow_table("applicants", posts))
        return self.sql(scorecard_of("given_posts"))

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        for path in Path(self.folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark, name, rows):
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def record(record_no, post_id, batch_id=1, hour=0, **fields):
    """Build a raw input record with valid defaults, which ``fields`` can override."""
    batch_metadata = dict(
        record_no=record_no,
        batch_id=batch_id,
        scraped_at=MAY_FIRST + datetime.timedelta(hours=hour),
    )
    return {
        **dict.fromkeys(RECORD_SCHEMA.names, "None"),
        **batch_metadata,
        "id": post_id,
        "date_added": "May 1, 2026",
        **fields,
    }


def collect_sorted_tuples(rows, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting ``columns`` first."""
    return sorted(
        map(tuple, (rows.select(*columns) if columns else rows).collect()), key=sort_key
    )


def measure_shuffle_bytes(rows):
    """Execute a DataFrame and return the total uncompressed bytes shuffled by its plan."""
    return _sum_plan_metric(rows, "Exchange", "dataSize")


def count_scanned_rows(rows):
    """Execute a DataFrame and return the total number of rows read by its file scans."""
    return _sum_plan_metric(rows, "Scan (parquet|json).*", "numOutputRows")


def _sum_plan_metric(rows, node_pattern, metric_name):
    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric_name).value()
            if re.fullmatch(node_pattern, node.nodeName())
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    rows.collect()
    return sum_subtree(rows._jdf.queryExecution().executedPlan())


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches the expected dicts, ignoring row order.

    Column order must match exactly. Floats are compared with a relative tolerance of 1e-9.
    """
    expected = list(expected)
    if expected:
        assert actual.columns == list(expected[0])
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = sorted((tuple(row.values()) for row in expected), key=sort_key)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert not mismatches, "{} rows differ, the first:\ngot    {}\nwanted {}".format(
        len(mismatches), *mismatches[0]
    )
    assert len(actual_rows) == len(expected_rows)


def sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
