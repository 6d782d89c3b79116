"""Ratcliff-Obershelp similarity, the only string metric used here that is not built into Spark."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import DoubleType


def ratio(name: str, text: str, cutoff: float = 0.0) -> float | None:
    """Return twice the matched character count divided by the total length, or None if below ``cutoff``.

    Matches the longest common substring first (ties go to the earliest in ``name``, then in
    ``text``), then repeats on the segments on either side of it. Exits early once the remaining
    segments cannot reach the cutoff.
    """
    if name == text:
        return 1.0
    total_length = len(name) + len(text)
    max_matches = min(len(name), len(text))
    stack = [(name, text)]
    while 2 * max_matches / total_length >= cutoff:
        if not stack:
            return 2 * max_matches / total_length
        left, right = stack.pop()
        max_matches -= min(len(left), len(right))
        common = _longest_common_substring(left, right)
        if common:
            max_matches += len(common)
            for left_segment, right_segment in zip(
                left.split(common, 1), right.split(common, 1)
            ):
                if left_segment and right_segment:
                    max_matches += min(len(left_segment), len(right_segment))
                    stack.append((left_segment, right_segment))
    return None


def similarity(
    name: Column | str, text: Column | str, cutoff: Column | float
) -> Column:
    """Compute :func:`ratio` with an Arrow UDF; null if below ``cutoff``."""

    @arrow_udf(DoubleType())
    def ratio_udf(names: pa.Array, texts: pa.Array, cutoffs: pa.Array) -> pa.Array:
        return pa.array(
            map(ratio, names.to_pylist(), texts.to_pylist(), cutoffs.to_pylist()),
            pa.float64(),
        )

    return ratio_udf(name, text, lit(cutoff))


def _longest_common_substring(left: str, right: str) -> str:
    longest, start = "", 0
    for end in range(1, len(left) + 1):
        if left[start:end] in right:
            longest = left[start:end]
        else:
            start += 1
    return longest
