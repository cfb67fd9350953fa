"""Join conditions for lookups.

Lookups leave the join strategy to Spark: it broadcasts a side whose measured
size allows it and splits skewed partitions of larger joins at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition where null equals null on every (left, right) pair."""
    cond = None
    for a, b in pairs:
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond


def equal_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition with plain equality: a null never matches."""
    cond = None
    for a, b in pairs:
        c = left[a] == right[b]
        cond = c if cond is None else cond & c
    return cond
