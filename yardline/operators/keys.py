"""Gap-free surrogate keys without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. At
warehouse scale that task is the whole job. Instead:

1. range-partition on the sort key and sort inside each partition; adaptive
   execution joins neighbouring small ranges, so small inputs take few tasks;
2. tag each row with ``monotonically_increasing_id()``, whose upper bits are
   the partition index and lower 33 bits the position inside the partition;
3. materialize, because range bounds come from sampling and could change if
   the plan were recomputed;
4. count rows per partition (one row per partition, a bounded table), turn
   the counts into running offsets, and add them to the local positions.

The plan is the same for every input size.

Skew is harmless as long as the sort key ends in a unique column: the range
partitioner then splits one heavy value across several partitions. A unique
sort key also makes the numbering deterministic, so a recomputation after a
lost executor assigns the same keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.workspace import materialize

_POS = "_yl_pos"
_PART = "_yl_part"
_OFFSET = "_yl_offset"
_LOCAL_BITS = 33


@dataclass(frozen=True)
class Numbered:
    """A numbered frame and its exact row count (known without another job)."""

    df: DataFrame
    rows: int


def _sort_exprs(order: list[Column | str]) -> list[Column]:
    out = []
    for o in order:
        out.append(F.col(o).asc_nulls_first() if isinstance(o, str) else o)
    return out


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    key: str,
    *,
    partitions: int | None = None,
    start: int = 1,
    label: str = "keys",
) -> Numbered:
    """Add ``key`` = start, start+1, ... in ``order`` (ascending, nulls first
    for plain column names). Ties get distinct, arbitrary consecutive keys.

    The result is materialized in shared storage; its row count comes back
    with it. ``partitions`` fixes the number of ranges; by default the session's
    shuffle partitions and adaptive execution decide.
    """
    sort = _sort_exprs(order)
    columns = df.columns
    ranges = [partitions, *sort] if partitions else sort
    ranged = (
        df.repartitionByRange(*ranges)
        .sortWithinPartitions(*sort)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    staged = materialize(ranged, label)
    part = F.shiftright(F.col(_POS), _LOCAL_BITS)
    # One row per partition: bounded by the partition count, not the data.
    counts = staged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = staged.join(F.broadcast(offsets), part == F.col(_PART)).select(
        (F.col(_OFFSET) + local + F.lit(start)).cast("bigint").alias(key),
        *columns,
    )
    return Numbered(numbered, staged.count())


def first_seen_ids(
    df: DataFrame,
    members: list[str],
    order_col: str,
    key: str = "id",
    *,
    label: str = "first-seen",
) -> Numbered:
    """One row per distinct ``members`` tuple (null equals null), numbered
    1..n by the smallest ``order_col`` carrying it: the ids a fresh table
    with an auto-increment key gets when rows are inserted in file order.
    """
    firsts = df.groupBy(*members).agg(F.min(order_col).alias("_yl_first"))
    out = number_rows(firsts, ["_yl_first"], key, label=label)
    return Numbered(out.df.select(key, *members), out.rows)
