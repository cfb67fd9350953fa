"""Order-dependent scans over a whole table without a single-partition window.

"The previous line" and "everything before this line" are global notions. A
window ordered over the whole table would put every row in one task; here
the table is range-partitioned on the order column, each partition is scanned
in order, and a one-row-per-partition summary carries what came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.operators.keys import number_rows
from yardline.workspace import materialize

_POS = "_yl_pos"
_PART = "_yl_part"


def with_previous(df: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Each row with the ``columns`` of the row just before it in ``order``
    (unique), prefixed ``prev_``; the first row gets nulls. The rows are
    numbered gap-free, then joined to their predecessor's number: an equi-join
    on a uniformly spread key."""
    numbered = number_rows(df.select(order, *columns), [order], "_yl_n", label="previous").df
    prev = numbered.select(
        (F.col("_yl_n") + 1).alias("_yl_n"), *[F.col(c).alias(f"prev_{c}") for c in [order, *columns]]
    )
    return numbered.join(prev, "_yl_n", "left").drop("_yl_n")


def max_before(df: DataFrame, order: str, value: Column, name: str, *, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = the largest ``value`` over all rows strictly
    before each row in ``order`` (unique); null when none is present.

    Range partitions are scanned in order; the maxima of earlier partitions
    come from a table with one row per partition, broadcast back."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.withColumn("_yl_v", value)
        .repartitionByRange(n, F.col(order))
        .sortWithinPartitions(order)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    staged = materialize(tagged, "max-before")
    part = F.shiftright(F.col(_POS), 33)
    staged = staged.withColumn(_PART, part)
    per_part = staged.groupBy(_PART).agg(F.max("_yl_v").alias("_pmax"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select(_PART, F.max("_pmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    scanned = staged.withColumn("_inside", F.max("_yl_v").over(inside))
    out = scanned.join(F.broadcast(carried), _PART).withColumn(name, F.greatest("_carry", "_inside"))
    return out.drop("_yl_v", _POS, _PART, "_carry", "_inside")


def in_group_order(df: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    """``df`` written in the order of ``groups``, then ``order``, ready for ``first_after``.

    The order must end in a unique column; a large group then spans several
    ranges. Written because range bounds are sampled and could change."""
    keys = [F.col(g).asc_nulls_first() for g in groups] + order
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(_POS, F.monotonically_increasing_id())
    return materialize(ranged, "group-order").withColumn(_PART, F.shiftright(_POS, 33))


def first_after(ordered: DataFrame, groups: list[str], value: Column, name: str) -> DataFrame:
    """``ordered`` (from ``in_group_order``) with ``name`` = the first non-null
    ``value`` among the rows after each row in its group; null if there is none.

    Each range is scanned on its own, from its end: the window then grows by a
    row at a time, where one that reaches to the end of the group would be read
    anew for every row. What a group's later ranges begin with is
    carried over in a small table: only the groups at a range's two ends can
    span ranges, so it has at most two rows for each range."""
    rows = ordered.withColumn("_yl_v", value)
    after = Window.partitionBy(_PART, *groups).orderBy(F.col(_POS).desc()).rowsBetween(Window.unboundedPreceding, -1)
    heads = rows.groupBy(_PART, *groups).agg(F.min_by("_yl_v", F.when(F.col("_yl_v").isNotNull(), F.col(_POS))).alias("_yl_head"))
    later = Window.partitionBy(*groups).orderBy(F.col(_PART).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        heads.withColumn("_yl_carry", F.last("_yl_head", ignorenulls=True).over(later)).where("_yl_carry is not null")
        .select(F.col(_PART).alias("_yl_cpart"), *[F.col(g).alias(f"_yl_c_{g}") for g in groups], "_yl_carry")
    )
    same = F.col(_PART) == F.col("_yl_cpart")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_yl_c_{g}"))
    scanned = rows.withColumn("_yl_inside", F.last("_yl_v", ignorenulls=True).over(after))
    return scanned.join(F.broadcast(carried), same, "left").select(
        *ordered.columns, F.coalesce("_yl_inside", "_yl_carry").alias(name)
    )
