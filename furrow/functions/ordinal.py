"""Global row numbers and running sums without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead Spark range-partitions and sorts the rows by the whole order, so rows
that share a leading key are split too, and the sorted rows are saved once.
Each row's place is its place in its partition plus the sizes of the
partitions before; only one number for each partition reaches the calling
process.  The number of partitions is the session's shuffle setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.joins import join_null_safe
from furrow.session import saved

# ``monotonically_increasing_id`` holds the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def _sorted(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """``df`` in the total order ``order_by``, saved, with the partition ``_part`` and the place ``_at`` in it, from 0."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("_at", F.monotonically_increasing_id())
    at = F.col("_at")
    return saved(ordered, "sorted").withColumn("_part", F.shiftright(at, PLACE_BITS).cast("int")) \
        .withColumn("_at", at.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))


def _before(placed: DataFrame, amount: Column) -> Column:
    """The sum of ``amount`` over all partitions before the row's own."""
    sums = {r["_part"]: r["s"] or 0 for r in placed.groupBy("_part").agg(F.sum(amount).alias("s")).collect()}
    offsets, running = [], 0
    for part in range(max(sums, default=0) + 1):
        offsets.append(running)
        running += sums.get(part, 0)
    return F.get(F.array(*[F.lit(o) for o in offsets]), F.col("_part"))


def with_global_row_number(df: DataFrame, order_by: list[Column], name: str = "row_no") -> DataFrame:
    """Add a 0-based position in the total order ``order_by``.

    The order must be total (end with a unique key) for the numbering to be
    reproducible.
    """
    placed = _sorted(df, order_by)
    return placed.withColumn(name, (_before(placed, F.lit(1)) + F.col("_at")).cast("bigint")).drop("_part", "_at")


def with_prefix_sum(df: DataFrame, order_by: list[Column], value: Column, name: str = "running") -> DataFrame:
    """Add the running sum of ``value`` (inclusive) in the total order ``order_by``."""
    placed = _sorted(df.withColumn("_val", value), order_by)
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn(name, _before(placed, F.col("_val")) + F.coalesce(F.sum("_val").over(within), F.lit(0))) \
        .drop("_part", "_at", "_val")


def with_group_row_number(df: DataFrame, group_cols: list[str], unit_key: Column, ties: list[Column],
                          name: str = "row_no") -> DataFrame:
    """0-based position inside each group in the order ``(unit_key, ties...)``.

    All rows are numbered in the order of their groups and each group's first
    number is subtracted, so a group holding most rows is numbered by many tasks.
    """
    numbered = with_global_row_number(df.withColumn("_uk", unit_key), [*map(F.col, group_cols), F.col("_uk"), *ties], "_gpos")
    starts = numbered.groupBy(*group_cols).agg(F.min("_gpos").alias("_gstart"))
    return join_null_safe(numbered, starts, group_cols).withColumn(name, F.col("_gpos") - F.col("_gstart")) \
        .drop("_uk", "_gpos", "_gstart")


def with_group_running_sum(df: DataFrame, group_cols: list[str], unit_key: Column, ties: list[Column], value: Column,
                           name: str = "running") -> DataFrame:
    """Inclusive running sum of the non-negative ``value`` inside each group in the order ``(unit_key, ties...)``,
    computed as in :func:`with_group_row_number`."""
    rows = df.withColumn("_uk", unit_key).withColumn("_v", value)
    summed = with_prefix_sum(rows, [*map(F.col, group_cols), F.col("_uk"), *ties], F.col("_v"), "_run")
    before = summed.groupBy(*group_cols).agg(F.min(F.col("_run") - F.col("_v")).alias("_before"))
    return join_null_safe(summed, before, group_cols).withColumn(name, F.col("_run") - F.col("_before")).drop("_uk", "_v", "_run", "_before")
