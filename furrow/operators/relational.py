"""Projections, fills, relative-time filters, unpivots and join-key discovery."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.columns import col


def widen_numbers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Integer and decimal columns (tiny to big) cast to double; other columns unchanged."""
    wide = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
    targets = [f.name for f in df.schema.fields
               if isinstance(f.dataType, wide) and (columns is None or f.name in columns)]
    return df.withColumns({c: col(c).cast("double") for c in targets})


def fill_by_type(df: DataFrame, value) -> DataFrame:
    """Fill nulls only in columns of the value's type (text for a string, numbers for a number)."""
    return df.na.fill(value)


def fill_missing(df: DataFrame, columns: list[str], constant=None) -> DataFrame:
    """Fill nulls with ``constant``, or with each column's most frequent value when it is ``None``
    or ``''`` (ties: the smallest value); the column type is kept."""
    if constant not in (None, ""):
        return df.withColumns({c: F.coalesce(col(c), F.lit(constant).cast(df.schema[c].dataType)) for c in columns})

    def most_frequent(c: str):
        # Counted by value first, so that no task holds all values of a column.
        counts = df.select(col(c).alias("v")).where("v is not null").groupBy("v").agg(F.count("*").alias("n"))
        return counts.agg(F.min(F.struct((-F.col("n")).alias("n"), "v"))["v"]).first()[0]

    return df.withColumns({c: F.coalesce(col(c), F.lit(most_frequent(c)).cast(df.schema[c].dataType)) for c in columns})


STEP = re.compile(r"([+-])(\d+)([hdwM])")
UNITS = {"h": "HOUR", "d": "DAY", "w": "WEEK", "M": "MONTH"}


def relative_time(expression: str, now: str):
    """``now`` shifted by signed steps such as ``now-1d+2h`` (hours, days, weeks, months, applied
    left to right; month steps clamp to the month's last day) as a timestamp column."""
    if not expression.startswith("now"):
        raise ValueError("a relative time starts with 'now'")
    t = F.lit(now).cast("timestamp_ntz")
    rest = expression[3:]
    for sign, amount, unit in STEP.findall(rest):
        n = int(amount) * (-1 if sign == "-" else 1)
        t = F.timestamp_add(UNITS[unit], F.lit(n), t)
    if STEP.sub("", rest):
        raise ValueError(f"cannot read the steps {rest!r}")
    return t


def relative_time_filter(df: DataFrame, time_col: str, start: str, end: str, now: str) -> DataFrame:
    """Rows whose ``time_col`` lies in ``[start, end)``, both given as relative expressions."""
    ts = col(time_col).cast("timestamp_ntz")
    return df.where((ts >= relative_time(start, now)) & (ts < relative_time(end, now)))


def melt(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Every cell as ``(keys..., column_name, value)`` with the value as text."""
    columns = columns or [c for c in df.columns if c not in keys]
    return df.unpivot([col(k) for k in keys], [col(c).cast("string").alias(c) for c in columns], "column_name", "value")


def containment(left: DataFrame, left_col: str, right: DataFrame, right_col: str, null_matches: bool = True) -> DataFrame:
    """Percent of ``right_col``'s distinct values found among ``left_col``'s values.

    With ``null_matches`` a null on the right matches a null on the left and
    counts as a value; otherwise nulls are ignored.
    """
    r = right.select(col(right_col).alias("_v")).distinct()
    lv = left.select(col(left_col).alias("_w")).distinct()
    if not null_matches:
        r = r.where(F.col("_v").isNotNull())
    cond = F.col("_v").eqNullSafe(F.col("_w")) if null_matches else F.col("_v") == F.col("_w")
    flagged = r.join(lv.withColumn("_hit", F.lit(True)), cond, "left")
    return flagged.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_hit")).alias("_h")).select(
        F.when(F.col("_n") > 0, 100.0 * F.col("_h") / F.col("_n")).alias("containment_pct"))


def join_key_candidates(left: DataFrame, right: DataFrame, top: int) -> DataFrame:
    """For every pair of same-typed columns (left, right): percent of the right column's distinct
    non-null values found in the left column; the ``top`` best pairs.

    Both tables are unpivoted to distinct ``(type, column, value)`` cells and
    matched with one join on ``(type, value)``.
    """
    def cells(df: DataFrame, side: str) -> DataFrame:
        parts = F.explode(F.array(*[F.struct(F.lit(f.dataType.simpleString()).alias("type"), F.lit(f.name).alias("column"),
                                             col(f.name).cast("string").alias("value")) for f in df.schema.fields]))
        return df.select(parts.alias("_c")).select(F.col("_c.type").alias("type"), F.col("_c.column").alias(side),
                                                    F.col("_c.value").alias("value")).where(F.col("value").isNotNull()).distinct()

    lc, rc = cells(left, "left_column"), cells(right, "right_column")
    sizes = rc.groupBy("type", "right_column").agg(F.count(F.lit(1)).alias("_n"))
    matched = rc.join(lc, ["type", "value"]).groupBy("type", "left_column", "right_column").agg(F.count(F.lit(1)).alias("_h"))
    scored = matched.join(sizes, ["type", "right_column"]).select(
        "left_column", "right_column", "type", (100.0 * F.col("_h") / F.col("_n")).alias("containment_pct"))
    return scored.orderBy(F.col("containment_pct").desc(), "left_column", "right_column").limit(top)
