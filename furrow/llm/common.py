"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space is the ASCII set: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, with ``value`` computed once per row.

    A column referenced inside a higher-order function is otherwise computed
    again for every array element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The white-space separated words of ``text``; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of white-space separated words, 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD + "++")).cast("long")


def positions(n: Column) -> Column:
    """The array 0 .. n-1; empty when ``n`` is 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def content_key(df: DataFrame) -> Column:
    """128 hash bits of a whole row, to tell apart rows that share an id.

    Hashes skip nulls, so the second half also holds which columns are null.
    """
    values = [F.col(f"`{c}`") for c in df.columns]
    return F.struct(F.xxhash64(*values).alias("low"), F.xxhash64(F.lit(1), *values, *[v.isNull() for v in values]).alias("high"))


def renamed(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``df`` under names that clash with none of an operator's own, and the columns that bring its names back."""
    names = [f"_doc_{i}" for i in range(len(df.columns))]
    return df.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, df.columns, strict=True)]
