"""Column helpers: quoting, type tests and rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and digits are safe."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``), as a double."""
    return F.round(c.cast("double"), digits)


def long_form(df: DataFrame, columns: list[str], keys: list[str] | None = None,
              value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into ``(keys..., column_name, value)`` rows."""
    keys = keys or []
    stacked = df.select(
        *[col(k) for k in keys],
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), col(c).cast(value_type).alias("value"))
            for c in columns
        ])).alias("cell"),
    )
    return stacked.select(*[col(k) for k in keys], "cell.column_name", "cell.value")


def count_below(key: Column, bounds: list, inclusive: bool = False) -> Column:
    """How many of the sorted literal ``bounds`` are ``< key`` (``<= key`` if inclusive).

    A balanced CASE tree: about log2(len(bounds)) comparisons per row, with
    ``key`` evaluated on one path only (a higher-order function over a
    literal array would re-evaluate ``key`` once per element).  A null key
    counts as below every bound (0).
    """
    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        passed = (F.lit(bounds[mid]) <= key) if inclusive else (F.lit(bounds[mid]) < key)
        return F.when(passed, tree(mid + 1, hi)).otherwise(tree(lo, mid))

    return tree(0, len(bounds)).cast("int")
