"""Top-k rows per group, robust to a group that holds most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT = 32


def top_k_per_group(df: DataFrame, group_cols: list[str], order_by: list[Column], k: int,
                    rank_name: str = "rank", salt: int = DEFAULT_SALT, salt_by: list[str] | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in the total order ``order_by``.

    Two passes: each group is split into ``salt`` hash slices and the top k of
    every slice survive; then the at most ``salt * k`` survivors of a group
    are ranked again.  A hot group is thus ranked by ``salt`` tasks instead
    of one, and the final window sees a bounded number of rows per group.
    ``order_by`` must be total for the ranks to be reproducible.  The slice
    is a hash of ``salt_by`` (default: every column); naming a row key
    there keeps the other columns prunable.
    """
    gc = [F.col(c) for c in group_cols]
    if salt > 1:
        slice_key = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_by or df.columns)]), F.lit(salt))
        sliced = df.withColumn("_slice", slice_key)
        w1 = Window.partitionBy(*gc, "_slice").orderBy(*order_by)
        df = sliced.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_slice")
    w2 = Window.partitionBy(*gc).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k)
