"""Spearman and Kendall correlations without comparing all pairs of rows.

Kendall's coefficient needs the number of row pairs that two columns order
alike, less those they order oppositely.  Both columns are cut into value
ranges, a frequent value being a range of its own.  Pairs in different ranges
of both columns are counted from the sizes of the range cells alone; the other
pairs lie in one range of either column and are counted inside that range.  A
range of a single value holds only ties and is left out, so no task gets more
than one range's share of the distinct value pairs.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import col, count_below
from furrow.functions.quantiles import ranked_values

#: Rows for each value range, and most ranges of a column (the range cells of one pair of columns go to one task).
RANGE_ROWS, MAX_RANGES = 100_000, 512


def order_agreement(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """Pairs that ``x`` and ``y`` order alike less those they order oppositely; pairs tied in either count as neither.

    Two values of ``y`` are told apart by the highest bit in which their ranks
    differ.  For every bit, the pairs it tells apart are counted by running
    sums in the order of ``x``.
    """
    x, y = np.unique(x, return_inverse=True)[1], np.unique(y, return_inverse=True)[1]
    width, total = int(x.max(initial=0)) + 1, 0.0
    for bit in range(int(y.max(initial=0)).bit_length()):
        group = y >> (bit + 1)
        place = group * width + x
        order = np.argsort(place, kind="stable")
        place, group, w = place[order], group[order], weight[order]
        high = (y[order] >> bit & 1).astype(bool)
        low_before = np.concatenate([[0], np.cumsum(np.where(high, 0, w))])
        start, end = (low_before[np.searchsorted(group, group, side)] for side in ("left", "right"))
        smaller = low_before[np.searchsorted(place, place, "left")] - start
        larger = end - low_before[np.searchsorted(place, place, "right")]
        total += float(((smaller - larger).astype(float) * w)[high].sum())
    return total


def _range(value: Column, bounds: list[float]) -> Column:
    """Number of the value's range: even between two bounds, odd on a bound."""
    return count_below(value, bounds) + count_below(value, bounds, inclusive=True)


def rank_correlations(df: DataFrame, columns: list[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """``(col_a, col_b, n, spearman, kendall)`` for every ordered pair of ``columns``.

    Each pair uses the ``n`` rows in which both are known.  Tied values share
    their mean rank; ``kendall`` is tau-b.  Both are null when ``n`` < 2 or a
    column is constant on these rows.
    """
    values = df.select(*[col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    ranges = min(MAX_RANGES, values.count() // range_rows + 2)
    cuts = values.agg(*[F.percentile_approx(c, [i / ranges for i in range(1, ranges)], 10 * ranges).alias(c) for c in values.columns]).first()
    bounds = [sorted(set(cuts[c] or [])) for c in values.columns]

    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    cells = F.array(*[F.struct(F.lit(p).alias("pair"), F.col(f"c{i}").alias("x"), F.col(f"c{j}").alias("y"),
                               _range(F.col(f"c{i}"), bounds[i]).alias("xr"), _range(F.col(f"c{j}"), bounds[j]).alias("yr"))
                      for p, (i, j) in enumerate(pairs)])
    known = values.select(F.inline(F.filter(cells, lambda s: s["x"].isNotNull() & s["y"].isNotNull())))
    counted = known.groupBy("pair", "x", "y", "xr", "yr").agg(F.count("*").alias("c"))

    # Each kind of group compares its own two columns, so every pair of rows is counted once.
    def part(kind: int, group: Column, x: str, y: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy("pair", F.lit(kind).alias("kind"), group.alias("group"), F.col(x).cast("double").alias("u"),
                            F.col(y).cast("double").alias("v")).agg(F.sum("c").alias("c"))

    parts = part(0, F.lit(0), "xr", "yr", counted) \
        .unionByName(part(1, F.col("xr"), "x", "y", counted.where("xr % 2 = 0"))) \
        .unionByName(part(2, F.col("yr"), "xr", "y", counted.where("yr % 2 = 0")))

    def agree(group: pd.DataFrame) -> pd.DataFrame:
        s = order_agreement(group["u"].to_numpy(), group["v"].to_numpy(), group["c"].to_numpy())
        return pd.DataFrame({"pair": [group["pair"].iloc[0]], "s": [s]})

    agreement = parts.groupBy("pair", "kind", "group").applyInPandas(agree, "pair int, s double").groupBy("pair").agg(F.sum("s").alias("s"))

    def ranked(side: str) -> tuple[DataFrame, DataFrame]:
        places, _ = ranked_values(known, ["pair"], side)
        n = F.col("_end") - F.col("_start")
        ties = places.groupBy("pair").agg(F.sum(n.cast("double") * (n - 1) / 2).alias(f"ties_{side}"))
        return places.select("pair", F.col("_v").alias(side), ((F.col("_start") + F.col("_end") + 1) / 2).alias(f"rank_{side}")), ties

    (rank_x, ties_x), (rank_y, ties_y) = ranked("x"), ranked("y")
    sizes = known.groupBy("pair").agg(F.count("*").alias("n"))
    middle = (F.col("n") + 1) / 2
    dx, dy = F.col("rank_x") - middle, F.col("rank_y") - middle
    moments = counted.join(rank_x, ["pair", "x"]).join(rank_y, ["pair", "y"]).join(sizes, "pair").groupBy("pair").agg(
        F.first("n").alias("n"), F.sum(F.col("c") * dx * dy).alias("xy"), F.sum(F.col("c") * dx * dx).alias("xx"), F.sum(F.col("c") * dy * dy).alias("yy"))
    every = F.col("n").cast("double") * (F.col("n") - 1) / 2
    varies = (F.col("xx") > 0) & (F.col("yy") > 0)
    found = moments.join(agreement, "pair").join(ties_x, "pair").join(ties_y, "pair").select(
        "pair", "n", F.when(varies, F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("spearman"),
        F.when(varies, F.col("s") / (F.sqrt(every - F.col("ties_x")) * F.sqrt(every - F.col("ties_y")))).alias("kendall"))
    names = [(p, columns[a], columns[b]) for p, (i, j) in enumerate(pairs) for a, b in {(i, j), (j, i)}]
    named = df.sparkSession.createDataFrame(names, "pair int, col_a string, col_b string")
    return named.join(found, "pair", "left").select("col_a", "col_b", F.coalesce("n", F.lit(0)).alias("n"), "spearman", "kendall")
