"""Data-quality screening: reports that flag columns or rows, and the filters that act on them.

Every report is one DataFrame row per column, computed in a fixed number of
passes over the data whatever the number of columns: a single wide
aggregation, or one aggregation over the unpivoted ``(column, value)`` cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.columns import col, is_floating, is_numeric, numeric_columns, quote
from furrow.functions.quantiles import quantile_dict
from furrow.functions.topk import top_k_per_group


def _missing(c: str, data_type: T.DataType, empty_is_missing: bool = True, non_finite: bool = True) -> Column:
    cond = col(c).isNull()
    if isinstance(data_type, T.StringType) and empty_is_missing:
        cond = cond | (col(c) == F.lit(""))
    if is_floating(data_type) and non_finite:
        cond = cond | F.isnan(col(c)) | (F.abs(col(c).cast("double")) == F.lit(float("inf")))
    return cond


def _columns_report(df: DataFrame, stats: dict[str, Column]) -> DataFrame:
    """Evaluate one aggregate per column in a single pass and return one row per column."""
    names = list(stats)
    wide = df.agg(*[stats[n].alias(f"_s{i}") for i, n in enumerate(names)], F.count(F.lit(1)).alias("_rows"))
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(n).alias("column_name"), F.col(f"_s{i}").alias("stat"))
        for i, n in enumerate(names)
    ]))
    return wide.select("_rows", cells.alias("_c")).select("_rows", "_c.*")


def na_columns(df: DataFrame, p: float = 50.0) -> DataFrame:
    """Share of missing cells per column: null, empty text, NaN or infinite floats.

    Text such as ``NA`` is not missing.  ``flagged`` when the share reaches ``p`` percent.
    """
    stats = {f.name: F.count_if(_missing(f.name, f.dataType)) for f in df.schema.fields}
    rep = _columns_report(df, stats)
    pct = F.when(F.col("_rows") > 0, 100.0 * F.col("stat") / F.col("_rows"))
    return rep.select(
        "column_name",
        F.col("stat").cast("bigint").alias("missing_count"),
        pct.alias("missing_pct"),
        F.coalesce(pct >= F.lit(p), F.lit(False)).alias("flagged"),
    )


def drop_na_columns(df: DataFrame, p: float = 50.0) -> DataFrame:
    flagged = [r["column_name"] for r in na_columns(df, p).where("flagged").collect()]
    return df.drop(*flagged)


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, count)`` for every column; null is a value, text form keeps values apart."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns
    ]))
    long = df.select(cells.alias("_c")).select("_c.column_name", "_c.value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def constant_columns(df: DataFrame, n: int = 1, p: float = 95.0) -> DataFrame:
    """Flag columns whose ``n`` most common values (null included) cover at least ``p`` percent."""
    counts = value_counts(df, df.columns)
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_rows"))
    top = top_k_per_group(counts, ["column_name"], [F.desc("count"), F.asc_nulls_first("value")], n)
    covered = top.groupBy("column_name").agg(F.sum("count").alias("_top")).join(totals, "column_name")
    share = F.when(F.col("_rows") > 0, 100.0 * F.col("_top") / F.col("_rows"))
    order = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.lit(i))])
    return covered.select("column_name", share.alias("top_share"), (share >= F.lit(p)).alias("flagged")) \
        .orderBy(order[F.col("column_name")])


def saturated_columns(df: DataFrame, p: float = 90.0) -> DataFrame:
    """Flag numeric columns where the minimum alone or the maximum alone covers ``p`` percent of rows.

    Nulls are ignored for the extremes but counted in the denominator.
    """
    cols = numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, min_share double, max_share double, flagged boolean")
    ext = df.agg(*[F.min(col(c)).alias(f"mn{i}") for i, c in enumerate(cols)],
                 *[F.max(col(c)).alias(f"mx{i}") for i, c in enumerate(cols)]).first()
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(col(c) == F.lit(ext[f"mn{i}"])).alias(f"a{i}"))
        aggs.append(F.count_if(col(c) == F.lit(ext[f"mx{i}"])).alias(f"b{i}"))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"a{i}").alias("_mn"), F.col(f"b{i}").alias("_mx"))
        for i, c in enumerate(cols)
    ]))
    rep = wide.select("_rows", cells.alias("_c")).select("_rows", "_c.*")
    mn = F.when(F.col("_rows") > 0, 100.0 * F.col("_mn") / F.col("_rows")).otherwise(0.0)
    mx = F.when(F.col("_rows") > 0, 100.0 * F.col("_mx") / F.col("_rows")).otherwise(0.0)
    return rep.select("column_name", mn.alias("min_share"), mx.alias("max_share"),
                      ((mn >= F.lit(p)) | (mx >= F.lit(p))).alias("flagged"))


def near_zero_variance(df: DataFrame, freq_cut: float = 95 / 5, unique_cut: float = 0.1) -> DataFrame:
    """Near-zero-variance screen, naming the first rule that fires: ``single``, ``frequency``, ``unique``.

    Only numeric columns without nulls are judged; the others report
    ``flagged = false`` and ``rule = ''``.  ``unique_cut`` is a fraction.
    """
    fields = df.schema.fields
    nums = [f.name for f in fields if is_numeric(f.dataType)]
    nulls = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(nums)]).first()
    judged = [c for i, c in enumerate(nums) if nulls[f"n{i}"] == 0]
    rows = nulls["_rows"]
    spark = df.sparkSession
    schema = "column_name string, freq_ratio double, unique_ratio double, rule string, flagged boolean"
    if judged:
        counts = value_counts(df, judged)
        distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_d"))
        top2 = top_k_per_group(counts, ["column_name"], [F.desc("count"), F.asc("value")], 2, rank_name="_k")
        tops = top2.groupBy("column_name").agg(
            F.max(F.when(F.col("_k") == 1, F.col("count"))).alias("_c1"),
            F.max(F.when(F.col("_k") == 2, F.col("count"))).alias("_c2"),
        )
        ratio = F.try_divide(F.col("_c1").cast("double"), F.col("_c2").cast("double"))
        uniq = F.col("_d") / F.lit(float(rows))
        rule = (F.when(F.col("_d") == 1, "single").when(ratio >= F.lit(freq_cut), "frequency")
                .when(uniq >= F.lit(unique_cut), "unique").otherwise(""))
        judged_df = distinct.join(tops, "column_name").select(
            "column_name", ratio.alias("freq_ratio"), uniq.alias("unique_ratio"), rule.alias("rule"),
            (rule != "").alias("flagged"))
    else:
        judged_df = spark.createDataFrame([], schema)
    others = [f.name for f in fields if f.name not in judged]
    rest = spark.createDataFrame([(c, None, None, "", False) for c in others], schema)
    return judged_df.unionByName(rest)


def screen_columns(df: DataFrame, always_keep: list[str]) -> DataFrame:
    """``(column_name, screens)`` of every column that fails a screen, with the names of the screens it fails.

    The screens are missing, constant and saturated columns at their default
    limits and near-zero variance, whose rule ``unique`` fails no column.
    """
    failed = {
        "missing": na_columns(df).where("flagged"), "constant": constant_columns(df).where("flagged"),
        "saturated": saturated_columns(df).where("flagged"), "near-constant": near_zero_variance(df).where(F.col("rule").isin("single", "frequency")),
    }
    named = [rows.select("column_name", F.lit(screen).alias("_screen")) for screen, rows in failed.items()]
    return reduce(DataFrame.unionByName, named).where(~F.col("column_name").isin(always_keep)) \
        .groupBy("column_name").agg(F.sort_array(F.collect_list("_screen")).alias("screens"))


def na_rows(df: DataFrame, p: float = 10.0, keep: list[str] | None = None) -> DataFrame:
    """Rows whose share of missing cells (null or empty text) is below ``p`` percent, with ``n_missing``."""
    flags = [F.when(_missing(f.name, f.dataType, non_finite=False), 1).otherwise(0) for f in df.schema.fields]
    n_missing = reduce(lambda a, b: a + b, flags).cast("int")
    out = df.withColumn("n_missing", n_missing).where(F.col("n_missing") / F.lit(len(df.columns)) < F.lit(p / 100.0))
    return out.select(*(keep or df.columns), "n_missing") if keep is not None else out


def remove_outliers_iqr(df: DataFrame, columns: list[str], k: float = 1.5, kind: str = "lower") -> DataFrame:
    """Remove rows with a value outside ``[Q1 - k IQR, Q3 + k IQR]`` in any of ``columns``; nulls stay.

    Quartiles are exact; ``kind='lower'`` takes element values (``percentile_disc``),
    ``'linear'`` interpolates.  The 2 quartiles per column are collected and
    applied as literal bounds, so the filter is a single narrow pass.
    """
    qs = quantile_dict(df, columns, [0.25, 0.75], kind=kind)
    bounds = {}
    for c in columns:
        q1, q3 = qs.get((c, 0.25)), qs.get((c, 0.75))
        if q1 is not None:
            bounds[c] = (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return remove_outliers_range(df, bounds)


def remove_outliers_range(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Keep rows where each bounded column is null or within its inclusive ``(lower, upper)``."""
    conds = []
    for c, (lo, hi) in bounds.items():
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (col(c) >= F.lit(lo))
        if hi is not None:
            inside = inside & (col(c) <= F.lit(hi))
        conds.append(col(c).isNull() | inside)
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def missing_numeric_columns(df: DataFrame, table: str) -> DataFrame:
    """``table.column`` and the null count of every numeric column that holds a null."""
    cols = numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "qualified_name string, null_count bigint")
    stats = {c: F.count_if(col(c).isNull()) for c in cols}
    rep = _columns_report(df, stats)
    return rep.where(F.col("stat") > 0).select(
        F.concat(F.lit(table + "."), F.col("column_name")).alias("qualified_name"),
        F.col("stat").cast("bigint").alias("null_count"))


__all__ = [
    "na_columns", "drop_na_columns", "value_counts", "constant_columns", "saturated_columns",
    "near_zero_variance", "screen_columns", "na_rows", "remove_outliers_iqr", "remove_outliers_range",
    "missing_numeric_columns", "quote",
]
