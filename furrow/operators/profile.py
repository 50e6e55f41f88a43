"""Table and column profiles, and correlation reports."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import col, long_form, numeric_columns, string_columns
from furrow.functions.quantiles import exact_quantiles
from furrow.functions.topk import top_k_per_group


def dataset_info(df: DataFrame) -> DataFrame:
    """Column names and simple types, with row, duplicate-row and null-cell figures on every row.

    Duplicates are rows minus distinct rows (nulls equal to nulls); NaN and
    empty text are not null.  Two passes: one aggregation and one distinct count.
    """
    n_cols = len(df.columns)
    totals = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum((F.count_if(col(c).isNull()) for c in df.columns), F.lit(0)).alias("null_cells"),
    ).first()
    distinct_rows = df.distinct().count()
    n_rows, null_cells = totals["n_rows"], totals["null_cells"]
    dup = n_rows - distinct_rows
    rows = [
        (f.name, f.dataType.simpleString(), n_rows, dup,
         100.0 * dup / n_rows if n_rows else None, null_cells,
         100.0 * null_cells / (n_rows * n_cols) if n_rows and n_cols else None)
        for f in df.schema.fields
    ]
    schema = ("column_name string, column_type string, n_rows bigint, dup_rows bigint, dup_pct double, "
              "null_cells bigint, null_pct double")
    return df.sparkSession.createDataFrame(rows, schema)


def profile_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Counts, moments, extremes and exact quartiles of every numeric column, one row per column.

    The columns are unpivoted into ``(column_name, value)`` cells so one
    partial-aggregated shuffle serves all of them.  Skewness and kurtosis
    are the bias-corrected sample forms (excess kurtosis).
    """
    cols = columns or numeric_columns(df)
    long = long_form(df, cols)
    n = F.count("value")
    moments = long.groupBy("column_name").agg(
        n.alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count_if(F.col("value") == 0).alias("n_zero"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.var_samp("value").alias("variance"),
        F.sum("value").alias("sum"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.skewness("value").alias("_g1"),
        F.kurtosis("value").alias("_g2"),
    )
    distinct = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c")) \
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    qs = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75]).groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    nn = F.col("n").cast("double")
    skew = F.when((F.col("n") > 2) & (F.col("std") > 0),
                  F.col("_g1") * F.sqrt(nn * (nn - 1)) / (nn - 2))
    kurt = F.when((F.col("n") > 3) & (F.col("std") > 0),
                  ((nn + 1) * F.col("_g2") + 6) * (nn - 1) / ((nn - 2) * (nn - 3)))
    out = moments.join(distinct, "column_name", "left").join(qs, "column_name", "left")
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return out.select(
        "column_name", "n", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"), "n_missing", "n_zero",
        "mean", "std", "variance", "sum", "min", "max", "q1", "median", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        F.when(F.col("mean") != 0, F.col("std") / F.col("mean")).alias("cv"),
        skew.alias("skewness"), kurt.alias("kurtosis"),
    ).orderBy(order[F.col("column_name")])


def profile_categorical(df: DataFrame, columns: list[str] | None = None, top: int = 10) -> DataFrame:
    """The ``top`` most frequent values of each text column (ties by value), with counts; null is not a value."""
    cols = columns or string_columns(df)
    long = long_form(df, cols, value_type="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["column_name"], [F.desc("count"), F.asc("value")], top)
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value", "count")


def _pearson(a: str, b: str):
    r = F.corr(F.col(a).cast("double"), F.col(b).cast("double"))
    return F.when(~F.isnan(r), r)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, after dropping rows with a null in any.

    ``r`` is null when either column is constant.  All pairs come from one aggregation.
    """
    data = df.select(*[col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)]).na.drop("any")
    idx = range(len(columns))
    pairs = [(i, j) for i, j in product(idx, idx) if i <= j]
    wide = data.agg(*[_pearson(f"_v{i}", f"_v{j}").alias(f"r{i}_{j}") for i, j in pairs])
    cells = F.explode(F.array(*[
        F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[j]).alias("col_b"),
                 F.col(f"r{min(i, j)}_{max(i, j)}").alias("r"))
        for i, j in product(idx, idx)
    ]))
    return wide.select(cells.alias("_c")).select("_c.*")


def correlation_pairwise(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` over the rows where both are present
    (pairwise-complete); null when either is constant on those rows.  One aggregation for all pairs."""
    idx = range(len(columns))
    pairs = [(i, j) for i, j in product(idx, idx) if i <= j]
    aggs = []
    for i, j in pairs:
        x, y = col(columns[i]).cast("double"), col(columns[j]).cast("double")
        both = x.isNotNull() & y.isNotNull()
        aggs.append(_nan_to_null(F.corr(F.when(both, x), F.when(both, y))).alias(f"r{i}_{j}"))
    wide = df.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[j]).alias("col_b"), F.col(f"r{min(i, j)}_{max(i, j)}").alias("r"))
        for i, j in product(idx, idx)]))
    return wide.select(cells.alias("_c")).select("_c.*")


def _nan_to_null(c):
    return F.when(~F.isnan(c), c)
