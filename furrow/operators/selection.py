"""Feature selection: keep the best candidates by a statistic; other columns are untouched."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.columns import col


def select_correlation(df: DataFrame, candidates: list[str], label: str, num: int) -> DataFrame:
    """Rank candidates by absolute Pearson r with ``label`` over rows where both are present.

    Ties keep the candidates' input order; an undefined r (a constant
    column) ranks last.  All r values come from one aggregation.
    """
    y = col(label).cast("double")
    aggs = []
    for i, c in enumerate(candidates):
        x = col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        aggs.append(F.corr(F.when(both, x), F.when(both, y)).alias(f"r{i}"))
    wide = df.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"), F.col(f"r{i}").alias("r"))
        for i, c in enumerate(candidates)
    ]))
    long = wide.select(cells.alias("_c")).select("_c.*").withColumn("r", F.when(~F.isnan("r"), F.col("r")))
    # one row per candidate: a window over this small report is cheap
    w = Window.orderBy(F.col("r").isNull(), F.abs("r").desc(), "pos")
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("column_name", "r", "rank", (F.col("rank") <= num).alias("selected"))


def chi_square_pvalue(spark: SparkSession, stat: float | None, dof: int) -> float | None:
    """Upper tail of the chi-square distribution, from the mathematics library that Spark ships; None without a degree of freedom."""
    if dof <= 0 or stat is None or math.isnan(stat):
        return None
    return spark.sparkContext._jvm.org.apache.commons.math3.special.Gamma.regularizedGammaQ(dof / 2, max(stat, 0.0) / 2)


def chi_square_scores(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Pearson chi-square statistic, degrees of freedom and p-value of each feature against ``label``.

    Each distinct value is a category.  The contingency counts come from one
    aggregation over the unpivoted ``(feature, value, label)`` cells; the
    statistic per feature is a second, small aggregation.  Only one number
    pair per feature reaches the driver, for the p-value.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), col(c).cast("string").alias("value")) for c in features
    ]))
    long = df.select(col(label).cast("string").alias("_y"), cells.alias("_c")).select("_c.feature", "_c.value", "_y")
    obs = long.groupBy("feature", "value", "_y").agg(F.count(F.lit(1)).alias("o"))
    rows = obs.groupBy("feature", "value").agg(F.sum("o").alias("rv"))
    cols = obs.groupBy("feature", "_y").agg(F.sum("o").alias("cv"))
    tot = obs.groupBy("feature").agg(F.sum("o").alias("n"))
    nr = rows.groupBy("feature").agg(F.count(F.lit(1)).alias("r"))
    nc = cols.groupBy("feature").agg(F.count(F.lit(1)).alias("c"))
    # sum (o - e)^2 / e over observed cells, plus the unobserved cells' expected mass: sum e - sum_observed e
    exp_obs = obs.join(rows, ["feature", "value"]).join(cols, ["feature", "_y"]).join(tot, "feature") \
        .withColumn("e", F.col("rv") * F.col("cv") / F.col("n"))
    part = exp_obs.groupBy("feature").agg(
        F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")).alias("s_obs"), F.sum("e").alias("e_obs"), F.first("n").alias("n"))
    stat = part.withColumn("statistic", F.col("s_obs") + (F.col("n") - F.col("e_obs"))) \
        .join(nr, "feature").join(nc, "feature") \
        .select("feature", "statistic", ((F.col("r") - 1) * (F.col("c") - 1)).alias("dof"))
    collected = stat.collect()
    out = [(r["feature"], r["statistic"], r["dof"], chi_square_pvalue(df.sparkSession, r["statistic"], r["dof"])) for r in collected]
    return df.sparkSession.createDataFrame(out, "feature string, statistic double, dof bigint, p_value double")


def select_chi_square(df: DataFrame, features: list[str], label: str, num: int) -> DataFrame:
    """The ``num`` features with the smallest chi-square p-value (ties by larger statistic, then input order)."""
    scores = chi_square_scores(df, features, label)
    order = F.create_map(*[x for i, c in enumerate(features) for x in (F.lit(c), F.lit(i))])
    w = Window.orderBy(F.col("p_value").asc_nulls_last(), F.col("statistic").desc(), order[F.col("feature")])
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("selected", F.col("rank") <= num)
