"""Rule explanations for many scored rows at once.

Each feature is cut into quartile bins.  For a row predicted as class c,
its candidate predicates are "feature f is in the row's bin of f".  A rule's
precision is the share of the rows satisfying it that are also predicted c;
its coverage is the share of all rows satisfying it.  Rules grow greedily, one
predicate at a time, until the precision target is met.  Rows with equal bins
and class share their rule, so all statistics come from one table of distinct
bins and classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import count_below
from furrow.functions.quantiles import quantile_columns
from furrow.session import saved


def bin_features(df: DataFrame, features: list[str], bins: int = 4) -> tuple[DataFrame, dict]:
    """Replace each feature by its quantile bin ``0..bins-1`` (null → -1); returns the bounds too."""
    probs = [i / bins for i in range(1, bins)]
    qs = quantile_columns(df, features, probs).collect()
    bounds = {f: sorted({r["q"] for r in qs if r["column_name"] == f}) for f in features}
    binned = df.withColumns({f"_bin_{f}": F.when(F.col(f).isNull(), F.lit(-1)).otherwise(
        count_below(F.col(f).cast("double"), bounds[f], inclusive=True)) for f in features})
    return binned, bounds


def explain_rules(scored: DataFrame, prediction: str, features: list[str], precision_target: float = 0.95, bins: int = 4) -> DataFrame:
    """``scored`` with ``rule``, ``precision`` and ``coverage``: a short rule that keeps the row's prediction.

    A rule that cannot reach ``precision_target`` with all features is the most precise one met.
    """
    binned, _ = bin_features(scored, features, bins)
    vector = F.array(*[F.col(f"_bin_{f}") for f in features])
    rows = binned.withColumn("_v", vector).drop(*[f"_bin_{f}" for f in features])
    cases = saved(rows.groupBy("_v", F.col(prediction).alias("_c")).agg(F.count("*").alias("_n")), "binned-cases")
    total = cases.agg(F.sum("_n")).first()[0] or 0

    none = F.array().cast("array<int>")
    rules = cases.select("_v", "_c", none.alias("_on"), none.alias("_best"), F.lit(-1.0).alias("precision"), F.lit(0.0).alias("coverage"))
    values = lambda on: F.transform(on, lambda i: F.get("_v", i))
    for _ in features:
        grown = rules.where(F.col("precision") < precision_target).withColumn("_f", F.explode(F.array(*map(F.lit, range(len(features)))))) \
            .where(~F.array_contains("_on", F.col("_f"))).withColumn("_on", F.array_sort(F.array_append("_on", F.col("_f")))).drop("_f")
        sets = [r["_on"] for r in grown.select("_on").distinct().collect()]  # at most the combinations of the features
        if not sets:
            break
        seen = cases.select("_v", "_c", "_n", F.explode(F.array(*[F.array(*map(F.lit, s)) for s in sets])).alias("_on")) \
            .groupBy("_on", values("_on").alias("_at"), "_c").agg(F.sum("_n").alias("_same"))
        covered = seen.groupBy("_on", "_at").agg(F.sum("_same").alias("_all"))
        rated = grown.withColumn("_at", values("_on")).join(seen, ["_on", "_at", "_c"]).join(covered, ["_on", "_at"])
        share = F.col("_same") / F.col("_all")
        best = rated.groupBy("_v", "_c").agg(F.min(F.struct((-share).alias("cost"), (-F.col("_all")).alias("few"), "_on")).alias("_new"))
        better = F.coalesce(-F.col("_new.cost") > F.col("precision"), F.lit(False))
        rules = saved(rules.join(best, ["_v", "_c"], "left").select(
            "_v", "_c", F.coalesce("_new._on", "_on").alias("_on"), F.when(better, F.col("_new._on")).otherwise(F.col("_best")).alias("_best"),
            F.when(better, -F.col("_new.cost")).otherwise(F.col("precision")).alias("precision"),
            F.when(better, -F.col("_new.few") / total).otherwise(F.col("coverage")).alias("coverage")), "rules")

    names = F.array(*map(F.lit, features))
    text = F.array_join(F.transform("_best", lambda i: F.concat(F.get(names, i), F.lit(" in bin "), F.get("_v", i).cast("string"))), " and ")
    found = rules.select("_v", F.col("_c").alias("_class"), text.alias("rule"), "precision", "coverage")
    return rows.join(found, "_v").where(F.col(prediction).eqNullSafe(F.col("_class"))).drop("_v", "_class")
