"""Categorical encoders: label indices, one-hot and multi-hot vectors, frequency
vocabularies, bucketing and feature hashing.

Fitted vocabularies stay DataFrames ``(token, id, count)`` and are applied by
a join, so their size never limits a job; Spark broadcasts them when AQE
measures them small.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import col, count_below, long_form
from furrow.functions.hashing import hash_bucket
from furrow.functions.ordinal import with_global_row_number
from furrow.functions.quantiles import percentile_neighbours
from furrow.session import saved

GEOMETRIC_BOUNDARIES = [1.5 ** j - 0.51 for j in range(40)]


# ---------------------------------------------------------------- label index

def fit_label_index(df: DataFrame, column: str) -> DataFrame:
    """Vocabulary ``(value, id)``: distinct non-null values numbered 0..k-1 in code-point order."""
    values = df.select(col(column).cast("string").alias("value")).where(F.col("value").isNotNull()).distinct()
    return with_global_row_number(values, [F.col("value")], "id")


def apply_label_index(df: DataFrame, column: str, index: DataFrame, out: str, unseen: int | None = None) -> DataFrame:
    """Look ``column`` up in a fitted index; unseen values and null get ``unseen`` (default: k)."""
    if unseen is None:
        unseen = index.count()
    lookup = index.select(F.col("value").alias("_lv"), F.col("id").alias("_lid"))
    joined = df.join(lookup, col(column).cast("string") == F.col("_lv"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_lid"), F.lit(unseen)).cast("int")).drop("_lv", "_lid")


def inverse_label_index(df: DataFrame, column: str, index: DataFrame, out: str) -> DataFrame:
    """Map predicted ids back to their labels (null for ids outside the index)."""
    lookup = index.select(F.col("value").alias(out), F.col("id").alias("_lid"))
    return df.join(lookup, col(column).cast("bigint") == F.col("_lid"), "left").drop("_lid")


# ---------------------------------------------------------------- one-hot / multi-hot

def one_hot(df: DataFrame, column: str, out: str, handle_invalid: str = "keep", drop_last: bool = True,
            index: DataFrame | None = None) -> DataFrame:
    """Alphabetical one-hot vector of a text column as ``array<double>``.

    Width is k, plus 1 with ``handle_invalid='keep'`` (slot for null and
    unseen values), minus 1 with ``drop_last``.  An index beyond the width
    (the dropped slot) gives all zeros.  With ``handle_invalid='error'`` an
    unseen value raises when the job runs.
    """
    if not str(df.schema[column].dataType.simpleString()) == "string":
        raise TypeError(f"one_hot needs a text column, {column} is {df.schema[column].dataType.simpleString()}")
    index = index if index is not None else fit_label_index(df, column)
    k = index.count()
    width = k + (1 if handle_invalid == "keep" else 0) - (1 if drop_last else 0)
    idx = apply_label_index(df, column, index, "_idx", unseen=k)
    if handle_invalid == "error":
        idx = idx.withColumn("_idx", F.when(F.col("_idx") < k, F.col("_idx")).otherwise(
            F.raise_error(F.lit(f"unseen value in {column}"))))
    vec = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.when(i == F.col("_idx"), 1.0).otherwise(0.0)) \
        if width > 0 else F.array().cast("array<double>")
    return idx.withColumn(out, vec).drop("_idx")


def multi_hot(df: DataFrame, column: str, vocabulary: list[str], out: str, sep: str = "|") -> DataFrame:
    """0/1 vector over a fixed ``vocabulary`` from a delimited text column; unknown tags are ignored."""
    tags = F.split(col(column), "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep)
    vec = F.transform(F.array(*[F.lit(v) for v in vocabulary]),
                      lambda g: F.when(F.array_contains(tags, g), 1).otherwise(0))
    return df.withColumn(out, vec)


# ---------------------------------------------------------------- frequency vocabulary

def fit_frequency_vocabulary(df: DataFrame, columns: list[str], min_count: int = 1, top_k: int | None = None) -> DataFrame:
    """Vocabulary over one or several text or array-of-text columns.

    ``(token, id, count)``: tokens with ``count >= min_count``, ids 0.. by
    falling count, ties by token.  ``top_k`` keeps the first ids only.
    """
    pieces = []
    for c in columns:
        dt = df.schema[c].dataType.simpleString()
        if dt.startswith("array"):
            pieces.append(df.select(F.explode(col(c)).alias("token")).select(F.col("token").cast("string")))
        else:
            pieces.append(df.select(col(c).cast("string").alias("token")))
    tokens = pieces[0]
    for p in pieces[1:]:
        tokens = tokens.unionByName(p)
    counts = tokens.where(F.col("token").isNotNull()).groupBy("token").agg(F.count(F.lit(1)).alias("count")) \
        .where(F.col("count") >= min_count)
    vocab = with_global_row_number(counts, [-F.col("count"), F.col("token")], "id")
    if top_k is not None:
        vocab = vocab.where(F.col("id") < top_k)
    return vocab.select("token", "id", "count")


def apply_vocabulary(df: DataFrame, column: str, vocab: DataFrame, out: str, unknown: int = -1) -> DataFrame:
    """Map a text column to vocabulary ids; other values get ``unknown``."""
    lookup = vocab.select(F.col("token").alias("_tok"), F.col("id").alias("_tid"))
    joined = df.join(lookup, col(column).cast("string") == F.col("_tok"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_tid"), F.lit(unknown)).cast("bigint")).drop("_tok", "_tid")


# ---------------------------------------------------------------- buckets and hashes

def bucketize(c: Column, boundaries: list[float] = GEOMETRIC_BOUNDARIES, default: float | None = -1) -> Column:
    """Left-closed bucket id: the number of boundaries ``<= x``; null is bucketed as ``default``."""
    x = F.coalesce(c.cast("double"), F.lit(float(default))) if default is not None else c.cast("double")
    return count_below(x, sorted(float(b) for b in boundaries), inclusive=True)


def percentile_buckets(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """For each whole-number column its left-closed bucket among the column's distinct percentiles 0 .. 99.

    A null counts as 0; a column without values has no boundaries, so all its
    rows get bucket 0.  At most 100 boundaries a column reach the calling process.
    """
    rows = percentile_neighbours(long_form(df, columns), ["column_name"], "value").collect()
    # Boundaries and values are compared as hundredths, which are whole numbers.
    bounds = {c: sorted({100 * r["low"] + r["hundredths"] * (r["high"] - r["low"]) for r in rows if r["column_name"] == c}) for c in columns}
    return {c: count_below(100 * F.coalesce(col(c).cast("double"), F.lit(0.0)), bounds[c], inclusive=True) for c in columns}


def hash_features(df: DataFrame, columns: list[str], buckets: int, crosses: list[tuple[str, ...]] | None = None,
                  cross_buckets: int | None = None, all_pairs: bool = False) -> DataFrame:
    """Hash each column into ``buckets`` ids and each cross (tuple of columns) into ``cross_buckets`` ids.

    Adds ``<column>_hash`` per column and ``<a>_x_<b>...`` per cross.  With
    ``all_pairs`` every pair of ``columns`` is crossed.
    """
    crosses = list(crosses or [])
    if all_pairs:
        crosses += list(combinations(columns, 2))
    exprs = {f"{c}_hash": hash_bucket([col(c)], buckets).cast("int") for c in columns}
    for cross in crosses:
        exprs["_x_".join(cross)] = hash_bucket([col(c) for c in cross], cross_buckets or buckets).cast("int")
    return df.withColumns(exprs)


def fit_vocabularies(df: DataFrame, columns: list[str], min_count: int) -> DataFrame:
    """One frequency vocabulary per column in a single pass: ``(column, token, id, count)``.

    Values are counted over the unpivoted ``(column, value)`` cells; per
    column, values seen at least ``min_count`` times get ids 0.. by falling
    count, ties by value.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("ci"), col(c).cast("string").alias("token"))
                                for i, c in enumerate(columns)]))
    counts = df.select(cells.alias("_c")).select("_c.ci", "_c.token").where(F.col("token").isNotNull()) \
        .groupBy("ci", "token").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)
    lead = F.col("ci").cast("double") * F.lit(float(1 << 40)) - F.col("count").cast("double")
    numbered = with_global_row_number(counts, [lead, F.col("token")], "_pos")
    starts = numbered.groupBy("ci").agg(F.min("_pos").alias("_start"))
    names = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("ci") + 1)
    return numbered.join(starts, "ci").select(names.alias("column"), "token", (F.col("_pos") - F.col("_start")).alias("id"),
                                              "count")


def apply_vocabularies(df: DataFrame, key: str, columns: list[str], vocab: DataFrame, unknown: int = -1) -> DataFrame:
    """Replace each column by its vocabulary id (``unknown`` when absent) with one join over the
    unpivoted cells and one regrouping by ``key``."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("token")) for c in columns]))
    long = df.select(col(key), cells.alias("_c")).select(col(key), "_c.column", "_c.token")
    mapped = long.join(vocab.select("column", "token", "id"), ["column", "token"], "left")
    wide = mapped.groupBy(col(key)).agg(*[F.max(F.when(F.col("column") == c, F.coalesce("id", F.lit(unknown)))).alias(c)
                                          for c in columns])
    return df.drop(*columns).join(wide, key)


def category_rates(df: DataFrame, columns: list[str], label: str, folds: int = 5, prior_rows: float = 20.0, seed: int = 0) -> DataFrame:
    """``df`` with each value of the text ``columns`` replaced by the mean of the 0/1 ``label`` among rows with that value.

    Ordered by this rate, categories can be split like numbers.  A row's rate
    comes from the other ``folds`` only and is smoothed by ``prior_rows`` rows
    of the overall mean, so a rare value does not give away its own label.
    Null is a value; rows without a label are left out.
    """
    rows = saved(df.where(F.col(label).isNotNull()).withColumn("_row", F.monotonically_increasing_id()), "labelled")
    overall = rows.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    cells = rows.select("_row", F.pmod(F.xxhash64(F.lit(seed), "_row"), F.lit(folds)).alias("_fold"), F.col(label).cast("double").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias("value")) for i, c in enumerate(columns)])).alias("_c")) \
        .select("_row", "_fold", "_y", "_c.*")
    by_fold = cells.groupBy("column", "value", "_fold").agg(F.sum("_y").alias("_s"), F.count("*").alias("_n"))
    whole = by_fold.groupBy("column", "value").agg(F.sum("_s").alias("_all_s"), F.sum("_n").alias("_all_n"))
    rate = (F.col("_all_s") - F.col("_s") + prior_rows * overall) / (F.col("_all_n") - F.col("_n") + prior_rows)
    rates = by_fold.join(whole, ["column", "value"]).select("column", "value", "_fold", rate.alias("_rate"))
    wide = cells.join(rates, ["column", "value", "_fold"]).groupBy("_row").agg(*[
        F.max(F.when(F.col("column") == i, F.col("_rate"))).alias(f"_rate_{i}") for i in range(len(columns))])
    replaced = {c: F.col(f"_rate_{i}") for i, c in enumerate(columns)}
    return rows.join(wide, "_row").select(*[replaced.get(c, F.col(c)).alias(c) for c in df.columns])
