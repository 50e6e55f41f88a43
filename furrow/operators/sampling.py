"""Reproducible sampling and splitting.

Every draw is derived from a seed and a row key by MD5 (see
``furrow.functions.hashing``), so results do not depend on partitioning,
task retries or the order rows arrive in, and the same rule can be stated in
SQL.  Exact-size samples number rows with distributed ordinals, never with a
single-task window.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import col, count_below
from furrow.functions.hashing import keyed_text, md5_hex_prefix, md5_mod, md5_unit
from furrow.functions.joins import join_null_safe
from furrow.functions.ordinal import with_global_row_number, with_group_row_number
from furrow.functions.topk import top_k_per_group

MAX_CELL_BUDGET = 10_000_000


def _row_key(df: DataFrame) -> Column:
    return F.xxhash64(*[col(c) for c in df.columns])


def sample_systematic(df: DataFrame, order_col: str, count: int, seed: int) -> DataFrame:
    """Every k-th row in ``order_col`` order from a seeded start, exactly ``count`` rows.

    ``k = N // count``; ``start = floor(u * k)`` with ``u`` drawn from
    ``'<seed>:start'``.  Adds ``position`` (0-based).  All rows when count >= N.
    """
    numbered = with_global_row_number(df, [col(order_col)], "position")
    n = numbered.count()
    if count >= n:
        return numbered
    k = n // count
    u = int(hashlib.md5(f"{seed}:start".encode()).hexdigest()[:8], 16) / 2**32
    start = math.floor(u * k)
    offset = F.col("position") - F.lit(start)
    return numbered.where((offset >= 0) & (F.pmod(offset, F.lit(k)) == 0) & (offset < F.lit(k * count)))


def sample_bernoulli(df: DataFrame, key: Column, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (draw from the row key)."""
    return df.where(md5_unit(keyed_text(seed, key)) < F.lit(fraction))


def _poisson_copies(u: Column, lam: float) -> Column:
    """Inverse-CDF Poisson(lam) draw from a uniform ``u`` of 32 bits: the number of CDF steps below ``u``."""
    if lam <= 0:
        return F.lit(0)
    cdf, k, steps = 0.0, 0, []
    while cdf < 1 - 2.0**-32 and k < lam + 20 * math.sqrt(lam) + 50:  # the second bound only ends rounding
        cdf += math.exp(k * math.log(lam) - lam - math.lgamma(k + 1))
        steps.append(cdf)
        k += 1
    return count_below(u, steps, inclusive=True)


def sample_stratified_ratio(df: DataFrame, stratum: str, fractions: dict | float, key: Column, seed: int,
                            with_replacement: bool = False) -> DataFrame:
    """The same (or per-stratum) rate in each stratum; the size is only approximate.

    Without replacement each row is kept with probability ``f``; with
    replacement each row appears a Poisson(``f``) number of times.
    """
    if isinstance(fractions, dict):
        rate = F.lit(0.0)
        for value, f in fractions.items():
            rate = F.when(col(stratum).eqNullSafe(F.lit(value)), F.lit(float(f))).otherwise(rate)
    else:
        rate = F.lit(float(fractions))
    u = md5_unit(keyed_text(seed, key))
    if not with_replacement:
        return df.where(u < rate)
    if isinstance(fractions, dict):
        raise ValueError("per-stratum rates with replacement are not supported")
    copies = _poisson_copies(u, float(fractions))
    return df.withColumn("_copies", copies).where(F.col("_copies") > 0) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")


def sample_stratified_exact(df: DataFrame, stratum: str, count: int | float, seed: int,
                            with_replacement: bool = False) -> DataFrame:
    """Exactly ``min(count, n)`` rows per stratum for an int, ``ceil(count * n)`` for a float.

    Null is its own stratum; repeated rows are separate rows.  Without
    replacement rows are ranked by a keyed hash; an int count uses a
    salted two-level top-k so a large stratum is ranked by many tasks.
    With replacement, draws ``0..m-1`` each pick a row position in the stratum.
    """
    u = md5_unit(keyed_text(seed, _row_key(df)))
    keyed = df.withColumn("_u", u).withColumn("_tie", _row_key(df))
    if with_replacement:
        return _stratified_with_replacement(keyed, stratum, count, seed)
    if isinstance(count, int):
        ranked = top_k_per_group(keyed, [stratum], [F.col("_u"), F.col("_tie")], count, rank_name="_rank")
        return ranked.drop("_u", "_tie", "_rank")
    sizes = keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    want = sizes.select(stratum, F.ceil(F.lit(float(count)) * F.col("_n")).alias("_m"))
    numbered = with_group_row_number(keyed, [stratum], F.col("_u"), [F.col("_tie")], "_rank")
    ranked = join_null_safe(numbered, want, [stratum])
    return ranked.where(F.col("_rank") < F.col("_m")).drop("_u", "_tie", "_rank", "_m")


def _stratified_with_replacement(keyed: DataFrame, stratum: str, count, seed: int) -> DataFrame:
    numbered = with_group_row_number(keyed, [stratum], F.col("_u"), [F.col("_tie")], "_pos")
    sizes = numbered.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    m = F.lit(count) if isinstance(count, int) else F.ceil(F.lit(float(count)) * F.col("_n"))
    draws = sizes.where(F.col("_n") > 0).select(stratum, "_n", F.explode(F.sequence(F.lit(0), m.cast("int") - 1)).alias("_d"))
    draws = draws.withColumn("_pos", F.floor(md5_unit(keyed_text(seed, F.coalesce(col(stratum).cast("string"), F.lit("")),
                                                                     F.col("_d"))) * F.col("_n")).cast("bigint"))
    return join_null_safe(numbered, draws.select(stratum, "_pos"), [stratum, "_pos"]).drop("_u", "_tie", "_pos")


def sample_cluster(df: DataFrame, cluster: str, fraction: float, seed: int) -> DataFrame:
    """All rows of ``ceil(fraction * distinct)`` clusters, those with the smallest keyed hash."""
    keys = df.select(col(cluster).alias("_k")).distinct()
    n = keys.count()
    m = math.ceil(fraction * n)
    h = md5_hex_prefix(keyed_text(seed, F.col("_k")), 8)
    chosen = with_global_row_number(keys.withColumn("_h", h), [F.col("_h"), F.col("_k")], "_pos") \
        .where(F.col("_pos") < m).select(F.col("_k").alias(cluster))
    return df.join(chosen.withColumnRenamed(cluster, "_ck"), col(cluster).eqNullSafe(F.col("_ck")), "left_semi")


def rebalance_classes(df: DataFrame, label: str, minority, majority, method: str, seed: int, key: Column) -> DataFrame:
    """Make two classes the same size; rows of other labels pass through.

    ``up``: every minority row is repeated ``floor(r)`` times plus once more
    with probability ``frac(r)``, ``r = majority / minority``.  Otherwise the
    majority is thinned, each row kept with probability ``minority / majority``.
    """
    counts = {r[0]: r[1] for r in df.where(col(label).isin(minority, majority)).groupBy(col(label)).count().collect()}
    n_min, n_maj = counts.get(minority, 0), counts.get(majority, 0)
    if n_min == 0 or n_maj == 0 or n_min == n_maj:
        return df
    u = md5_unit(keyed_text(seed, key))
    if method == "up":
        r = n_maj / n_min
        whole, extra = math.floor(r), r - math.floor(r)
        copies = F.when(col(label) == F.lit(minority), F.lit(whole) + F.when(u < F.lit(extra), 1).otherwise(0)).otherwise(1)
        return df.withColumn("_copies", copies).where(F.col("_copies") > 0) \
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")
    keep = F.when(col(label) == F.lit(majority), u < F.lit(n_min / n_maj)).otherwise(F.lit(True))
    return df.where(keep)


def sample_cell_budget(df: DataFrame, mode: str, budget: int, order_col: str | None = None,
                       seed: int = 0, key: Column | None = None) -> DataFrame:
    """Cap a table to ``budget`` cells (never above 10,000,000).

    ``limit``: the first ``budget // columns`` rows in ``order_col`` order;
    ``random``: each row drawn with replacement at rate ``budget / cells``;
    anything else returns the table unchanged.
    """
    budget = min(budget, MAX_CELL_BUDGET)
    n_cols = len(df.columns)
    if mode == "limit":
        return df.orderBy(col(order_col)).limit(budget // n_cols)
    if mode == "random":
        cells = df.count() * n_cols
        if cells <= budget:
            return df
        keyed = df.withColumn("_key", key if key is not None else _row_key(df))
        return sample_stratified_ratio(keyed, "_key", budget / cells, F.col("_key"), seed, True).drop("_key")
    return df


def split_by_key_hash(df: DataFrame, key: str, seed: int, percent_eval: int) -> DataFrame:
    """``bucket = md5(str(key + seed))`` as a 128-bit integer mod 100; ``eval`` below ``percent_eval``."""
    bucket = md5_mod((col(key) + F.lit(seed)).cast("string"), 100).cast("int")
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < percent_eval, "eval").otherwise("train"))


def split_exact(df: DataFrame, key: str, test_share: float, seed: int) -> DataFrame:
    """Seeded exact-size split: rows ordered by a keyed 13-hex-digit hash (ties by key);
    the first ``int(N * (1 - test_share))`` are ``train``, the rest ``test``."""
    n = df.count()
    cut = int(n * (1 - test_share))
    h = md5_hex_prefix(keyed_text(seed, col(key)), 13)
    numbered = with_global_row_number(df.withColumn("_h", h), [F.col("_h"), col(key)], "_pos")
    return numbered.withColumn("split", F.when(F.col("_pos") < cut, "train").otherwise("test")).drop("_h", "_pos")


def epoch_batches(df: DataFrame, key: str, epochs: int, batch_size: int, seed: int) -> DataFrame:
    """Per epoch, shuffle by a keyed hash and cut into batches; the incomplete last batch is dropped.

    Row ``i`` (0-based) of epoch ``e`` in the order of MD5('<seed>:<e>:<key>')
    gets ``batch_id = i // batch_size``.
    """
    n = df.count()
    keep = (n // batch_size) * batch_size
    span = 1 << 52
    per_epoch = df.select(col(key), F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    h = md5_hex_prefix(keyed_text(seed, F.col("epoch"), col(key)), 13)
    lead = F.col("epoch").cast("double") * F.lit(float(span)) + h.cast("double")
    numbered = with_global_row_number(per_epoch.withColumn("_h", h), [lead, F.col("_h"), col(key)], "_pos")
    pos = F.col("_pos") - F.col("epoch") * F.lit(n)
    return numbered.withColumn("_i", pos).where(F.col("_i") < keep).select(
        F.col("epoch").cast("int").alias("epoch"), col(key), (F.col("_i") / batch_size).cast("bigint").alias("batch_id"))
