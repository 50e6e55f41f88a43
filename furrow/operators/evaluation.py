"""Evaluation metrics over prediction and ranking tables.

Every metric is an aggregation over per-row (or per-user) quantities
computed with built-in expressions; only the final one-row results are small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import count_below

LN2 = math.log(2.0)


# ---------------------------------------------------------------- ranking

def popularity_hit_ndcg(ratings: DataFrame, held: DataFrame, top_movies: int = 100, k: int = 10,
                        user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Hit rate and NDCG at ``k`` of each held-out item among the user's unrated popular items.

    Candidates are the ``top_movies`` items with most distinct raters (ties by
    id) that the user never rated; every item is scored by its number of
    distinct raters.  ``r`` counts candidates scoring at least the held-out
    item; hit when ``r < k``, NDCG ``ln 2 / ln(r + 2)``.
    """
    pairs = ratings.select(user, item).distinct()
    pop = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("_s"))
    top_rows = pop.orderBy(F.col("_s").desc(), F.col(item)).limit(top_movies).collect()
    top_scores = [r["_s"] for r in top_rows]
    top = ratings.sparkSession.createDataFrame([(r[item], r["_s"]) for r in top_rows], f"{item} string, _ts bigint") \
        if top_rows else None
    scored = held.join(pop, item).select(user, F.col("_s").alias("_ps"))
    # candidates scoring at least the positive: all top scores minus those strictly below it
    above = F.lit(len(top_scores)) - count_below(F.col("_ps"), sorted(top_scores), inclusive=False) if top_scores else F.lit(0)
    per_user = scored.withColumn("_a", above)
    if top is not None:
        # the candidate table is at most ``top_movies`` rows, a proven bound for broadcasting
        rated_top = pairs.join(F.broadcast(top), item).join(scored, user) \
            .where(F.col("_ts") >= F.col("_ps")).groupBy(user).agg(F.count(F.lit(1)).alias("_b"))
        per_user = per_user.join(rated_top, user, "left")
    else:
        per_user = per_user.withColumn("_b", F.lit(0))
    r = F.col("_a") - F.coalesce(F.col("_b"), F.lit(0))
    hit = F.when(r < k, 1.0).otherwise(0.0)
    ndcg = F.when(r < k, F.lit(LN2) / F.log(r + 2)).otherwise(0.0)
    return per_user.agg(F.avg(hit).alias("hit_rate"), F.avg(ndcg).alias("ndcg"), F.count(F.lit(1)).alias("n_users"))


def popularity_ranking_metrics(split_ratings: DataFrame, ks: list[int], user: str = "user_id", item: str = "movie_id",
                               split: str = "split") -> DataFrame:
    """Precision, recall and MAP at each k for one ranking of all items by distinct train users.

    Relevant items of an eval user are its distinct eval items; AP@k sums
    precision at each hit position up to k and divides by ``min(k, relevant)``.
    """
    kmax = max(ks)
    train_users = F.when(F.col(split) == "train", F.col(user))
    pop = split_ratings.groupBy(item).agg(F.count_distinct(train_users).alias("_c"))
    top_rows = pop.orderBy(F.col("_c").desc(), F.col(item)).limit(kmax).collect()
    spark = split_ratings.sparkSession
    # at most max(ks) rows, a proven bound for broadcasting
    top = spark.createDataFrame([(r[item], i + 1) for i, r in enumerate(top_rows)], f"{item} string, _pos int")
    rel = split_ratings.where(F.col(split) == "eval").select(user, F.col(item).cast("string").alias(item)).distinct()
    nrel = rel.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
    hits = rel.join(F.broadcast(top), item).groupBy(user).agg(F.sort_array(F.collect_list("_pos")).alias("_hits"))
    per_user = nrel.join(hits, user, "left").withColumn("_hits", F.coalesce("_hits", F.array().cast("array<int>")))
    per_k = per_user.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
    within = F.filter("_hits", lambda p: p <= F.col("k"))
    nh = F.size(within)
    ap = F.aggregate(F.transform(within, lambda p, i: (i + 1) / p.cast("double")), F.lit(0.0), lambda a, x: a + x)
    return per_k.groupBy("k").agg(
        F.avg(nh / F.col("k").cast("double")).alias("precision"),
        F.avg(nh / F.col("_n")).alias("recall"),
        F.avg(ap / F.least(F.col("k"), F.col("_n"))).alias("map"),
    ).select(F.col("k").cast("int"), "precision", "recall", "map")


# ---------------------------------------------------------------- text overlap

def punctuation_split_lower(text):
    """Lower-case ``text``, split punctuation off as its own token and split on white space."""
    t = F.regexp_replace(F.lower(text), r"(\p{P})", " $1 ")
    return F.filter(F.split(F.trim(t), r"\s+"), lambda w: w != "")


def whitespace_tokens(text):
    return F.filter(F.split(F.trim(text), r"\s+"), lambda w: w != "")


def ngrams(tokens, n: int):
    """Array of the ``n``-grams of ``tokens`` joined by single spaces (empty when too short)."""
    count = F.size(tokens) - n + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1),
                                         lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))) \
        .otherwise(F.array().cast("array<string>"))


def corpus_bleu(pairs: DataFrame, key: str, reference: str, hypothesis: str, max_order: int = 4,
                lowercase: bool = True, use_bp: bool = True) -> DataFrame:
    """Corpus BLEU x 100 with brevity penalty; one row ``bleu``.

    Clipped n-gram matches come from one aggregation over the exploded
    n-grams keyed by (segment, order, gram): hypothesis and reference counts
    meet in the same group, so the shuffle is keyed by segment, never by a
    hot n-gram alone.  An order with no match but some n-grams gets
    ``1 / (2^j * possible)`` (j-th such order); orders with no n-grams add
    nothing but the divisor stays ``max_order``.
    """
    tok = punctuation_split_lower if lowercase else whitespace_tokens
    seg = pairs.select(F.col(key).alias("_k"), tok(F.col(reference)).alias("_r"), tok(F.col(hypothesis)).alias("_h"))
    grams = []
    for n in range(1, max_order + 1):
        grams.append(seg.select("_k", F.lit(n).alias("_n"), F.explode(ngrams(F.col("_h"), n)).alias("_g"), F.lit(1).alias("_side")))
        grams.append(seg.select("_k", F.lit(n).alias("_n"), F.explode(ngrams(F.col("_r"), n)).alias("_g"), F.lit(0).alias("_side")))
    all_grams = grams[0]
    for g in grams[1:]:
        all_grams = all_grams.unionByName(g)
    clipped = all_grams.groupBy("_k", "_n", "_g").agg(
        F.least(F.count_if(F.col("_side") == 1), F.count_if(F.col("_side") == 0)).alias("_m"))
    matches = {r["_n"]: r["m"] for r in clipped.groupBy("_n").agg(F.sum("_m").alias("m")).collect()}
    lens = seg.agg(F.sum(F.size("_h")).alias("c"), F.sum(F.size("_r")).alias("r"),
                   *[F.sum(F.greatest(F.size("_h") - n + 1, F.lit(0))).alias(f"p{n}") for n in range(1, max_order + 1)]).first()
    c, r = lens["c"] or 0, lens["r"] or 0
    log_sum, smooth = 0.0, 1.0
    for n in range(1, max_order + 1):
        possible = lens[f"p{n}"] or 0
        m = matches.get(n, 0) or 0
        if possible == 0:
            continue
        if m > 0:
            log_sum += math.log(m / possible)
        else:
            smooth *= 2
            log_sum += math.log(1.0 / (smooth * possible))
    bp = 1.0
    if use_bp and c > 0 and c < r:
        bp = math.exp(1 - r / c)
    bleu = 100.0 * bp * math.exp(log_sum / max_order) if c > 0 else 0.0
    return pairs.sparkSession.createDataFrame([(bleu,)], "bleu double")


def rouge_n(pairs: DataFrame, reference: str, hypothesis: str, n: int = 2) -> DataFrame:
    """Mean F1 over segments of distinct n-gram sets (case kept); per-row array work, no shuffle."""
    h = F.array_distinct(ngrams(whitespace_tokens(F.col(hypothesis)), n))
    r = F.array_distinct(ngrams(whitespace_tokens(F.col(reference)), n))
    scored = pairs.select(h.alias("_h"), r.alias("_r")).withColumn("_o", F.size(F.array_intersect("_h", "_r")))
    p = F.when(F.size("_h") > 0, F.col("_o") / F.size("_h")).otherwise(0.0)
    rc = F.when(F.size("_r") > 0, F.col("_o") / F.size("_r")).otherwise(0.0)
    f1 = 2 * p * rc / (p + rc + 1e-8)
    return scored.agg(F.avg(f1).alias(f"rouge_{n}"))


def lcs_length(a: list, b: list) -> int:
    """Length of the longest common subsequence (bit-parallel over ``a``)."""
    if not a or not b:
        return 0
    masks: dict = {}
    for i, t in enumerate(a):
        masks[t] = masks.get(t, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for t in b:
        u = v & masks.get(t, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def _lcs_batch(hyp, ref):
    import pandas as pd

    return pd.Series([lcs_length(list(h) if h is not None else [], list(r) if r is not None else [])
                      for h, r in zip(hyp, ref)])


def rouge_l(pairs: DataFrame, reference: str, hypothesis: str) -> DataFrame:
    """Mean sentence-level ROUGE-L F-score (case kept); LCS lengths from a vectorized pandas UDF."""
    lcs = F.pandas_udf(_lcs_batch, "int")
    h, r = whitespace_tokens(F.col(hypothesis)), whitespace_tokens(F.col(reference))
    scored = pairs.select(h.alias("_h"), r.alias("_r")).withColumn("_l", lcs("_h", "_r"))
    p = F.when(F.size("_h") > 0, F.col("_l") / F.size("_h")).otherwise(0.0)
    rc = F.when(F.size("_r") > 0, F.col("_l") / F.size("_r")).otherwise(0.0)
    beta = p / (rc + 1e-12)
    denom = rc + beta * beta * p
    f = F.when(denom != 0, (1 + beta * beta) * rc * p / denom).otherwise(0.0)
    return scored.agg(F.avg(f).alias("rouge_l"))


def basic_metrics(scored: DataFrame, label: str, probability: str, prediction: str, weight: str) -> DataFrame:
    """One row: weighted accuracy, log loss of the positive-class probability, MSE, MAE and RMSE."""
    from pyspark.ml.functions import vector_to_array

    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.element_at(vector_to_array(probability), 2), F.lit(1e-15)), F.lit(1 - 1e-15))
    w = F.col(weight)
    agg = scored.agg(
        (F.sum(w * (F.col(prediction) == y).cast("double")) / F.sum(w)).alias("accuracy"),
        (-F.sum(w * (y * F.log(p) + (1 - y) * F.log(1 - p))) / F.sum(w)).alias("log_loss"),
        (F.sum(w * (p - y) * (p - y)) / F.sum(w)).alias("mse"),
        (F.sum(w * F.abs(p - y)) / F.sum(w)).alias("mae"))
    return agg.withColumn("rmse", F.sqrt("mse"))


def sequence_accuracy(pairs: DataFrame, predicted: str, target: str, pad_id: int = 0) -> DataFrame:
    """Token accuracy (positions where the target is not padding), and whole-sequence accuracy, of
    predicted id sequences padded to the target length."""
    length = F.greatest(F.size(predicted), F.size(target))
    pred = F.transform(F.sequence(F.lit(1), length), lambda i: F.coalesce(F.try_element_at(F.col(predicted), i), F.lit(pad_id)))
    tgt = F.transform(F.sequence(F.lit(1), length), lambda i: F.coalesce(F.try_element_at(F.col(target), i), F.lit(pad_id)))
    scored = pairs.select(F.arrays_zip(pred.alias("p"), tgt.alias("t")).alias("_z"))
    weight = F.aggregate("_z", F.lit(0), lambda a, z: a + F.when(z["t"] != pad_id, 1).otherwise(0))
    hits = F.aggregate("_z", F.lit(0), lambda a, z: a + F.when((z["t"] != pad_id) & (z["p"] == z["t"]), 1).otherwise(0))
    exact = F.forall("_z", lambda z: (z["t"] == pad_id) | (z["p"] == z["t"]))
    return scored.agg((F.sum(hits) / F.sum(weight)).alias("token_accuracy"), F.avg(exact.cast("double")).alias("sequence_accuracy"))


def token_score_metrics(positions: DataFrame, smoothing: float = 0.1, top: int = 5) -> DataFrame:
    """One row of metrics for a sequence model from ``(segment_id, label, scores)``, one row per position.

    ``scores`` holds one raw score per token.  Label 0 is padding.  Positions
    with a null score or a label that is no token count as absent.  Ties go to
    the lower token.  ``loss`` is the cross-entropy against a target of ``1 -
    smoothing`` for the label and the rest spread evenly, less that target's
    entropy.  Means over no positions are null.
    """
    size = F.size("scores")
    present = positions.where(F.forall("scores", lambda s: s.isNotNull()) & (F.col("label") >= 0) & (F.col("label") < size)) \
        .select("segment_id", F.col("label").cast("int").alias("label"), F.col("scores").cast("array<double>").alias("scores"))
    own, highest = F.get("scores", F.col("label")), F.array_max("scores")
    ahead = F.size(F.filter("scores", lambda s, i: (s > F.get("scores", F.col("label"))) | ((s == F.get("scores", F.col("label"))) & (i < F.col("label")))))
    measured = present.select("segment_id", "label", size.alias("v"), own.alias("own"), ahead.alias("ahead"), highest.alias("high"),
                              F.aggregate("scores", F.lit(0.0), lambda a, s: a + s).alias("total"),
                              F.aggregate(F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))), F.lit(0.0), lambda a, s: a + s).alias("mass"))
    norm = F.col("high") + F.log("mass")
    others = F.greatest(F.col("v") - 1, F.lit(1))
    keep, rest = F.lit(1.0 - smoothing), F.lit(smoothing) / others
    log_own, log_others = F.col("own") - norm, F.col("total") - F.col("own") - (F.col("v") - 1) * norm
    entropy = -(keep * F.log(keep) + (F.col("v") - 1) * rest * F.log(rest))
    real = F.col("label") != 0
    segments = measured.groupBy("segment_id").agg(
        F.count_if(real).alias("n"), F.count_if(real & (F.col("ahead") == 0)).alias("right"),
        F.count_if(real & (F.col("ahead") < top)).alias("near"), F.sum(F.when(real, log_own)).alias("log_own"),
        F.sum(F.when(real, -(keep * log_own + rest * log_others) - entropy)).alias("loss"))
    per_position = lambda c: F.try_divide(F.sum(c), F.sum("n"))
    return segments.agg(per_position("right").alias("accuracy"), per_position("near").alias(f"accuracy_top{top}"),
                        F.avg((F.col("right") == F.col("n")).cast("double")).alias("accuracy_per_sequence"),
                        per_position("log_own").alias("neg_log_perplexity"), per_position("loss").alias("loss"))
