"""Recommender data: filtering and re-indexing, hold-out splits, per-user histories,
negative sampling and top-k scoring.

Per-user work is expressed as aggregations with partial combine, windows over
bounded per-user sets (a user rates at most the whole catalogue), and joins;
user-by-catalogue pairs are never formed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from furrow.functions.hashing import keyed_text, md5_unit
from furrow.functions.joins import spread
from furrow.functions.ordinal import with_global_row_number
from furrow.functions.topk import top_k_per_group
from furrow.session import cut_lineage, saved


def filter_reindex(ratings: DataFrame, min_ratings: int = 20, user: str = "user_id", item: str = "movie_id",
                   time: str = "timestamp") -> DataFrame:
    """Keep users with at least ``min_ratings`` distinct rows; add dense 0-based ``user_idx`` and
    ``movie_idx`` numbered by first appearance in ``(time, user, item)`` order."""
    rows = ratings.distinct()
    counts = rows.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_ratings).select(user)
    kept = saved(rows.join(counts, user, "left_semi"), "active-users")
    first_user = kept.groupBy(user).agg(F.min(F.struct(time, item)).alias("_f")) \
        .select(user, F.col("_f")[time].alias("_t"), F.col("_f")[item].alias("_i"))
    users = with_global_row_number(first_user, [F.col("_t"), F.col(user), F.col("_i")], "user_idx").select(user, "user_idx")
    first_item = kept.groupBy(item).agg(F.min(F.struct(time, user)).alias("_f")) \
        .select(item, F.col("_f")[time].alias("_t"), F.col("_f")[user].alias("_u"))
    items = with_global_row_number(first_item, [F.col("_t"), F.col("_u"), F.col(item)], "movie_idx").select(item, "movie_idx")
    return kept.join(users, user).join(items, item)


def leave_last_out(ratings: DataFrame, user: str = "user_id", item: str = "movie_id", time: str = "timestamp") -> DataFrame:
    """Each user's latest distinct row (ties: larger item id as text) is ``eval``; the rest ``train``.

    The latest row is a per-user ``max`` (partially aggregated), joined back.
    """
    rows = ratings.distinct()
    cols = rows.columns
    order = F.struct(F.col(time), F.col(item).cast("string"), *[F.col(c) for c in cols if c not in (time, item, user)])
    last = rows.groupBy(user).agg(F.max(order).alias("_last"))
    tagged = rows.join(last, user).withColumn(
        "split", F.when(order == F.col("_last"), "eval").otherwise("train")).drop("_last")
    return tagged


def history_examples(ratings: DataFrame, min_rows: int = 5, max_rows: int = 200, user: str = "user_id",
                     item: str = "movie_id", rating: str = "rating", time: str = "timestamp") -> DataFrame:
    """One example per used rating: the target and the user's other used items, best-rated first.

    Rows are sorted per user by ``(rating, item as text)`` descending; users
    with fewer than ``min_rows`` rows are skipped and only the first
    ``max_rows`` rows of a user are used, so each collected list is bounded.
    """
    rows = ratings.distinct()
    enough = rows.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows).select(user)
    order = [F.col(rating).desc(), F.col(item).cast("string").desc(), F.col(time).desc()]
    used = top_k_per_group(rows.join(enough, user, "left_semi"), [user], order, max_rows, rank_name="_pos")
    lists = used.groupBy(user).agg(F.sort_array(F.collect_list(F.struct(
        F.col("_pos"), F.col(item).cast("string").alias("i"), F.col(rating).alias("r")))).alias("_rows"))
    exploded = lists.select(user, "_rows", F.posexplode("_rows").alias("_p", "_row"))
    items = F.transform("_rows", lambda x: x["i"])
    history = F.concat(F.slice(items, 1, F.col("_p")), F.slice(items, F.col("_p") + 2, max_rows))
    return exploded.select(user, F.col("_row.i").alias(item), F.col("_row.r").alias(rating),
                           F.when(F.col("_p") > 0, history).otherwise(F.slice(items, 2, max_rows)).alias("history"))


def history_tag_profile(examples: DataFrame, items: DataFrame, user: str = "user_id", item: str = "movie_id",
                        rating: str = "rating", tags: str = "genres", sep: str = "|",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Per example, tag counts and scores over the history, leaving the target out, sorted by tag.

    ``score`` of a tag is the summed rating of history items carrying it,
    divided by the history size ``n - 1`` (not by the tag count).  Per-user
    tag totals (bounded by the tag vocabulary) are computed once and the
    target's own share is subtracted per example.  ``keep`` names further
    columns of ``examples`` to carry along.
    """
    tagged = items.select(F.col(item).cast("string").alias(item),
                          F.array_distinct(F.split(F.col(tags), "\\" + sep)).alias("_tags"))
    ex = examples.join(tagged, item, "left")
    per_tag = ex.select(user, rating, F.explode_outer("_tags").alias("_tag")).where(F.col("_tag").isNotNull()) \
        .groupBy(user, "_tag").agg(F.count(F.lit(1)).alias("_c"), F.sum(rating).alias("_s"))
    totals = per_tag.groupBy(user).agg(F.sort_array(F.collect_list(F.struct("_tag", "_c", "_s"))).alias("_tot"))
    n = ex.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
    joined = ex.join(totals, user).join(n, user)
    own = F.coalesce(F.col("_tags"), F.array().cast("array<string>"))
    adjusted = F.transform("_tot", lambda t: F.struct(
        t["_tag"].alias("tag"),
        (t["_c"] - F.when(F.array_contains(own, t["_tag"]), 1).otherwise(0)).alias("count"),
        (t["_s"] - F.when(F.array_contains(own, t["_tag"]), F.col(rating)).otherwise(0.0)).alias("sum")))
    kept = F.filter(adjusted, lambda t: t["count"] > 0)
    denom = (F.col("_n") - 1).cast("double")
    return joined.select(
        user, item, rating, *keep,
        F.transform(kept, lambda t: t["tag"]).alias("tags"),
        F.transform(kept, lambda t: t["count"].cast("int")).alias("tag_counts"),
        F.transform(kept, lambda t: F.when(denom > 0, t["sum"] / denom)).alias("tag_scores"),
    )


# ---------------------------------------------------------------- negatives

def catalogue_positions(items: DataFrame, item: str) -> DataFrame:
    """Number the distinct items ``0..M-1`` in text order: ``(item, _pos)``."""
    distinct = items.select(F.col(item).cast("string").alias(item)).where(F.col(item).isNotNull()).distinct()
    return with_global_row_number(distinct, [F.col(item)], "_pos")


def rated_positions(ratings: DataFrame, catalogue: DataFrame, user: str, item: str) -> DataFrame:
    """Per user, the sorted catalogue positions of the items rated (``_rated``) and their count."""
    pairs = ratings.select(user, F.col(item).cast("string").alias(item)).distinct().join(catalogue, item)
    return pairs.groupBy(user).agg(F.sort_array(F.collect_list("_pos")).alias("_rated")) \
        .withColumn("_c", F.size("_rated"))


def unrated_position(rank: Column, gaps: Column, n_items: int) -> Column:
    """The ``rank``-th (0-based) catalogue position that a user has not rated.

    ``gaps`` holds, for each rated position in order, how many unrated ones lie
    before it.  The number of gaps up to ``rank`` is found by bisection: steps
    of falling powers of two are taken while they stay at or below it.
    """
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(n_items.bit_length()))])
    start = F.struct(rank.cast("bigint").alias("rank"), F.lit(0).alias("passed"))
    taken = lambda at, step: F.when(F.get(gaps, at["passed"] + step - 1) <= at["rank"], at["passed"] + step).otherwise(at["passed"])
    return F.aggregate(steps, start, lambda at, step: F.struct(at["rank"].alias("rank"), taken(at, step).alias("passed")), lambda at: at["rank"] + at["passed"])


def draw_unrated(users: DataFrame, rated: DataFrame, n_items: int, user: str, seed: int, wanted: Column, draw_key: Callable[[Column], list[Column]]) -> DataFrame:
    """Uniform unrated items with replacement, one for each element of the array ``wanted`` (keyed by ``draw_key``).

    For a user with ``c`` rated items, ``r`` is drawn below ``M - c`` and
    mapped to the r-th unrated catalogue position.  Adds ``_draws``, an array
    of structs ``draw, _pos``: a user's rated items stay in one row, however
    many draws there are.
    """
    gaps = rated.select(user, "_c", F.transform("_rated", lambda p, i: p - i).alias("_gaps"))
    joined = spread(users.join(gaps, user, "left"), user).withColumn("_gaps", F.coalesce("_gaps", F.array().cast("array<bigint>"))) \
        .withColumn("_c", F.coalesce("_c", F.lit(0)))
    free = F.lit(n_items) - F.col("_c")
    rank = lambda draw: F.floor(md5_unit(keyed_text(seed, F.col(user), *draw_key(draw))) * free).cast("bigint")
    draws = F.transform(wanted, lambda d: F.struct(d.alias("draw"), unrated_position(rank(d), F.col("_gaps"), n_items).alias("_pos")))
    return joined.where(free > 0).withColumn("_draws", draws).drop("_gaps", "_c")


def negatives_training(ratings: DataFrame, catalogue: DataFrame, num_neg: int, epochs: int, seed: int,
                       user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """``num_neg`` uniform unrated items per positive row and epoch, with replacement.

    Returns ``(user, item, epoch, neg_no, positive_item)``.
    """
    n_items = catalogue.count()
    rated = rated_positions(ratings, catalogue, user, item)
    positives = ratings.groupBy(user).agg(F.collect_set(F.col(item).cast("string")).alias("_items"))
    times = F.array(*[F.struct(F.lit(e).alias("epoch"), F.lit(n).alias("neg_no")) for e in range(epochs) for n in range(num_neg)])
    wanted = F.flatten(F.transform("_items", lambda i: F.transform(times, lambda t: F.struct(t["epoch"].alias("epoch"), t["neg_no"].alias("neg_no"), i.alias("positive_item")))))
    drawn = draw_unrated(positives, rated, n_items, user, seed, wanted, lambda d: [d["positive_item"], d["epoch"], d["neg_no"]])
    return drawn.select(user, F.explode("_draws").alias("_d")).select(user, "_d.draw.*", "_d._pos").join(catalogue, "_pos") \
        .select(user, F.col(item), "epoch", "neg_no", "positive_item")


def eval_candidates(held_out: DataFrame, ratings: DataFrame, catalogue: DataFrame, num_neg: int, seed: int,
                    user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Per user, ``num_neg`` random unrated items plus the held-out item, which ``ratings`` holds.

    Repeated draws of the same item are kept but flagged ``is_duplicate``
    (after the first), so they can be masked; the positive is never drawn.
    """
    n_items = catalogue.count()
    rated = rated_positions(ratings, catalogue, user, item)
    drawn = draw_unrated(held_out.select(user).distinct(), rated, n_items, user, seed, F.sequence(F.lit(0), F.lit(num_neg - 1)), lambda d: [d])
    # In the order of places and draws, a repeated draw follows an equal one.
    ordered = drawn.select(user, F.sort_array(F.transform("_draws", lambda d: F.struct(d["_pos"].alias("_pos"), d["draw"].alias("candidate_no")))).alias("_o"))
    flagged = F.transform("_o", lambda d, i: F.struct(d["_pos"].alias("_pos"), d["candidate_no"].alias("candidate_no"),
                                                      F.coalesce(F.get(F.col("_o"), i - 1)["_pos"] == d["_pos"], F.lit(False)).alias("is_duplicate")))
    negatives = ordered.select(user, F.explode(flagged).alias("_d")).select(user, "_d.*").join(catalogue, "_pos") \
        .select(user, F.col(item), "candidate_no", F.lit(False).alias("is_positive"), "is_duplicate")
    positives = held_out.select(user, F.col(item).cast("string").alias(item), F.lit(num_neg).alias("candidate_no"),
                                F.lit(True).alias("is_positive"), F.lit(False).alias("is_duplicate"))
    return negatives.unionByName(positives)


def negatives_distinct(ratings: DataFrame, catalogue: DataFrame, ratio: float, seed: int,
                       user: str = "user_id", item: str = "movie_id", rounds: int = 6) -> DataFrame:
    """Per user, ``int(n * ratio)`` distinct unrated items (``n`` = distinct items rated), without replacement.

    Draws with replacement are overdrawn, de-duplicated and the first
    ``m`` distinct ones (by draw number) kept; users still short are drawn
    again with a larger overdraw, at most ``rounds`` times.  A user who has
    rated nearly all items gets all remaining ones.
    """
    n_items = catalogue.count()
    rated = cut_lineage(rated_positions(ratings, catalogue, user, item))
    need = rated.select(user, F.least(F.floor(F.col("_c") * F.lit(ratio)), F.lit(n_items) - F.col("_c")).cast("int").alias("_m")) \
        .where(F.col("_m") > 0)
    chosen_parts = []
    pending = cut_lineage(need)
    factor = 2
    for attempt in range(rounds):
        if pending.isEmpty():
            break
        drawn = draw_unrated(pending, rated, n_items, user, seed, F.sequence(F.lit(0), F.col("_m") * factor + 8), lambda d: [F.lit(attempt), d]) \
            .select(user, "_m", F.explode("_draws").alias("_d")).select(user, "_m", "_d._pos", F.col("_d.draw").alias("_d"))
        firsts = drawn.groupBy(user, "_m", "_pos").agg(F.min("_d").alias("_d"))
        w = Window.partitionBy(user).orderBy("_d")
        ranked = cut_lineage(firsts.withColumn("_k", F.row_number().over(w)))
        got = ranked.groupBy(user).agg(F.max("_k").alias("_got"), F.first("_m").alias("_m"))
        done_users = got.where(F.col("_got") >= F.col("_m")).select(user)
        chosen_parts.append(ranked.where(F.col("_k") <= F.col("_m")).join(done_users, user, "left_semi").select(user, "_pos"))
        pending = cut_lineage(pending.join(done_users, user, "left_anti"))
        factor *= 2
    # whatever is still short: every remaining unrated item (bounded by the catalogue)
    rest = pending.join(rated, user).select(user, F.explode(F.sequence(F.lit(0), F.lit(n_items - 1))).alias("_pos"), "_rated") \
        .where(~F.array_contains("_rated", F.col("_pos"))).select(user, "_pos")
    result = rest
    for part in chosen_parts:
        result = result.unionByName(part)
    return result.join(catalogue, "_pos").select(user, F.col(item))


# ---------------------------------------------------------------- scoring

#: How many scores a task holds at a time.
SCORES_AT_ONCE = 1 << 22


def _vectors(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """The vectors as rows of a matrix; one without ``dims`` elements is all NaN, as is a null element."""
    lists = column.combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.full((len(lists), dims), np.nan)
    out[sizes == dims] = values[np.repeat(sizes == dims, sizes)].reshape(-1, dims)
    return out


def _longest(column: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(column)).as_py() or 0


def best_of_block(users: pa.Table, items: pa.Table, k: int, exclude_same_id: bool) -> Iterator[pa.RecordBatch]:
    """Each user's ``k`` best items of one block: ``u, i, score``.

    ``users`` has ``u, v, seen`` and ``items`` has ``i, v``.  A few users at a
    time are scored against all items of the block, so memory does not grow
    with the number of users.
    """
    items = items.sort_by("i")  # a smaller place is a smaller id
    dims = max(_longest(users["v"]), _longest(items["v"]))
    left, right = _vectors(users["v"], dims), _vectors(items["v"], dims).T
    seen = users["seen"].combine_chunks()
    for start in range(0, len(left), step := max(1, SCORES_AT_ONCE // items.num_rows)):
        part = left[start:start + step]
        with np.errstate(invalid="ignore"):
            cost = -(part @ right)
        if exclude_same_id:
            cost[users["u"][start:start + step].to_numpy()[:, None] == items["i"].to_numpy()[None, :]] = np.nan
        known = seen[start:start + step]
        place = pc.index_in(known.flatten(), items["i"].combine_chunks())
        of = pc.list_parent_indices(known).filter(place.is_valid()).to_numpy(zero_copy_only=False)
        cost[of, place.drop_null().to_numpy(zero_copy_only=False)] = np.nan
        # NaN sorts last, so it is chosen only if fewer than k items are left.
        last = np.partition(cost, k - 1, axis=1)[:, k - 1:k] if k < cost.shape[1] else np.full((len(part), 1), np.nan)
        row, column = np.nonzero((cost <= last) | np.isnan(last) & ~np.isnan(cost))
        order = np.lexsort((column, cost[row, column], row))
        row, column = row[order], column[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, column = row[kept], column[kept]
        yield from pa.table({"u": users["u"].take(pa.array(row + start)), "i": items["i"].take(pa.array(column)), "score": -cost[row, column]}).to_batches()


def block_counts(n_users: int, n_items: int, cores: int, block_size: int = 262_144) -> tuple[int, int]:
    """How many blocks users and items are cut into.

    Every block is sent once for each block of the other side, so blocks are as
    large as a task's memory allows.  If that gives fewer pairs of blocks than
    twice the cores, they are cut further in the way that sends the least.
    """
    users, items = max(1, math.ceil(n_users / block_size)), max(1, math.ceil(n_items / block_size))
    most = max(items, min(2 * cores, math.ceil(n_items / 16_384)))
    cuts = [(max(users, min(math.ceil(2 * cores / i), math.ceil(n_users / 256))), i) for i in range(items, most + 1)]
    return min(cuts, key=lambda cut: (cut[0] * cut[1] < 2 * cores, n_users * cut[1] + n_items * cut[0]))


def recommend_top_k(users: DataFrame, items: DataFrame, k: int, user: str, item: str, vec: str,
                    exclude_same_id: bool = True, block_size: int = 262_144, known: str | None = None) -> DataFrame:
    """Top ``k`` items per user by dot product of embedding vectors, highest first (ties: smaller item id).

    A blocked matrix product: users and items are cut into hash blocks of at
    most about ``block_size`` rows; every (user block, item block) pair is one
    group, scored with NumPy matrix products, and only each user's top
    ``k`` of that item block leaves the task.  The final ranking per user
    sees at most ``k`` rows per item block.  A pair whose score is null (a
    null element) is skipped; with ``exclude_same_id`` an item never
    recommends itself.  ``known`` names a column of ``users`` with the array
    of items that are not recommended to the user.
    """
    n_users, n_items = users.count(), items.count()
    nub, nib = block_counts(n_users, n_items, users.sparkSession.sparkContext.defaultParallelism, block_size)
    user_type, item_type = users.schema[user].dataType.simpleString(), items.schema[item].dataType.simpleString()
    seen = F.col(known) if known else F.array().cast(f"array<{item_type}>")
    us = users.select(F.col(user).alias("u"), F.col(vec).alias("v"), seen.alias("seen"),
                      F.pmod(F.xxhash64(F.col(user)), F.lit(nub)).cast("int").alias("ub")) \
        .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(nib - 1))))
    it = items.select(F.col(item).alias("i"), F.col(vec).alias("v"),
                      F.pmod(F.xxhash64(F.col(item)), F.lit(nib)).cast("int").alias("ib")) \
        .withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(nub - 1))))
    schema = f"u {user_type}, i {item_type}, score double"
    empty = to_arrow_schema(users.sparkSession.createDataFrame([], schema).schema).empty_table()

    def score_block(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return empty
        found = [*best_of_block(left, right, k, exclude_same_id)]
        return pa.Table.from_batches(found).cast(empty.schema) if found else empty

    # A named number of partitions is kept: the groups hold little data but much work.
    # Both sides need block numbers of one type, or equal numbers are dealt to different tasks.
    dealt = [df.repartition(2 * nub * nib, "ub", "ib").groupBy("ub", "ib") for df in (us, it)]
    local = dealt[0].cogroup(dealt[1]).applyInArrow(score_block, schema)
    w = Window.partitionBy("u").orderBy(F.col("score").desc(), F.col("i"))
    ranked = local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("u").alias(user), F.col("rank").cast("int"), F.col("i").alias(item), "score")


def pooled_histories(ratings: DataFrame, vectors: DataFrame, dims: int, user: str = "user_id", item: str = "movie_id",
                     rating: str = "rating") -> DataFrame:
    """Per user the rating-weighted sum of item vectors over the length of the ratings, and the items rated.

    ``(user, vector, rated)``; only items with a vector count for the sum.
    Without any the vector is all zeros.
    """
    weight = F.when(F.col("_v").isNotNull(), F.col(rating).cast("double"))
    rows = ratings.join(vectors.select(F.col(item), F.col("vector").alias("_v")), item, "left")
    sums = rows.groupBy(user).agg(F.sum(weight * weight).alias("_norm"), F.collect_set(item).alias("rated"),
                                  *[F.sum(weight * F.get("_v", F.lit(i))).alias(f"_{i}") for i in range(dims)])
    part = lambda i: F.when(F.col("_norm") > 0, F.col(f"_{i}") / F.sqrt("_norm")).otherwise(0.0)
    return sums.select(user, F.array(*[part(i) for i in range(dims)]).alias("vector"), "rated")


def popularity(ratings: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Distinct raters per item: ``(item, n_users)``."""
    return ratings.select(user, item).distinct().groupBy(item).agg(F.count(F.lit(1)).alias("n_users"))


def ceil_int(x: float) -> int:
    return int(math.ceil(x))
