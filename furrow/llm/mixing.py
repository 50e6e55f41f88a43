"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A document first gets the whole
copies that are certain for it; the rest of the target is filled by a sample
without replacement in which documents are taken in the order of their
random odds divided by their inclusion odds (Pareto sampling), passing
over those that no longer fit, until the words of the sample reach the rest.  The random numbers are hashes of a seed
and the row, so reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.common import content_key, renamed, word_count
from furrow.session import saved

MAX_REPEATS = 3.0
CYCLE_WEIGHTS = (5.0, 2.0, 1.0)
RANK_CELLS = 4096


def cyclic_weights(docs: DataFrame, source_col: str = "source", cycle: tuple[float, ...] = CYCLE_WEIGHTS) -> DataFrame:
    """``(source, weight)``: the weights of ``cycle`` dealt to the sources in code-point order, a null source last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle)).cast("int") + 1)
    return sources.select("source", dealt.alias("weight"))


def source_targets(totals: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``, one row per source.

    The targets share the sum of all sizes by weight; none exceeds
    ``max_repeats`` times its source's size, and what a full source cannot
    take goes to the others by weight.  Sources fill up in the order of
    ``size / weight``, so one running sum over the sources finds all that do.
    """
    limit = F.col("source_size") * F.lit(max_repeats)
    fills = totals.withColumn("_limit", limit).withColumn("_at", limit / F.col("weight"))
    order = Window.orderBy("_at", F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = fills.withColumn("_level", left / open_weight)
    first_open = F.first(F.when(F.col("_level") < F.col("_at"), F.col("_level")), ignorenulls=True).over(everything)
    return level.withColumn("_share", first_open).select(
        "source", "source_size", "weight",
        F.least("_limit", F.coalesce(F.col("_share") * F.col("weight"), F.col("_limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", importance: Column | None = None, seed: int = 17,
                max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How often each document enters the mix.

    ``weights`` is ``(source, weight)``.  ``importance`` (a positive column of
    ``docs``, default 1) raises a document's expected copies within its
    source.  Returns one row per input row: ``row_key`` (hash of the row),
    ``doc_id, source, size, source_size, target, copies``.

    Null and empty texts have size 0 and are never taken; a null source is a
    source of its own; a source without a weight gets no words.  Identical
    rows are interchangeable: which of them is taken does not show.  An empty
    table gives an empty mix.
    """
    sized = saved(docs.select(
        content_key(docs).alias("row_key"), F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        (F.lit(1.0) if importance is None else importance.cast("double")).alias("importance"),
        F.monotonically_increasing_id().alias("_row"),
    ), "mix-sizes")

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.sum(F.col("size") * F.col("importance")).alias("_weighted"))
    named = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    totals = totals.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source") \
        .fillna(0.0, ["weight"])
    targets = source_targets(totals.where("weight > 0").select("source", "source_size", "weight"), max_repeats)
    plan = saved(totals.join(targets.select(F.col("source").alias("_source"), "target"),
                             F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "weight")
                 .fillna(0.0, ["target"]), "mix-targets")

    # The table of sources is one row per source: small beside the documents, so Spark broadcasts it by size.
    rate = F.when(F.col("_weighted") > 0, F.col("target") / F.col("_weighted")).otherwise(0.0)
    expected = F.least(F.lit(max_repeats), rate * F.col("importance"))
    rows = sized.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))) \
        .drop("_source").withColumn("_sure", F.floor(expected)).withColumn("_odds", expected - F.col("_sure"))
    # A uniform draw in (0, 1) from 52 bits of a hash.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("row_key")), 12) + F.lit(0.5)) / F.lit(2.0**52)
    # The odds ratio q = draw / (1 - draw) * (1 - odds) / odds, kept as q / (1 + q), which orders alike and lies in (0, 1).
    behind, ahead = draw * (1 - F.col("_odds")), (1 - draw) * F.col("_odds")
    ranked = rows.withColumn("_rank", F.when((F.col("_odds") > 0) & (F.col("size") > 0), behind / (behind + ahead)))
    filled = saved(ranked.withColumn("_extra", F.lit(0)), "mix-sample")
    for taken in (0, 1):
        while not (gaps := saved(_gaps(filled, taken), "mix-gaps")).isEmpty():
            filled = saved(_fill(filled, gaps, taken), "mix-sample")
        if not taken:
            filled = saved(_one_more(filled), "mix-sample")
    return filled.select("row_key", "doc_id", "source", "size", "source_size", "target",
                         (F.col("_sure") + F.col("_extra")).cast("int").alias("copies"))


#: The words that a source's sample still lacks.
_MISSING = "first(target) - sum(size * (_sure + _extra))"


def _gaps(filled: DataFrame, taken: int) -> DataFrame:
    """``(_source, _gap)``: the words that a source lacks, or with ``taken`` has too many, where a document of at most that size can change it."""
    movable = F.when(F.col("_rank").isNotNull() & (F.col("_extra") == taken), F.col("size"))
    missing = F.expr(_MISSING)
    return filled.groupBy(F.col("source").alias("_source")).agg((-missing if taken else missing).alias("_gap"), F.min(movable).alias("_least")) \
        .where("_least <= _gap").drop("_least")


def _fill(filled: DataFrame, gaps: DataFrame, taken: int) -> DataFrame:
    """Take waiting documents in rank order, or give ``taken`` ones back in the reverse order, until the next one exceeds its source's gap.

    Documents larger than the whole gap are passed over.  The rank order is
    cut into cells.  Sums per cell show in which cell a source's gap ends;
    only that cell's documents are put in order.
    """
    marked = filled.join(gaps, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    place = 1 - F.col("_rank") if taken else F.col("_rank")
    fits = (F.col("_extra") == taken) & (F.col("size") <= F.col("_gap"))
    marked = marked.withColumn("_cell", F.when(fits, F.floor(place * RANK_CELLS)))
    sums = marked.where("_cell is not null").groupBy(F.col("source").alias("_source"), "_cell").agg(F.sum("size").alias("_words"), F.first("_gap").alias("_gap"))
    before = Window.partitionBy("_source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    last = sums.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0))).where("_before < _gap") \
        .groupBy("_source").agg(F.max("_cell").alias("_last"), F.max_by("_before", "_cell").alias("_done"))
    placed = marked.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
    ends_here = F.coalesce(F.col("_cell") == F.col("_last"), F.lit(False))
    order = Window.partitionBy("source").orderBy(place, "doc_id", "row_key", "_row")
    moved = F.when(F.col("_done") + F.sum("size").over(order) <= F.col("_gap"), 1 - taken).otherwise(taken)
    inside = placed.where(ends_here).withColumn("_extra", moved)
    others = placed.where(~ends_here).withColumn("_extra", F.when(F.col("_cell") < F.col("_last"), 1 - taken).otherwise(F.col("_extra")))
    return inside.unionByName(others).select(*filled.columns)


def _one_more(filled: DataFrame) -> DataFrame:
    """Take each source's smallest waiting document too, if it brings the source nearer to its target.

    It does so at once, or after smaller documents are given back for it.
    """
    waits = F.when(F.col("_rank").isNotNull() & (F.col("_extra") == 0), F.struct("size", "_rank", "row_key", "_row"))
    following = filled.groupBy(F.col("source").alias("_source")).agg(F.expr(_MISSING).alias("_gap"), F.min(waits).alias("_next")).where("_gap > 0 and _next is not null")
    plan = following.select("_source", "_gap", (F.col("_next.size") - F.col("_gap")).alias("_over"), F.col("_next._row").alias("_pick"))
    room = filled.where("_extra = 1").join(plan, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source", "_gap", "_over", "_pick") \
        .agg(F.sum(F.when(F.col("size") <= F.col("_over"), F.col("size"))).alias("_room"))
    nearer = plan.where("_over < _gap").select("_source", "_pick").union(room.where("_over >= _gap and _room >= _over").select("_source", "_pick"))
    return filled.join(nearer, F.col("source").eqNullSafe(F.col("_source")), "left") \
        .withColumn("_extra", F.when(F.col("_row") == F.col("_pick"), 1).otherwise(F.col("_extra"))).select(*filled.columns)


def repeat_rows(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; ``mix`` comes from :func:`mix_sources` on the same rows.

    Identical rows are counted together: their copies are added up and the
    row is repeated that often.
    """
    taken = mix.groupBy("row_key").agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    held, columns = renamed(docs)
    once = held.withColumn("row_key", content_key(held)).join(taken, "row_key").dropDuplicates(["row_key"])
    return once.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*columns)
