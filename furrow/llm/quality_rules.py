"""Quality rules learned as a decision list over text statistics.

Sequential covering: a rule is grown by adding the threshold condition with
the best information gain on the documents that no earlier rule covers,
pruned on documents set aside for that, and kept if it is precise there.
All counting is done by grouped aggregations over binned statistics; only
counts per (statistic, bin) reach the calling process.  The list becomes one
ordered conditional column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import SPACES, WORD, bound, words
from furrow.session import saved

BINS = 24
MAX_CONDITIONS = 3
MIN_COVERED = 6
MIN_PRECISION = 0.9
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words"]
SHARES = ["symbol_share", "dup_line_share", "repeat_share", "capital_share", "distinct_share", "word_length", "n_words"]


def repeated_words(w: Column) -> Column:
    """How many words of the array ``w`` lie in a 3-word window that occurs at least twice in it.

    Windows are compared by 64-bit hashes.  Their places are sorted by hash,
    so equal windows become neighbours; a text without equal windows skips that.
    """
    def covered(hashes: Column) -> Column:
        keyed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            twice = F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        def width(p: Column) -> Column:
            gaps = F.transform(p, lambda i, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - i, F.lit(3))))
            return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)) \
            .otherwise(bound(bound(keyed, places), width))

    hashes = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                         lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    return bound(hashes, covered)


def text_statistics(text: Column) -> Column:
    """Struct of the counts in ``COUNTS`` for one text; all 0 for null.

    ``word_chars``: code points in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in 3-word windows found twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    repeats = bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return bound(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeats.cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
    ))


def statistic_shares(count: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """The statistics that rules test; ``count`` gives each of ``COUNTS``, by default from the column of that name."""
    per = lambda a, b: count(a) / F.greatest(count(b), F.lit(1))
    return {
        "symbol_share": per("n_symbols", "word_chars"), "dup_line_share": per("n_dup_lines", "n_words"),
        "repeat_share": per("n_repeat_words", "n_words"), "capital_share": per("n_capitals", "word_chars"),
        "distinct_share": per("n_distinct_words", "n_words"), "word_length": per("word_chars", "n_words"),
        "n_words": count("n_words").cast("double"),
    }


def base_failed(count: Callable[[str], Column] = F.col) -> Column:
    """Fewer than 50 words, or more than half of them in repeated 3-word windows."""
    return (count("n_words") < 50) | (100 * count("n_repeat_words") > 50 * count("n_words"))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self, statistics: dict[str, Column]) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _all(conditions: Rule, statistics: dict[str, Column]) -> Column:
    held = F.lit(True)
    for c in conditions:
        held = held & c.column(statistics)
    return held


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    """Information gained on the ``p`` rejected documents still covered when (p0, n0) shrink to (p, n)."""
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def learn_rules(labelled: DataFrame, key: Column, min_precision: float = MIN_PRECISION) -> list[Rule]:
    """An ordered list of rejecting rules from ``labelled`` (columns of ``COUNTS`` and ``bad`` 0/1).

    ``key`` splits the rows by hash: two thirds grow rules, one third prunes
    and accepts them.  A rule must cover ``MIN_COVERED`` bad documents, and on
    the rows set aside at least ``min_precision`` of what it covers must be
    bad.  Thresholds are quantiles of the rows that the growing rule still
    covers, so each condition cuts finer than the one before.  After a rule
    fails, others are grown that start from another statistic or direction.
    Without labelled rows, or where nothing is precise enough, the list
    is empty.
    """
    stats = statistic_shares()
    rows = labelled.where("bad is not null").select(
        *[c.alias(name) for name, c in stats.items()], F.col("bad").cast("int").alias("bad"),
        (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("held"))
    rows = saved(rows, "labelled-statistics")
    names = list(stats)
    plain = {name: F.col(name) for name in names}
    rules: list[Rule] = []
    covered, failed = F.lit(False), set()
    while True:
        left = rows.where(~covered)
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            cuts, counts = _binned(left.where(~F.col("held") & _all(rule, plain)), names)
            best = _best_condition(counts, cuts, set() if rule else failed)
            if best is None:
                break
            rule += (best[0],)
            if best[1] == 0:
                break
        if not rule:
            break
        held = left.where("held").agg(*[
            F.coalesce(F.sum(F.when(_all(rule[:k], plain), v)), F.lit(0)).alias(f"{name}{k}")
            for k in range(1, len(rule) + 1) for name, v in (("p", F.col("bad")), ("n", 1 - F.col("bad")))]).first()
        precision = lambda k: (held[f"p{k}"] / (held[f"p{k}"] + held[f"n{k}"])) if held[f"p{k}"] else 0.0
        length = max(range(1, len(rule) + 1), key=lambda k: (precision(k), -k))
        if precision(length) < min_precision or held[f"p{length}"] * 3 < MIN_COVERED:
            failed.add((rule[0].statistic, rule[0].above))
            continue
        rules.append(rule[:length])
        covered, failed = covered | _all(rule[:length], plain), set()
    return rules


def _binned(rows: DataFrame, names: list[str]) -> tuple[dict[str, list[float]], list]:
    """Quantiles of every statistic over ``rows``, and the bad (``p``) and good (``n``) rows between them."""
    grid = rows.agg(*[F.percentile_approx(n, [i / BINS for i in range(1, BINS)], 1000).alias(n) for n in names]).first()
    cuts = {n: sorted(set(grid[n] or [])) for n in names}
    cells = F.array(*[F.struct(F.lit(n).alias("statistic"),
                               sum((F.col(n) > t).cast("int") for t in cuts[n]).alias("cell") if cuts[n] else F.lit(0).alias("cell"))
                      for n in names])
    return cuts, rows.select("bad", F.explode(cells).alias("c")).groupBy("c.statistic", "c.cell") \
        .agg(F.sum("bad").alias("p"), F.sum(1 - F.col("bad")).alias("n")).collect()


def _best_condition(counts: list, cuts: dict[str, list[float]], without: set[tuple[str, bool]]) -> tuple[Condition, int] | None:
    """The condition with the highest gain and the number of good documents it still covers.

    ``without`` lists pairs of statistic and direction (above) to leave out.
    """
    best, most = None, 1e-9
    for name, thresholds in cuts.items():
        by_cell = {r["cell"]: (r["p"], r["n"]) for r in counts if r["statistic"] == name}
        p0, n0 = (sum(v[i] for v in by_cell.values()) for i in (0, 1))
        if p0 < MIN_COVERED or not n0:
            continue
        p = n = 0
        for cell, threshold in enumerate(thresholds):
            p, n = (x + y for x, y in zip((p, n), by_cell.get(cell, (0, 0)), strict=True))
            for above, q, m in ((False, p, n), (True, p0 - p, n0 - n)):
                if (name, above) not in without and q >= MIN_COVERED and (gain := _gain(q, m, p0, n0)) > most:
                    best, most = (Condition(name, above, float(threshold)), m), gain
    return best


def verdict(rules: list[Rule], count: Callable[[str], Column] = F.col) -> Column:
    """The list as one expression over ``COUNTS``: false at the first rule that holds, else true."""
    stats, kept = statistic_shares(count), F.lit(True)
    for rule in reversed(rules):
        kept = F.when(_all(rule, stats), F.lit(False)).otherwise(kept)
    return kept


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_statistics``; see :func:`text_statistics`."""
    return docs.withColumn("_statistics", text_statistics(F.col(text_col)))


def labelled_statistics(counted: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """Rows of ``counted`` whose id has a label, with ``bad`` = 1 where the label is 0.

    An id labelled twice takes its lower label; null ids and labels are left out.
    """
    marks = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_label_id")).agg(
        (1 - F.min(label_col)).alias("bad"))
    return counted.join(marks, F.col(id_col) == F.col("_label_id")).drop("_label_id")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base limits and the rules learned from their labels, columns unchanged."""
    ids = labels.select(F.col(id_col).alias("_label_id")).distinct()
    known = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(ids, F.col("_id") == F.col("_label_id"), "left_semi")
    counted = saved(with_statistics(known, "_text").select("_id", "_statistics.*"), "text-statistics")
    training = labelled_statistics(counted, labels.withColumnRenamed(id_col, "_id"), "_id")
    rules = learn_rules(training.where(~base_failed()), F.col("_id"))
    # One expression, so that the statistics are counted once for each text.
    return docs.where(bound(text_statistics(F.col(text_col)),
                            lambda s: ~base_failed(s.getField) & verdict(rules, s.getField)))
