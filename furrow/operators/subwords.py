"""Reversible subword vocabularies learned by iterative counting, and encoding with them.

Text is split where letters/digits meet other characters, single spaces
between words are dropped, and every word is escaped (``\\`` → ``\\\\``,
``_`` → ``\\u``) and ends with ``_``; decoding reverses this exactly.

Learning repeats, for a fixed number of rounds: segment every distinct word
with the current vocabulary (greedy longest match, a JVM join), count every
substring that starts at a piece boundary weighted by the word's count (an
aggregation), then accept candidates longest first, subtracting each
accepted string's count from its prefixes.  Prefixes share their first
letters, so the choice runs in a grouped pandas function over the candidates
of two first letters; single letters are always in the vocabulary.  The minimum count is
bisected so the vocabulary size lands near a target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.ordinal import with_global_row_number
from furrow.operators.wordpiece import segment_words
from furrow.session import cut_lineage

RESERVED = ["<pad>", "<EOS>"]
ALNUM_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def split_tokens(text: Column) -> Column:
    """Runs of letters/digits and runs of other characters; a single space between runs is dropped."""
    runs = F.regexp_extract_all(text, F.lit(ALNUM_RUNS), 0)
    return F.filter(runs, lambda t, i: (t != " ") | (i == 0))


def escape(token: Column) -> Column:
    t = F.replace(token, F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.replace(t, F.lit("_"), F.lit("\\u")), F.lit("_"))


def word_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(token, count)`` of escaped tokens over the text columns."""
    parts = [df.select(F.explode(split_tokens(F.col(c))).alias("raw")) for c in columns]
    tokens = parts[0]
    for p in parts[1:]:
        tokens = tokens.unionByName(p)
    return tokens.groupBy(escape(F.col("raw")).alias("token")).agg(F.count(F.lit(1)).alias("count"))


def _with_ids(vocab: DataFrame) -> DataFrame:
    return with_global_row_number(vocab, [-F.col("count"), F.col("token")], "id")


def _choose_pieces(min_count: int):
    """Choose pieces among candidates that share their first two letters.

    The candidates form a trie.  A piece is worth its count less what the
    chosen pieces below it already cover, and is chosen if that reaches
    ``min_count``; it then covers all of its count.  Levels are settled from
    the longest strings up.  What the trie covers is handed on as a negative
    count of the first letter.
    """
    def run(candidates: pd.DataFrame) -> pd.DataFrame:
        length = candidates["token"].str.len()
        below, chosen = pd.Series(dtype="int64"), []
        for n in range(length.max(), 1, -1):
            total = candidates[length == n].set_index("token")["count"]
            covered = below.reindex(total.index, fill_value=0)
            worth = total - covered
            chosen.append(worth[worth >= min_count])
            reach = total.where(worth >= min_count, covered)
            below = reach.groupby(reach.index.str[:-1]).sum()
        return pd.concat([*chosen, -below]).rename_axis("token").reset_index(name="count")

    return run


def learn_subwords(counts: DataFrame, min_count: int, rounds: int = 4, max_len: int = 20) -> DataFrame:
    """Subword vocabulary ``(token, count)`` for one minimum count (alphabet always included)."""
    chars = counts.select(F.explode(F.split("token", "")).alias("token"), "count").where(F.col("token") != "") \
        .groupBy("token").agg(F.sum("count").alias("count"))
    vocab = cut_lineage(chars)
    if vocab.isEmpty():
        return vocab
    for _ in range(rounds):
        seg = segment_words(counts, "token", _with_ids(vocab), continuation="", max_piece=max_len, unknown="<unk>")
        lengths = F.transform("pieces", lambda p: F.length(p))
        starts = F.slice(F.aggregate(lengths, F.array(F.lit(0)), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n))),
                         1, F.size("pieces"))
        pieces = seg.join(counts, "token").select("token", "count", F.explode(starts).alias("s"))
        ends = pieces.select("token", "count", "s",
                             F.explode(F.sequence(F.col("s") + 1, F.least(F.length("token"), F.col("s") + max_len))).alias("e"))
        cand = ends.groupBy(F.expr("substring(token, s + 1, e - s)").alias("token")).agg(F.sum("count").alias("count")) \
            .where(F.col("count") >= min_count).withColumn("_first", F.substring("token", 1, 2))
        longer = cand.where(F.length("token") > 1).groupBy("_first") \
            .applyInPandas(_choose_pieces(min_count), "token string, count bigint")
        accepted = longer.unionByName(cand.where(F.length("token") == 1).select("token", "count")) \
            .groupBy("token").agg(F.sum("count").alias("count"))
        vocab = cut_lineage(accepted.unionByName(chars.join(accepted.select("token"), "token", "left_anti")))
    return vocab


def learn_subword_vocabulary(counts: DataFrame, target_size: int, threshold: int, rounds: int = 4,
                             lo: int = 1, hi: int | None = None) -> DataFrame:
    """Bisect the minimum count between ``lo`` and ``hi``, by default the number of all tokens (on a log
    scale: vocabulary size falls roughly geometrically with it) until the vocabulary, reserved tokens included, is within ``threshold`` of
    ``target_size``, or no other minimum count is left and the nearest size stands; returns ``(token, id,
    count)`` with ids by falling count."""
    counts = cut_lineage(counts)
    if hi is None:
        hi = max(lo, counts.agg(F.sum("count")).first()[0] or lo)
    best, best_gap = None, None
    while lo <= hi:
        mid = max(lo, min(hi, round((lo * hi) ** 0.5)))
        vocab = learn_subwords(counts, mid, rounds)
        size = vocab.count() + len(RESERVED)
        gap = abs(size - target_size)
        if best is None or gap < best_gap:
            best, best_gap = vocab, gap
        if gap <= threshold:
            break
        if size > target_size:
            lo = mid + 1
        else:
            hi = mid - 1
    if best is None:
        best = learn_subwords(counts, lo, rounds)
    ids = with_global_row_number(best, [-F.col("count"), F.col("token")], "_r")
    reserved = counts.sparkSession.createDataFrame([(t, i, None) for i, t in enumerate(RESERVED)], "token string, id bigint, count bigint")
    return reserved.unionByName(ids.select("token", (F.col("_r") + len(RESERVED)).alias("id"), "count"))


def encode(df: DataFrame, key: str, text: str, vocab: DataFrame, eos: bool = True) -> DataFrame:
    """``(key, ids)``: the text's escaped tokens segmented greedily into vocabulary ids, EOS appended."""
    tokens = df.select(key, F.posexplode(split_tokens(F.col(text))).alias("pos", "raw")).withColumn("token", escape(F.col("raw")))
    seg = segment_words(tokens, "token", vocab.where(F.col("id") >= len(RESERVED)), continuation="", max_piece=20,
                        unknown="<unk>")
    per = tokens.join(seg, "token").groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "ids"))).alias("_t"))
    ids = F.flatten(F.transform("_t", lambda t: t["ids"]))
    if eos:
        ids = F.concat(ids, F.array(F.lit(RESERVED.index("<EOS>")).cast("bigint")))
    return df.select(key).join(per.select(key, ids.alias("ids")), key, "left")


def decode(df: DataFrame, key: str, ids: str, vocab: DataFrame) -> DataFrame:
    """``(key, text)`` back from ids: pieces joined, split at the word-final ``_``, escapes undone,
    and a space put back between two neighbouring letter/digit words."""
    exploded = df.select(key, F.posexplode(ids).alias("pos", "id")).join(
        vocab.where(F.col("id") >= len(RESERVED)).select("id", "token"), "id")
    joined = exploded.groupBy(key).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda t: t["token"]), "").alias("_s"))
    words = F.filter(F.split("_s", "_"), lambda w: w != "")
    marker = "\u0000"
    unescaped = F.transform(words, lambda w: F.replace(F.replace(F.replace(
        w, F.lit("\\\\"), F.lit(marker)), F.lit("\\u"), F.lit("_")), F.lit(marker), F.lit("\\")))
    alnum = r"^[\p{L}\p{N}]+$"
    spaced = F.transform(unescaped, lambda w, i: F.concat(F.when(
        (i > 0) & F.element_at(unescaped, F.greatest(i, F.lit(1))).rlike(alnum) & w.rlike(alnum), F.lit(" ")).otherwise(F.lit("")), w))
    return joined.select(key, F.array_join(spaced, "").alias("text"))
