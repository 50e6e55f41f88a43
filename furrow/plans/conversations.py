"""Jobs over conversation turns: sentence-pair features for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from furrow.operators import text, wordpiece
from furrow.sources.tables import read_table


def trim_pair(la, lb, total: int):
    """Lengths after removing one piece at a time from the longer side (B on ties) until they fit ``total``."""
    short = F.least(la, lb)
    over = (la + lb) > total
    half_down, half_up = total // 2, total - total // 2
    a = F.when(~over, la).when(short <= half_down, F.when(la <= lb, la).otherwise(F.lit(total) - lb)).otherwise(F.lit(half_up))
    b = F.when(~over, lb).when(short <= half_down, F.when(la <= lb, F.lit(total) - la).otherwise(lb)).otherwise(F.lit(half_down))
    return a, b


def pair_features(spark: SparkSession, data_dir: str, max_len: int = 128) -> DataFrame:
    """Each turn paired with the next turn of its conversation: ``[CLS] A [SEP] B [SEP]`` piece ids with
    segment ids and a mask, padded to ``max_len``, the longer side trimmed first."""
    turns = read_table(spark, data_dir, "conversations").distinct()
    # Two different texts may carry the same turn number, so the text is part of a turn's key.
    keyed = turns.withColumn("turn_key", F.concat_ws(":", "conv_id", "turn", F.xxhash64("role", "text")))
    words = text.word_table(keyed, "turn_key", "text", lower=True).persist()
    vocab = wordpiece.fit_piece_vocabulary(words, "word", 8000).persist()
    seg = wordpiece.segment_words(words, "word", vocab)
    ids = words.join(seg, "word").groupBy("turn_key").agg(F.array_sort(F.collect_list(F.struct("pos", "ids"))).alias("_w")) \
        .select("turn_key", F.flatten(F.transform("_w", lambda w: w["ids"])).alias("ids"))
    with_ids = keyed.join(ids, "turn_key", "left").withColumn("ids", F.coalesce("ids", F.array().cast("array<bigint>")))
    nxt = F.lead("ids").over(Window.partitionBy("conv_id").orderBy("turn", "turn_key"))
    pairs = with_ids.withColumn("_b", nxt).where(F.col("_b").isNotNull())
    special = {r["token"]: r["id"] for r in vocab.where(F.col("token").isin("[CLS]", "[SEP]", "[PAD]")).collect()}
    la, lb = trim_pair(F.size("ids"), F.size("_b"), max_len - 3)
    cls, sep = F.lit(special["[CLS]"]).cast("bigint"), F.lit(special["[SEP]"]).cast("bigint")
    tokens = F.concat(F.array(cls), F.slice("ids", 1, la), F.array(sep), F.slice("_b", 1, lb), F.array(sep))
    pad = F.lit(max_len) - (la + lb + 3)
    return pairs.select(
        "conv_id", "turn",
        F.concat(tokens, F.array_repeat(F.lit(special["[PAD]"]).cast("bigint"), pad)).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(0), la + 2), F.array_repeat(F.lit(1), lb + 1), F.array_repeat(F.lit(0), pad)).alias("segment_ids"),
        F.concat(F.array_repeat(F.lit(1), la + lb + 3), F.array_repeat(F.lit(0), pad)).alias("input_mask"))
