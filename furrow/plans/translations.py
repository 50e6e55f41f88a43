"""Jobs over machine-translation segments: splits, batches, length buckets and overlap metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import batching, encoding, evaluation, sampling
from furrow.sources.tables import read_table


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "translations")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments split 80/20 into train and test by a seeded hash order."""
    out = sampling.split_exact(_segments(spark, data_dir), "segment_id", test_share=0.2, seed=11)
    return out.select("segment_id", "split")


SEEDED_SPLIT_SQL = """
SELECT segment_id, CASE WHEN rn <= (SELECT count(*) FROM translations) * 0.8 // 1 THEN 'train' ELSE 'test' END AS split
FROM (SELECT segment_id, row_number() OVER (
        ORDER BY ('0x' || substr(md5('11:' || segment_id), 1, 13))::BIGINT, segment_id) AS rn FROM translations)
"""


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments shuffled into batches of 64 for each of three epochs, remainders dropped."""
    return sampling.epoch_batches(_segments(spark, data_dir), "segment_id", epochs=3, batch_size=64, seed=5)


EPOCH_BATCHES_SQL = """
WITH e AS (SELECT unnest([0, 1, 2]) AS epoch),
     r AS (SELECT epoch, segment_id, row_number() OVER (PARTITION BY epoch ORDER BY
             ('0x' || substr(md5('5:' || epoch || ':' || segment_id), 1, 13))::BIGINT, segment_id) - 1 AS i
           FROM translations, e)
SELECT epoch::INT AS epoch, segment_id, (i // 64)::BIGINT AS batch_id FROM r
WHERE i < ((SELECT count(*) FROM translations) // 64) * 64
"""


def eval_bleu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncased corpus BLEU of hypotheses against references, up to 4-grams with brevity penalty."""
    return evaluation.corpus_bleu(_segments(spark, data_dir), "segment_id", "reference", "hypothesis", 4, lowercase=True)


def eval_rouge_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROUGE-2 F1 over segments with bigram sets."""
    return evaluation.rouge_n(_segments(spark, data_dir), "reference", "hypothesis", n=2)


def eval_rouge_l(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentence-level ROUGE-L F-score."""
    return evaluation.rouge_l(_segments(spark, data_dir), "reference", "hypothesis")


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs longer than 64 tokens dropped; the rest assigned to length buckets with batch sizes."""
    segs = _segments(spark, data_dir).select(
        "segment_id", evaluation.whitespace_tokens(F.col("reference")).alias("_r"),
        evaluation.whitespace_tokens(F.col("hypothesis")).alias("_h"))
    lengths = segs.select("segment_id", F.greatest(F.size("_r"), F.size("_h")).alias("length"))
    return batching.length_buckets(lengths, "segment_id", "length", max_length=64, batch_tokens=2048, seed=0)


def eval_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and whole-sequence accuracy of hypotheses against references as id sequences of one
    frequency vocabulary (id 0 is padding)."""
    segs = _segments(spark, data_dir).select(
        "segment_id", evaluation.whitespace_tokens(F.col("reference")).alias("_r"),
        evaluation.whitespace_tokens(F.col("hypothesis")).alias("_h"))
    vocab = encoding.fit_frequency_vocabulary(segs, ["_r", "_h"], min_count=1).select("token", (F.col("id") + 1).alias("id"))
    def ids(column: str) -> DataFrame:
        exploded = segs.select("segment_id", F.posexplode(column).alias("pos", "token")).join(vocab, "token")
        return exploded.groupBy("segment_id").agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_s")) \
            .select("segment_id", F.transform("_s", lambda s: s["id"]).alias(column))

    pairs = segs.select("segment_id").join(ids("_r"), "segment_id", "left").join(ids("_h"), "segment_id", "left") \
        .select(F.coalesce("_h", F.array().cast("array<bigint>")).alias("pred"),
                F.coalesce("_r", F.array().cast("array<bigint>")).alias("target"))
    return evaluation.sequence_accuracy(pairs, "pred", "target", pad_id=0)


def eval_token_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, top-5 and whole-sequence accuracy, perplexity and smoothed loss of a sequence model."""
    return evaluation.token_score_metrics(read_table(spark, data_dir, "token_scores"))


TOKEN_SCORE_METRICS_SQL = """
WITH t AS (SELECT segment_id, label, scores::DOUBLE[] s, len(scores) v FROM token_scores
           WHERE len(list_filter(scores, lambda x: x IS NULL)) = 0 AND label >= 0 AND label < len(scores)),
     m AS (SELECT *, s[label + 1] own, ln(list_sum(list_transform(s, lambda x: exp(x)))) norm, 0.1 / (v - 1) q FROM t),
     p AS (SELECT segment_id, label <> 0 AS real_label, own - norm AS lp,
             len(list_filter(s, lambda x, i: x > own OR (x = own AND i < label + 1))) AS ahead,
             -(0.9 * (own - norm) + q * (list_sum(s) - own - (v - 1) * norm)) + 0.9 * ln(0.9) + 0.1 * ln(q) AS l FROM m),
     g AS (SELECT segment_id, bool_and(NOT real_label OR ahead = 0) ok FROM p GROUP BY 1)
SELECT avg((ahead = 0)::INT) accuracy, avg((ahead < 5)::INT) accuracy_top5, (SELECT avg(ok::INT) FROM g) accuracy_per_sequence,
       avg(lp) neg_log_perplexity, avg(l) loss FROM p WHERE real_label
"""
