"""Parallel-corpus jobs: learned subword vocabularies, encoded pairs and training shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import subwords
from furrow.operators.shards import write_shards
from furrow.plans.raw_files import align_parallel
from furrow.session import scratch_path
from furrow.sources.tables import read_table

TARGET_SIZE = 1000
THRESHOLD = 100


def subword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reversible subword vocabulary of about 1,000 entries learned from the translation references."""
    segs = read_table(spark, data_dir, "translations")
    counts = subwords.word_counts(segs, ["reference"])
    return subwords.learn_subword_vocabulary(counts, TARGET_SIZE, THRESHOLD, rounds=4)


def translation_corpus_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target corpus lines paired by line, a shared subword vocabulary learned from both sides,
    both sides encoded with end markers and written as shuffled shards; returns the shards read back."""
    pairs = align_parallel(spark, data_dir).withColumn("pair_id", F.concat_ws(":", "stem", F.col("line_no").cast("string")))
    counts = subwords.word_counts(pairs, ["source", "target"])
    vocab = subwords.learn_subword_vocabulary(counts, TARGET_SIZE, THRESHOLD, rounds=4)
    src = subwords.encode(pairs, "pair_id", "source", vocab).withColumnRenamed("ids", "source_ids")
    tgt = subwords.encode(pairs, "pair_id", "target", vocab).withColumnRenamed("ids", "target_ids")
    encoded = pairs.select("pair_id", "stem", "line_no").join(src, "pair_id").join(tgt, "pair_id")
    path = scratch_path(spark, "translation-shards")
    write_shards(encoded, path, num_shards=4, key=F.col("pair_id"), seed=0)
    return spark.read.schema("pair_id string, stem string, line_no bigint, source_ids array<bigint>, "
                             "target_ids array<bigint>, shard int").parquet(path)
