"""Globally shuffled training shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.hashing import keyed_text, md5_hex_prefix


def write_shards(df: DataFrame, path: str, num_shards: int, key: Column, seed: int = 0,
                 file_format: str = "parquet") -> None:
    """Write ``df`` as ``num_shards`` shards in a keyed pseudo-random order.

    Each row's shard and its place inside the shard come from a hash of the
    seed and its key, so a retried task rewrites exactly the same shard.
    Shard ``s`` lands in the folder ``shard=s``.  A large shard is written by
    several tasks, as files whose names follow its order.
    """
    h = md5_hex_prefix(keyed_text(seed, key), 13)
    keyed = df.withColumn("_h", h).withColumn("shard", F.pmod(F.col("_h"), F.lit(num_shards)).cast("int"))
    ordered = keyed.repartitionByRange("shard", "_h").sortWithinPartitions("shard", "_h").drop("_h")
    ordered.write.mode("overwrite").partitionBy("shard").format(file_format).save(path)
