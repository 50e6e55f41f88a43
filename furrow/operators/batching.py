"""Length-bucketed batching of variable-length examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import count_below
from furrow.functions.hashing import keyed_text, md5_hex_prefix
from furrow.functions.ordinal import with_global_row_number


def bucket_boundaries(max_length: int, first: int = 8) -> list[int]:
    """Lower bounds of the length buckets below ``max_length``: each bucket spans a tenth of its lower bound, at least 1."""
    bounds = [first]
    while (following := bounds[-1] + max(1, bounds[-1] // 10)) < max_length:
        bounds.append(following)
    return [b for b in bounds if b < max_length]


def length_buckets(df: DataFrame, key: str, length: str, max_length: int, batch_tokens: int, seed: int = 0) -> DataFrame:
    """Drop rows longer than ``max_length``; bucket the rest and number batches within each bucket.

    Bucket ``b`` holds lengths in ``[min_b, max_b)`` with mins ``[0] + bounds`` and
    maxes ``bounds + [max_length + 1]``; its batch size is ``batch_tokens // max_b``.
    Rows are shuffled within a bucket by a keyed hash; ``batch_id`` is the
    position in that order divided by the batch size.
    """
    bounds = bucket_boundaries(max_length)
    maxes = bounds + [max_length + 1]
    kept = df.where(F.col(length) <= max_length)
    bucket = count_below(F.col(length), bounds, inclusive=True)
    sizes = F.array(*[F.lit(max(1, batch_tokens // m)) for m in maxes])
    tops = F.array(*[F.lit(m) for m in maxes])
    h = md5_hex_prefix(keyed_text(seed, F.col(key)), 13)
    with_bucket = kept.withColumn("bucket_id", bucket.cast("int")).withColumn("_h", h)
    lead = F.col("bucket_id").cast("double") * F.lit(float(1 << 52)) + F.col("_h").cast("double")
    numbered = with_global_row_number(with_bucket, [lead, F.col("_h"), F.col(key)], "_pos")
    starts = numbered.groupBy("bucket_id").agg(F.min("_pos").alias("_start"))
    out = numbered.join(starts, "bucket_id")
    size = F.element_at(sizes, F.col("bucket_id") + 1)
    return out.select(
        key, length, "bucket_id",
        F.element_at(tops, F.col("bucket_id") + 1).alias("bucket_max"),
        size.alias("batch_size"),
        ((F.col("_pos") - F.col("_start")) / size).cast("bigint").alias("batch_id"),
    )
