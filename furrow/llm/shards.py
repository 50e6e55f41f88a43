"""Shards of bounded size by extendible hashing.

Rows are dealt by the leading bits of a hash of their key.  A directory
starts with one shard; only a shard over the byte limit is split, on one more
bit, until every shard fits.  A shard is named by its bits, so adding data
later splits shards but never moves rows between others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import content_key, renamed
from furrow.session import saved

SHARD_BYTES = 64 << 20
#: Bits looked at in one pass over the sizes.
STEP = 8
DEPTH = 128


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, row_key, bytes, shard, depth, shard_size`` for every row.

    ``shard`` holds the ``depth`` leading hash bits as text.  The first 64 bits
    hash the row, the next 64 its place in the input, so that identical rows
    can be told apart when one row's copies alone exceed the limit.  A single
    text larger than the limit gets a shard of its own.  Null texts have 0
    bytes; an empty table has no shards.
    """
    bits = lambda c: F.lpad(F.conv(F.hex(c), 16, 2), 64, "0")
    place = F.monotonically_increasing_id()
    rows = docs.select(F.col(id_col).alias("doc_id"), content_key(docs).alias("row_key"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"), place.alias("_place"))
    rows = saved(rows.select("doc_id", "row_key", "bytes", F.concat(bits(F.xxhash64("doc_id", "row_key")),
                                                                   bits(F.xxhash64("_place"))).alias("_bits")), "shard-sizes")
    done, left = None, rows
    for depth in range(0, DEPTH, STEP):
        directory = saved(_split(left, depth, shard_bytes), "shard-directory")
        cell = F.substring("_bits", 1, depth + STEP)
        placed = left.withColumn("_cell", cell).join(directory, "_cell").drop("_cell")
        fits = placed.where("shard is not null")
        done = fits if done is None else done.unionByName(fits)
        if directory.where("shard is null").isEmpty():
            break
        left = saved(placed.where("shard is null").select("doc_id", "row_key", "bytes", "_bits"), "shard-rest")
    return done.select("doc_id", "row_key", "bytes", "shard", F.length("shard").alias("depth"), "shard_size")


def _split(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """For each cell of ``depth + STEP`` bits the shallowest shard around it that fits, or null if the cell itself is too large."""
    cells = rows.groupBy(F.substring("_bits", 1, depth + STEP).alias("_cell")).agg(
        F.sum("bytes").alias("_size"), F.count("*").alias("_rows"))
    levels = cells.select("_cell", "_size", "_rows", F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP))).alias("_depth"))
    sizes = levels.groupBy("_depth", F.substring("_cell", F.lit(1), F.col("_depth")).alias("_prefix")).agg(
        F.sum("_size").alias("_total"), F.sum("_rows").alias("_count"))
    fitting = sizes.where((F.col("_total") <= limit) | (F.col("_count") == 1) | (F.col("_depth") == DEPTH))
    around = levels.select("_cell", "_depth", F.substring("_cell", F.lit(1), F.col("_depth")).alias("_prefix")) \
        .join(fitting, ["_depth", "_prefix"], "left")
    return around.groupBy("_cell").agg(
        F.min_by("_prefix", F.when(F.col("_total").isNotNull(), F.col("_depth"))).alias("shard"),
        F.min_by("_total", F.when(F.col("_total").isNotNull(), F.col("_depth"))).alias("shard_size"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write ``docs`` to ``path`` with one folder for each shard; ``assigned`` comes from :func:`assign_shards` on the same rows.

    Copies of a row go to the shards that they were assigned to.  The folders
    are named ``shard=s<bits>``, or ``shard_=...`` if ``docs`` has a column ``shard``.
    """
    name = "shard"
    while name in docs.columns:
        name += "_"
    held, columns = renamed(docs)
    once = held.withColumn("row_key", content_key(held)).dropDuplicates(["row_key"])
    rows = once.join(assigned.select("row_key", F.concat(F.lit("s"), "shard").alias("_shard")), "row_key").select(*columns, F.col("_shard").alias(name))
    rows.repartition(name).write.partitionBy(name).parquet(path)
