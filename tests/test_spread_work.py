"""Steps that make much work of few rows, or write large results, use many tasks."""

import glob

import pytest
from pyspark.sql import functions as F

from furrow.operators import sequences
from furrow.operators.shards import write_shards


def test_a_large_shard_is_written_by_several_tasks(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small shuffles are joined into one task
    try:
        write_shards(spark.range(4000), str(tmp_path / "out"), 2, F.col("id"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert all(len(glob.glob(str(tmp_path / f"out/shard={s}/part-*"))) > 1 for s in (0, 1))
    assert spark.read.parquet(str(tmp_path / "out")).select("id").distinct().count() == 4000


def test_narrow_ids_hold_the_highest_id(spark):
    for n_ids, kind in ((128, "tinyint"), (129, "smallint"), (32768, "smallint"), (32769, "int")):
        narrow = spark.createDataFrame([([0, n_ids - 1],)], "ids array<bigint>").select(sequences.narrow_ids("ids", n_ids).alias("ids"))
        assert narrow.schema["ids"].dataType.elementType.simpleString() == kind and narrow.first()["ids"] == [0, n_ids - 1]
