"""Scores of users and items that are spread over many blocks and tasks."""

from pyspark.sql import functions as F

from furrow.operators.recommend import block_counts, recommend_top_k


def test_blocks_of_both_sides_meet_in_many_tasks(spark):
    users = spark.range(40).select(F.col("id").alias("u"), F.array(F.lit(1.0), F.lit(0.0)).alias("v"), F.array(F.lit("i7"), F.lit("none")).alias("known"))
    items = spark.range(1000).select(F.concat(F.lit("i"), "id").alias("i"), F.array(-F.floor(F.col("id") / 2).cast("double"), F.lit(1.0)).alias("v"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small shuffles are joined into one task
    try:
        rows = recommend_top_k(users, items, 8, "u", "i", "v", exclude_same_id=False, block_size=11, known="known").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(rows) == 40 * 8
    best = [(r["rank"], r["i"], r["score"]) for r in sorted(rows) if r["u"] == 3]
    assert best == [(1, "i0", 0.0), (2, "i1", 0.0), (3, "i2", -1.0), (4, "i3", -1.0), (5, "i4", -2.0), (6, "i5", -2.0), (7, "i6", -3.0), (8, "i8", -4.0)]


def test_vectors_are_sent_to_few_blocks_however_many_there_are():
    for n in (1, 1_000, 50_000, 500_000, 3_000_000):
        users, items = block_counts(n, n, cores=12)
        assert users + items <= 25 and n / users <= 262_144 and n / items <= 262_144
    users, items = block_counts(500_000, 27_000, cores=12)
    assert users * items >= 24 and 500_000 * items + 27_000 * users <= 1_500_000
