"""Global numbering and running sums on tables where one key holds most rows."""

from pyspark.sql import functions as F

from furrow.functions.ordinal import _sorted, with_global_row_number, with_group_row_number, with_group_running_sum, with_prefix_sum


def rows(spark, n=4000):
    # Three quarters of the rows share the key 5; every 50th has none.
    return spark.range(n).select(F.when(F.col("id") % 50 == 0, None).when(F.col("id") % 4 > 0, 5).otherwise(F.col("id") % 9).alias("k"),
                                 ((F.col("id") * 7919) % n).alias("id"))


def test_numbers_follow_the_whole_order(spark):
    found = with_global_row_number(rows(spark), [F.col("k"), F.col("id")], "no").collect()
    expected = sorted(found, key=lambda r: (r.k is not None, r.k or 0, r.id))
    assert [r.no for r in expected] == list(range(4000))


def test_a_frequent_key_is_split(spark):
    sizes = [r["count"] for r in _sorted(rows(spark, 40_000), [F.col("k"), F.col("id")]).groupBy("_part").count().collect()]
    assert max(sizes) <= 2 * sum(sizes) / len(sizes)


def test_running_sums(spark):
    found = with_prefix_sum(rows(spark), [F.col("id")], F.col("id"), "sum").collect()
    assert all(r.sum == r.id * (r.id + 1) // 2 for r in found)
    assert with_prefix_sum(rows(spark).where("false"), [F.col("id")], F.col("id"), "sum").count() == 0


def test_numbers_and_sums_inside_groups(spark):
    numbered = with_group_row_number(rows(spark), ["k"], F.col("id") / 4000, [F.col("id")], "no")
    found = with_group_running_sum(numbered, ["k"], F.col("id") / 4000, [F.col("id")], F.lit(2), "sum").collect()
    groups = {}
    for r in sorted(found, key=lambda r: r.id):
        place = groups[r.k] = groups.get(r.k, -1) + 1
        assert (r.no, r.sum) == (place, 2 * place + 2)
