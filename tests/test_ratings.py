import pytest

from furrow.plans import ratings
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (ratings.filter_reindex, ratings.ACTIVE_USERS_REINDEXED_SQL),
    (ratings.leave_last_out, ratings.LATEST_RATING_HELD_OUT_SQL),
    (ratings.history_examples, ratings.TOP_RATED_HISTORIES_SQL),
    (ratings.split_by_key_hash, ratings.USER_HASH_SPLIT_SQL),
    (ratings.eval_hit_ndcg, ratings.HIT_RATE_NDCG_SQL),
    (ratings.eval_ranking, ratings.POPULARITY_RANKING_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))


def test_split_known_buckets(spark):
    from furrow.functions.hashing import md5_mod
    from pyspark.sql import functions as F

    df = spark.range(5).select((F.col("id") + 0).cast("string").alias("t"))
    assert [r[0] for r in df.select(md5_mod(F.col("t"), 100)).orderBy("t").collect()] == [50, 11, 12, 83, 0]
