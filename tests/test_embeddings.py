from furrow.plans import embeddings
from tests.oracle import assert_same_rows, duckdb_frame


def test_recommend_top_k(spark, sf_small):
    assert_same_rows(embeddings.recommend_top_k(spark, sf_small),
                     duckdb_frame(sf_small, embeddings.TOP_DOT_PRODUCT_PARTNERS_SQL), digits=5)


def test_blocked_scoring_is_independent_of_block_size(spark, sf_small):
    from furrow.operators import recommend

    emb = spark.read.parquet(sf_small + "/embeddings.parquet")
    users = emb.select("vec_id", "embedding")
    items = emb.select(emb.vec_id.alias("item_id"), "embedding")
    small = recommend.recommend_top_k(users, items, 10, "vec_id", "item_id", "embedding", block_size=37)
    assert_same_rows(small, embeddings.recommend_top_k(spark, sf_small).toPandas(), digits=5)
