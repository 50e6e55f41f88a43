from furrow.plans import movies
from tests.oracle import assert_same_rows, duckdb_frame


def test_multi_hot(spark, sf_small):
    assert_same_rows(movies.multi_hot(spark, sf_small), duckdb_frame(sf_small, movies.GENRE_VECTORS_SQL))
