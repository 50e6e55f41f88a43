"""Properties of the negative samplers and the tag profile, checked against plain pandas."""

import pandas as pd

from furrow.plans import ratings
from tests.oracle import duckdb_frame


def _rated(sf_small):
    r = duckdb_frame(sf_small, "SELECT DISTINCT user_id, movie_id FROM ratings")
    return set(zip(r.user_id, r.movie_id)), r


def test_negatives_distinct(spark, sf_small):
    rated, r = _rated(sf_small)
    catalogue = set(duckdb_frame(sf_small, "SELECT movie_id FROM movies").movie_id)
    got = ratings.negatives_distinct(spark, sf_small).toPandas()
    assert not any((u, m) in rated for u, m in zip(got.user_id, got.movie_id))
    assert set(got.movie_id) <= catalogue
    assert not got.duplicated().any()
    counts = got.groupby("user_id").size()
    rated_in_cat = r[r.movie_id.isin(catalogue)].groupby("user_id").size()
    for u, c in rated_in_cat.items():
        assert counts.get(u, 0) == min(c, len(catalogue) - c)


def test_negatives_training(spark, sf_small):
    rated, r = _rated(sf_small)
    got = ratings.negatives_training(spark, sf_small).toPandas()
    assert not any((u, m) in rated for u, m in zip(got.user_id, got.movie_id))
    assert len(got) == len(r) * 4 * 2


def test_eval_candidates(spark, sf_small):
    rated, _ = _rated(sf_small)
    got = ratings.eval_candidates(spark, sf_small).toPandas()
    per_user = got.groupby("user_id").size()
    assert (per_user == 1000).all()
    pos = got[got.is_positive]
    assert pos.user_id.is_unique
    neg = got[~got.is_positive]
    assert not any((u, m) in rated for u, m in zip(neg.user_id, neg.movie_id))
    dup = neg.duplicated(["user_id", "movie_id"])
    assert (dup == neg.is_duplicate).all()


def test_history_tag_profile(spark, sf_small):
    ex = ratings.history_examples(spark, sf_small).toPandas()
    prof = ratings.history_tag_profile(spark, sf_small).toPandas()
    movies = duckdb_frame(sf_small, "SELECT movie_id, genres FROM movies")
    tags = {m: set(g.split("|")) for m, g in zip(movies.movie_id, movies.genres)}
    assert len(prof) == len(ex)
    sample = ex.sample(min(50, len(ex)), random_state=1)
    rows = {(r.user_id, r.movie_id, r.rating): r for r in prof.itertuples()}
    for e in sample.itertuples():
        got = rows[(e.user_id, e.movie_id, e.rating)]
        mine = ex[ex.user_id == e.user_id]
        counts, sums = {}, {}
        for m, rating in zip(mine.movie_id, mine.rating):
            for t in tags.get(m, ()):
                counts[t] = counts.get(t, 0) + 1
                sums[t] = sums.get(t, 0.0) + float(rating)
        for t in tags.get(e.movie_id, ()):
            counts[t] -= 1
            sums[t] -= float(e.rating)
        kept = sorted(t for t, c in counts.items() if c > 0)
        assert list(got.tags) == kept
        assert list(got.tag_counts) == [counts[t] for t in kept]
        for t, s in zip(kept, got.tag_scores):
            assert abs(s - sums[t] / (len(mine) - 1)) < 1e-6


def test_history_training_rows_match_the_examples(spark, sf_tiny):
    written = ratings.rating_history_examples(spark, sf_tiny)
    examples = ratings.history_examples(spark, sf_tiny)
    columns = ["user_id", "movie_id", "history"]
    assert written.select(columns).exceptAll(examples.select(columns)).isEmpty() and written.count() == examples.count()
