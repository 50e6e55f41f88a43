"""Jobs over explicit ratings: splits, histories, negatives, ranking evaluation and factor models."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import encoding, evaluation, recommend, sampling, scaling
from furrow.operators.shards import write_shards
from furrow.session import scratch_path
from furrow.sources.tables import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp"]


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def filter_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with 20+ ratings, with dense user and movie ids by first appearance in time."""
    out = recommend.filter_reindex(_ratings(spark, data_dir), min_ratings=20)
    return out.select(*RATING_COLUMNS, "user_idx", "movie_idx")


ACTIVE_USERS_REINDEXED_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings),
     k AS (SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY 1 HAVING count(*) >= 20)),
     o AS (SELECT *, row_number() OVER (ORDER BY timestamp, user_id, movie_id) AS pos FROM k),
     u AS (SELECT user_id, row_number() OVER (ORDER BY min(pos)) - 1 AS user_idx FROM o GROUP BY 1),
     m AS (SELECT movie_id, row_number() OVER (ORDER BY min(pos)) - 1 AS movie_idx FROM o GROUP BY 1)
SELECT user_id, movie_id, rating, timestamp, user_idx::BIGINT user_idx, movie_idx::BIGINT movie_idx
FROM k JOIN u USING (user_id) JOIN m USING (movie_id)
"""


def leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating held out for evaluation."""
    out = recommend.leave_last_out(_ratings(spark, data_dir))
    return out.select("user_id", "movie_id", "timestamp", "rating", "split")


LATEST_RATING_HELD_OUT_SQL = """
SELECT user_id, movie_id, timestamp, rating,
  CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, movie_id DESC) = 1
       THEN 'eval' ELSE 'train' END AS split
FROM (SELECT DISTINCT * FROM ratings)
"""


def history_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating, the user's other top-rated movies as history."""
    return recommend.history_examples(_ratings(spark, data_dir), min_rows=5, max_rows=200)


TOP_RATED_HISTORIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id DESC, timestamp DESC) AS pos,
                  count(*) OVER (PARTITION BY user_id) AS n FROM d),
     u AS (SELECT * FROM r WHERE n >= 5 AND pos <= 200)
SELECT a.user_id, a.movie_id, a.rating,
       coalesce(list(b.movie_id ORDER BY b.pos) FILTER (WHERE b.pos <> a.pos), []) AS history
FROM u a JOIN u b ON a.user_id = b.user_id
GROUP BY a.user_id, a.movie_id, a.rating, a.pos
"""


def split_by_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings assigned to train or eval by a seeded hash of the user id."""
    return sampling.split_by_key_hash(_ratings(spark, data_dir), "user_id", seed=0, percent_eval=10)


def _md5_mod_100_sql(text: str) -> str:
    acc = "0"
    for i in range(4):
        chunk = f"('0x' || substr(md5({text}), {1 + 8 * i}, 8))::BIGINT"
        acc = f"(({acc}) * 4294967296 + {chunk}) % 100"
    return acc


USER_HASH_SPLIT_SQL = f"""
SELECT user_id, movie_id, rating, timestamp, b::INT AS bucket, CASE WHEN b < 10 THEN 'eval' ELSE 'train' END AS split
FROM (SELECT *, {_md5_mod_100_sql("(user_id + 0)::VARCHAR")} AS b FROM ratings)
"""


def eval_hit_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate and NDCG at 10 of each user's held-out movie among popular unrated movies."""
    ratings = _ratings(spark, data_dir)
    held = recommend.leave_last_out(ratings).where(F.col("split") == "eval").select("user_id", "movie_id")
    return evaluation.popularity_hit_ndcg(ratings, held, top_movies=100, k=10)


HIT_RATE_NDCG_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings),
     held AS (SELECT user_id, movie_id FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, movie_id DESC) rn FROM d) WHERE rn = 1),
     pop AS (SELECT movie_id, count(DISTINCT user_id) AS s FROM ratings GROUP BY 1),
     top AS (SELECT movie_id, s FROM pop ORDER BY s DESC, movie_id LIMIT 100),
     r AS (SELECT h.user_id,
             (SELECT count(*) FROM top t WHERE t.s >= p.s
                AND NOT EXISTS (SELECT 1 FROM ratings x WHERE x.user_id = h.user_id AND x.movie_id = t.movie_id)) AS r
           FROM held h JOIN pop p ON p.movie_id = h.movie_id)
SELECT avg(CASE WHEN r < 10 THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(CASE WHEN r < 10 THEN ln(2) / ln(r + 2) ELSE 0.0 END) AS ndcg,
       count(*) AS n_users
FROM r
"""


def eval_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and MAP at 1, 5 and 10 of a popularity ranking against eval users' movies."""
    ratings = sampling.split_by_key_hash(_ratings(spark, data_dir), "user_id", seed=0, percent_eval=10)
    return evaluation.popularity_ranking_metrics(ratings, [1, 5, 10])


POPULARITY_RANKING_METRICS_SQL = f"""
WITH s AS (SELECT *, CASE WHEN {_md5_mod_100_sql("(user_id + 0)::VARCHAR")} < 10 THEN 'eval' ELSE 'train' END AS split
           FROM ratings),
     pop AS (SELECT movie_id, count(DISTINCT user_id) FILTER (WHERE split = 'train') AS c FROM s GROUP BY 1),
     ranked AS (SELECT movie_id, row_number() OVER (ORDER BY c DESC, movie_id) AS pos FROM pop),
     rel AS (SELECT DISTINCT user_id, movie_id FROM s WHERE split = 'eval'),
     nrel AS (SELECT user_id, count(*) AS n FROM rel GROUP BY 1),
     hits AS (SELECT rel.user_id, ranked.pos,
                     row_number() OVER (PARTITION BY rel.user_id ORDER BY ranked.pos) AS h
              FROM rel JOIN ranked USING (movie_id)),
     ks AS (SELECT unnest([1, 5, 10]) AS k),
     per AS (SELECT ks.k, nrel.user_id, nrel.n,
                    (SELECT count(*) FROM hits WHERE hits.user_id = nrel.user_id AND pos <= ks.k) AS nh,
                    (SELECT coalesce(sum(h / pos), 0) FROM hits WHERE hits.user_id = nrel.user_id AND pos <= ks.k) AS ap
             FROM ks, nrel)
SELECT k::INT AS k, avg(nh / k) AS precision, avg(nh / n) AS recall, avg(ap / least(k, n)) AS map
FROM per GROUP BY k
"""


# ---------------------------------------------------------------- open-ended preparation

def history_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history example, genre counts and scores of the history, leaving the target out."""
    examples = recommend.history_examples(_ratings(spark, data_dir))
    movies = read_table(spark, data_dir, "movies")
    return recommend.history_tag_profile(examples, movies)


def negatives_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, as many distinct unrated catalogue movies as the user rated, without replacement."""
    ratings = _ratings(spark, data_dir)
    catalogue = recommend.catalogue_positions(read_table(spark, data_dir, "movies"), "movie_id")
    return recommend.negatives_distinct(ratings, catalogue, ratio=1.0, seed=0)


def negatives_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four uniform unrated movies per positive rating for each of two epochs."""
    ratings = _ratings(spark, data_dir)
    catalogue = recommend.catalogue_positions(
        read_table(spark, data_dir, "movies").select("movie_id").unionByName(ratings.select("movie_id")), "movie_id")
    return recommend.negatives_training(ratings, catalogue, num_neg=4, epochs=2, seed=0)


def eval_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, 999 random unrated movies plus the held-out one, repeats flagged."""
    ratings = _ratings(spark, data_dir)
    catalogue = recommend.catalogue_positions(
        read_table(spark, data_dir, "movies").select("movie_id").unionByName(ratings.select("movie_id")), "movie_id")
    held = recommend.leave_last_out(ratings).where(F.col("split") == "eval").select("user_id", "movie_id")
    return recommend.eval_candidates(held, ratings, catalogue, num_neg=999, seed=0)


# ---------------------------------------------------------------- models and end-to-end preparation

def train_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternating least squares user and movie factors; each user's held-out latest rating predicted."""
    indexed = recommend.filter_reindex(_ratings(spark, data_dir), min_ratings=1)
    split = recommend.leave_last_out(indexed)
    train = split.where(F.col("split") == "train").persist()
    als = ALS(userCol="user_idx", itemCol="movie_idx", ratingCol="rating", rank=16, maxIter=10, regParam=0.1,
              coldStartStrategy="drop", seed=0)
    model = als.fit(train)
    held = split.where(F.col("split") == "eval")
    return model.transform(held).select("user_id", "movie_id", "rating", F.col("prediction").cast("double"))


def _catalogue(spark: SparkSession, data_dir: str, ratings: DataFrame) -> DataFrame:
    movies = read_table(spark, data_dir, "movies").select("movie_id")
    return recommend.catalogue_positions(movies.unionByName(ratings.select(F.col("movie_id").cast("string"))), "movie_id")


def recommender_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neural-recommender inputs: re-indexed active users, 4 negatives per positive for each of 2 epochs,
    and per user 999 unrated candidates plus the held-out movie (repeats flagged)."""
    ratings = _ratings(spark, data_dir)
    indexed = recommend.filter_reindex(ratings, min_ratings=20)
    split = recommend.leave_last_out(indexed)
    train = split.where(F.col("split") == "train")
    held = split.where(F.col("split") == "eval").select("user_id", "movie_id")
    catalogue = _catalogue(spark, data_dir, ratings)
    ids_u = indexed.select("user_id", "user_idx").distinct()
    ids_m = indexed.select("movie_id", "movie_idx").distinct()
    positives = train.select("user_id", "movie_id", F.lit(1).alias("label"),
                             F.explode(F.sequence(F.lit(0), F.lit(1))).alias("epoch"))
    negatives = recommend.negatives_training(train, catalogue, num_neg=4, epochs=2, seed=0) \
        .select("user_id", "movie_id", F.lit(0).alias("label"), "epoch")
    training = positives.unionByName(negatives).select(
        F.lit("train").alias("split"), F.col("epoch").cast("int"), "user_id", "movie_id", "label",
        F.lit(None).cast("int").alias("candidate_no"), F.lit(False).alias("is_duplicate"))
    cands = recommend.eval_candidates(held, indexed, catalogue, num_neg=999, seed=1).select(
        F.lit("eval").alias("split"), F.lit(None).cast("int").alias("epoch"), "user_id", "movie_id",
        F.col("is_positive").cast("int").alias("label"), F.col("candidate_no").cast("int"), "is_duplicate")
    both = training.unionByName(cands)
    # movies never rated by a kept user have no dense id; they keep -1
    return both.join(ids_u, "user_id").join(ids_m, "movie_id", "left") \
        .withColumn("movie_idx", F.coalesce("movie_idx", F.lit(-1))) \
        .select("split", "epoch", "user_idx", "movie_idx", "label", "candidate_no", "is_duplicate")


def rating_history_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user examples: hash split, top-rated histories, genre profiles, unrated negatives, a movie
    vocabulary and rating scale fitted on train, written as shuffled shards and read back."""
    ratings = sampling.split_by_key_hash(_ratings(spark, data_dir), "user_id", seed=0, percent_eval=10)
    movies = read_table(spark, data_dir, "movies")
    examples = recommend.history_examples(ratings.drop("bucket", "split"))
    profiles = recommend.history_tag_profile(examples, movies, keep=("history",))
    users = ratings.select("user_id", "split").distinct()
    catalogue = _catalogue(spark, data_dir, ratings)
    negatives = recommend.negatives_distinct(ratings, catalogue, ratio=1.0, seed=0) \
        .groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("negatives"))
    full = profiles.join(users, "user_id") \
        .join(negatives, "user_id", "left")
    train = full.where(F.col("split") == "train")
    vocab = encoding.fit_frequency_vocabulary(train, ["movie_id", "history"], min_count=1)
    scaler = scaling.fit_min_max(train, ["rating"], 0.0, 1.0, digits=None)
    with_ids = encoding.apply_vocabulary(scaler.transform(full), "movie_id", vocab, "movie_token")
    path = scratch_path(spark, "rating-examples")
    write_shards(with_ids, path, num_shards=4, key=F.concat_ws(":", "user_id", "movie_id", "rating"), seed=0)
    return spark.read.parquet(path)


VECTOR_SIZE = 16


def item_vectors(lines: DataFrame, dims: int = VECTOR_SIZE) -> DataFrame:
    """``(movie_id, bias, vector)`` from tab-separated lines; of an item's lines the last one counts, malformed ones do not."""
    parts = F.split("line", "\t", -1)
    numbers = F.slice(parts, 2, dims + 1)
    decimal = lambda x: x.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    valid = lines.where((F.size(parts) == dims + 2) & F.forall(numbers, decimal))
    last = valid.groupBy(parts[0].alias("movie_id")).agg(F.max_by(numbers.cast("array<double>"), "line_no").alias("_n"))
    return last.select("movie_id", F.col("_n")[0].alias("bias"), F.slice("_n", 2, dims).alias("vector"))


def history_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hundred unrated movies for every user, by the pooled vectors of the movies that the user rated."""
    files = read_table(spark, data_dir, "text_files")
    vectors = item_vectors(files.where(F.col("file_name").contains("/vectors/")))
    users = recommend.pooled_histories(_ratings(spark, data_dir).distinct(), vectors, VECTOR_SIZE)
    # The bias is one more element that every user weighs by 1.
    users = users.withColumn("vector", F.concat("vector", F.array(F.lit(1.0))))
    items = vectors.select("movie_id", F.concat("vector", F.array("bias")).alias("vector"))
    return recommend.recommend_top_k(users, items, 100, "user_id", "movie_id", "vector", exclude_same_id=False, known="rated")
