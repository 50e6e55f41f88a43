"""Jobs over the ad-impression (click) log: encoding, sampling, shards and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import encoding, evaluation, models, sampling, scaling, selection
from furrow.functions.hashing import keyed_text, md5_unit
from furrow.operators.export import to_request_lines, write_json_lines
from furrow.operators.shards import write_shards as write_shard_files
from furrow.plans.requests import fit_click_model
from furrow.session import saved, scratch_path
from furrow.sources.tables import read_table

INT_FEATURES = [f"int_feature_{i}" for i in range(1, 14)]
CAT_FEATURES = [f"cat_feature_{i}" for i in range(14, 40)]


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_impressions")


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three click counts in left-closed buckets on the geometric boundaries (null as -1)."""
    cols = INT_FEATURES[:3]
    df = _clicks(spark, data_dir)
    return df.select("impression_id", *[encoding.bucketize(F.col(c)).alias(c) for c in cols])


GEOMETRIC_BUCKETS_SQL = """
WITH b AS (SELECT list_transform(range(40), lambda j: pow(1.5, j) - 0.51) AS bounds)
SELECT impression_id,
  len(list_filter(bounds, lambda x: x <= coalesce(int_feature_1, -1)))::INT AS int_feature_1,
  len(list_filter(bounds, lambda x: x <= coalesce(int_feature_2, -1)))::INT AS int_feature_2,
  len(list_filter(bounds, lambda x: x <= coalesce(int_feature_3, -1)))::INT AS int_feature_3
FROM ad_impressions, b
"""


def bucketize_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click count in buckets bounded by its own distinct percentiles."""
    df = _clicks(spark, data_dir)
    buckets = encoding.percentile_buckets(df, INT_FEATURES)
    return df.select("impression_id", *[bucket.alias(c) for c, bucket in buckets.items()])


def _percentile_buckets_sql() -> str:
    bounds = ", ".join(
        f"(SELECT coalesce(list(DISTINCT 100 * v[1 + (p * (n - 1)) // 100] + (p * (n - 1)) % 100 * "
        f"(v[least(n, 2 + (p * (n - 1)) // 100)] - v[1 + (p * (n - 1)) // 100])), []) "
        f"FROM (SELECT list({c} ORDER BY {c}) v, count(*) n FROM ad_impressions WHERE {c} IS NOT NULL), range(100) r(p) WHERE n > 0) AS b_{c}"
        for c in INT_FEATURES)
    cells = ", ".join(f"len(list_filter(b_{c}, lambda x: x <= 100 * coalesce({c}, 0)))::INT AS {c}" for c in INT_FEATURES)
    return f"WITH b AS (SELECT {bounds}) SELECT impression_id, {cells} FROM ad_impressions, b"


CLICK_PERCENTILE_BUCKETS_SQL = _percentile_buckets_sql()


def export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions rendered as JSON scoring requests keyed by impression id, label left out."""
    df = _clicks(spark, data_dir)
    return to_request_lines(df, "impression_id", INT_FEATURES + CAT_FEATURES).select("impression_id", "request")


def frequency_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of one categorical feature: values seen at least 15 times, ids by falling count."""
    return encoding.fit_frequency_vocabulary(_clicks(spark, data_dir), ["cat_feature_16"], min_count=15)


CATEGORY_VOCABULARY_SQL = """
SELECT token, (row_number() OVER (ORDER BY count DESC, token) - 1)::BIGINT AS id, count
FROM (SELECT cat_feature_16 AS token, count(*) AS count FROM ad_impressions GROUP BY 1 HAVING count(*) >= 15)
"""


def sample_cell_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rows in id order that fit a 400,000-cell budget."""
    kept = sampling.sample_cell_budget(_clicks(spark, data_dir), "limit", 400_000, order_col="impression_id")
    return kept.select("impression_id", "clicked")


CELL_BUDGET_ROWS_SQL = """
SELECT impression_id, clicked FROM ad_impressions ORDER BY impression_id
LIMIT (400000 // (SELECT count(*) FROM information_schema.columns WHERE table_name = 'ad_impressions'))
"""


def sample_stratified_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20 percent sample of each click class, without replacement."""
    df = _clicks(spark, data_dir)
    kept = sampling.sample_stratified_ratio(df, "clicked", 0.2, F.col("impression_id"), seed=0)
    return kept.select("impression_id", "clicked")


def sample_systematic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every k-th impression in id order from a seeded start, 1000 rows."""
    kept = sampling.sample_systematic(_clicks(spark, data_dir), "impression_id", count=1000, seed=7)
    return kept.select("impression_id", "position")


SYSTEMATIC_SAMPLE_SQL = """
WITH n AS (SELECT count(*) AS n FROM ad_impressions),
     p AS (SELECT impression_id, row_number() OVER (ORDER BY impression_id) - 1 AS position FROM ad_impressions),
     k AS (SELECT n, n // 1000 AS k,
                  floor((('0x' || substr(md5('7:start'), 1, 8))::BIGINT / 4294967296.0) * (n // 1000)) AS start FROM n)
SELECT impression_id, position::BIGINT AS position FROM p, k
WHERE 1000 >= n OR (position >= start AND (position - start) % k = 0 AND position - start < k * 1000)
"""


def scale_max_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three click counts divided by their largest absolute value."""
    cols = INT_FEATURES[:3]
    df = _clicks(spark, data_dir)
    return scaling.fit_max_abs(df, cols, digits=3).transform(df).select("impression_id", *cols)


MAX_ABS_SCALED_COUNTS_SQL = """
WITH m AS (SELECT max(abs(int_feature_1)) a, max(abs(int_feature_2)) b, max(abs(int_feature_3)) c FROM ad_impressions)
SELECT impression_id,
  round(CASE WHEN a = 0 THEN CASE WHEN int_feature_1 IS NOT NULL THEN 0 END ELSE int_feature_1 / a END, 3)::DOUBLE int_feature_1,
  round(CASE WHEN b = 0 THEN CASE WHEN int_feature_2 IS NOT NULL THEN 0 END ELSE int_feature_2 / b END, 3)::DOUBLE int_feature_2,
  round(CASE WHEN c = 0 THEN CASE WHEN int_feature_3 IS NOT NULL THEN 0 END ELSE int_feature_3 / c END, 3)::DOUBLE int_feature_3
FROM ad_impressions, m
"""


def hash_and_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical features hashed into 1,000 buckets and every pair crossed into 10,000."""
    df = _clicks(spark, data_dir)
    hashed = encoding.hash_features(df, CAT_FEATURES, buckets=1000, cross_buckets=10_000, all_pairs=True)
    cross_cols = [c for c in hashed.columns if "_x_" in c]
    return hashed.select(
        "impression_id",
        F.array(*[F.col(f"{c}_hash") for c in CAT_FEATURES]).alias("hashed"),
        F.array(*[F.col(c) for c in cross_cols]).alias("crossed"),
    )


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked impressions up-sampled to the number of unclicked ones."""
    df = _clicks(spark, data_dir)
    out = sampling.rebalance_classes(df, "clicked", 1, 0, "up", seed=0, key=F.col("impression_id"))
    return out.select("impression_id", "clicked")


def write_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed, vocabulary-mapped examples globally shuffled into 8 Parquet shards; returns them read back."""
    df = _clicks(spark, data_dir)
    examples = df.select("impression_id", "clicked", *[encoding.bucketize(F.col(c)).alias(c) for c in INT_FEATURES],
                         *CAT_FEATURES)
    path = scratch_path(spark, "click-shards")
    write_shard_files(examples, path, num_shards=8, key=F.col("impression_id"), seed=0)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- selection and models

def select_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five categorical click features with the smallest chi-square p-value against the label."""
    return selection.select_chi_square(_clicks(spark, data_dir), CAT_FEATURES, "clicked", 5)


def select_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five click features with the highest random-forest importance (20 trees, depth 5).

    All counts and categories compete; categories are ordered by their click rate.
    """
    features = INT_FEATURES + CAT_FEATURES
    rated = encoding.category_rates(_clicks(spark, data_dir).select("clicked", *features), CAT_FEATURES, "clicked")
    imp = models.tree_importances(saved(rated, "click-rates"), features, "clicked", num_trees=20, max_depth=5, seed=0)
    ranked = sorted(imp, key=lambda t: (-t[1], features.index(t[0])))
    rows = [(name, value, i + 1, i < 5) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int, selected boolean")


def _linear_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Bucketed counts, categories and three crosses as text columns for hashing."""
    buckets = {f"{c}_b": encoding.bucketize(F.col(c)).cast("string") for c in INT_FEATURES}
    crosses = {"cross_a": F.concat_ws("_", "cat_feature_14", "cat_feature_15"),
               "cross_b": F.concat_ws("_", "cat_feature_16", "cat_feature_17"),
               "cross_c": F.concat_ws("_", "int_feature_1_b", "cat_feature_18")}
    out = df.withColumns(buckets).withColumns(crosses).withColumn("label", F.col("clicked").cast("double"))
    return out, list(buckets) + CAT_FEATURES + list(crosses)


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic click model on bucketed, categorical and crossed features; held-out accuracy and AUC."""
    data, cols = _linear_features(_clicks(spark, data_dir))
    train, test = models.hash_split(data, "impression_id", 0.2, seed=0)
    model = models.fit_hashed_logistic(train, cols, reg=0.01)
    m = models.binary_metrics(model.transform(test))
    return spark.createDataFrame([(train.count(), test.count(), m["accuracy"], m["auc"])],
                                 "n_train bigint, n_test bigint, accuracy double, auc double")


def quantile_bucketed_counts(df: DataFrame) -> DataFrame:
    """Each click count replaced by its bucket among the distinct percentiles 0..99 of the column."""
    from furrow.functions.columns import count_below
    from furrow.functions.quantiles import quantile_columns

    qs = quantile_columns(df, INT_FEATURES, [i / 100 for i in range(100)]).collect()
    bounds = {c: sorted({r["q"] for r in qs if r["column_name"] == c}) for c in INT_FEATURES}
    return df.withColumns({c: count_below(F.coalesce(F.col(c).cast("double"), F.lit(-1.0)), bounds[c], inclusive=True)
                           .cast("double") for c in INT_FEATURES})


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 trees, depth 6, rate 0.1) on quantile-bucketed click counts; held-out metrics."""
    data = quantile_bucketed_counts(_clicks(spark, data_dir)).withColumn("label", F.col("clicked").cast("double"))
    train, test = models.hash_split(data.select("impression_id", "label", *INT_FEATURES), "impression_id", 0.2, seed=0)
    n_train, n_test = train.count(), test.count()
    # Boosting passes over the training rows several times per tree: keep them, and deal many rows from few files to all cores.
    train, test = models.spread_rows(train, n_train).persist(), test.persist()
    model = models.fit_boosted_trees(train, INT_FEATURES, n_trees=100, max_depth=6, learning_rate=0.1)
    m = models.binary_metrics(model.transform(test))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame([(n_train, n_test, m["accuracy"], m["auc"])],
                                 "n_train bigint, n_test bigint, accuracy double, auc double")


def tune_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularization on a log range and elastic-net mix on a linear range, best by validation AUC."""
    from pyspark.ml.feature import FeatureHasher

    data, cols = _linear_features(_clicks(spark, data_dir))
    hashed = FeatureHasher(inputCols=cols, categoricalCols=cols, outputCol="features", numFeatures=1 << 16).transform(data)
    _, rows = models.tune_logistic(hashed, "features", models.log_range(1e-4, 1e-1, 4), models.linear_range(0.0, 1.0, 3))
    best = max(range(len(rows)), key=lambda i: rows[i][2])
    out = [(r[0], r[1], r[2], i == best) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, "reg_param double, elastic_net double, validation_auc double, best boolean")


def click_feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click preparation job: defaults applied, per-feature vocabularies (15+ occurrences) fitted on
    the training part, all rows transformed, written as shuffled shards and the eval part as scoring
    requests; returns the written shards read back."""
    df = _clicks(spark, data_dir)
    defaulted = df.withColumns({c: F.coalesce(F.col(c), F.lit(-1)) for c in INT_FEATURES}) \
        .withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in CAT_FEATURES})
    keyed = defaulted.withColumn("part", F.when(md5_unit(keyed_text(0, F.col("impression_id"))) < 0.1, "eval")
                                 .otherwise("train"))
    vocab = encoding.fit_vocabularies(keyed.where(F.col("part") == "train"), CAT_FEATURES, min_count=15)
    transformed = encoding.apply_vocabularies(keyed, "impression_id", CAT_FEATURES, vocab, unknown=-1)
    root = scratch_path(spark, "click-preparation")
    write_shard_files(transformed, f"{root}/examples", num_shards=8, key=F.col("impression_id"), seed=0)
    requests = to_request_lines(transformed.where(F.col("part") == "eval"), "impression_id", INT_FEATURES + CAT_FEATURES)
    write_json_lines(requests, f"{root}/requests")
    return spark.read.parquet(f"{root}/examples")


def eval_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy, log loss, and squared and absolute errors of a logistic click model's probabilities."""
    data = _clicks(spark, data_dir)
    train, test = models.hash_split(data, "impression_id", 0.2, seed=0)
    scored = fit_click_model(train).transform(models.numeric_double(test, INT_FEATURES))
    return evaluation.basic_metrics(scored.withColumn("weight", F.lit(1.0)), "clicked", "probability", "prediction", "weight")
