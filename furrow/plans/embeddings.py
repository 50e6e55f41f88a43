"""Jobs over embedding vectors: nearest-neighbour recommendations, projections and classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import models, recommend, scaling
from furrow.session import scratch_path
from furrow.sources.tables import read_table


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's ten highest dot-product partners among the other vectors."""
    emb = _embeddings(spark, data_dir)
    users = emb.select("vec_id", "embedding")
    items = emb.select(emb.vec_id.alias("item_id"), "embedding")
    return recommend.recommend_top_k(users, items, 10, "vec_id", "item_id", "embedding", exclude_same_id=True)


TOP_DOT_PRODUCT_PARTNERS_SQL = """
WITH s AS (SELECT u.vec_id, i.vec_id AS item_id, list_dot_product(u.embedding::DOUBLE[], i.embedding::DOUBLE[]) AS score
           FROM embeddings u JOIN embeddings i ON u.vec_id <> i.vec_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, item_id) AS rank FROM s
           WHERE score IS NOT NULL)
SELECT vec_id, rank::INT AS rank, item_id, score FROM r WHERE rank <= 10
"""


def _complete(emb: DataFrame) -> DataFrame:
    """Rows whose embedding is present and has no null element."""
    return emb.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = _complete(_embeddings(spark, data_dir)).where(F.col("label").isNotNull())
    return models.with_vector(emb, "embedding").withColumn("label", F.col("label").cast("double"))


def train_pca_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centring, PCA (16 components) and logistic regression on embeddings; accuracy and saved model."""
    train, test = models.hash_split(_labelled(spark, data_dir), "vec_id", 0.2, seed=0)
    model = models.fit_pca_logistic(train, k=16)
    path = scratch_path(spark, "pca-logistic-model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    acc = models.accuracy(reloaded.transform(test))
    return spark.createDataFrame([(train.count(), test.count(), acc, path)],
                                 "n_train bigint, n_test bigint, accuracy double, model_path string")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense classifier on embedding vectors with hidden layers 32, 16, 8; held-out accuracy."""
    data = _labelled(spark, data_dir)
    dims = data.select(F.max(F.size("embedding")).alias("d"), F.max("label").alias("c")).first()
    layers = models.layer_sizes(int(dims["d"]), int(dims["c"]) + 1, first=32, scale=0.5, n_hidden=3)
    train, test = models.hash_split(data, "vec_id", 0.2, seed=0)
    model = models.fit_mlp(train, layers)
    return spark.createDataFrame([(str(layers), train.count(), test.count(), models.accuracy(model.transform(test)))],
                                 "layers string, n_train bigint, n_test bigint, accuracy double")


def pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding with its first 8 uncentred principal components appended."""
    emb = _embeddings(spark, data_dir)
    complete = _complete(emb)
    projected = models.principal_components(models.with_vector(complete, "embedding"), 8).select("vec_id", "label", "pca")
    incomplete = emb.join(complete.select("vec_id"), "vec_id", "left_anti") \
        .select("vec_id", "label", F.lit(None).cast("array<double>").alias("pca"))
    return projected.unionByName(incomplete)


def embedding_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings pooled per label: the element-wise mean and the square-root-n weighted sum
    (sum of w·v over the square root of sum of w², unit weights)."""
    emb = _complete(_embeddings(spark, data_dir))
    cells = emb.select("label", F.posexplode("embedding").alias("dim", "x"))
    pooled = cells.groupBy("label", "dim").agg(F.avg("x").alias("_mean"), F.sum("x").alias("_sum"),
                                                F.count(F.lit(1)).alias("_n"))
    return pooled.groupBy("label").agg(
        F.array_sort(F.collect_list(F.struct("dim", "_mean", "_sum", "_n"))).alias("_d")).select(
        "label",
        F.transform("_d", lambda d: d["_mean"]).alias("mean"),
        F.transform("_d", lambda d: d["_sum"] / F.sqrt(d["_n"].cast("double"))).alias("sqrtn"))


def scale_array_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding element min-max scaled to [0, 1] by the minimum and maximum over all elements."""
    return scaling.scale_array_values(_embeddings(spark, data_dir).select("vec_id", "embedding"), "embedding")
