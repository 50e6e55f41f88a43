"""Jobs over logged scoring requests."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import models
from furrow.plans.price_model import PRICE_NUMERIC, fit_price_model, price_features
from furrow.session import scratch_path
from furrow.sources.requests import HOUSE_REQUEST_FIELDS, parse_column_dicts, parse_row_major
from furrow.sources.tables import read_table
from furrow.streaming.requests import StreamPaths, read_stream_output, run_request_stream

REQUEST_KEYS = ["request_id", "model_name", "received_at"]


def house_request_rows(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct house-price requests parsed into typed instance rows and rejects."""
    house = requests.where(F.col("model_name").startswith("house-price")).distinct()
    return parse_row_major(house, "payload", HOUSE_REQUEST_FIELDS, REQUEST_KEYS)


def requests_to_rows(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """One typed row per instance of each valid house-price request; rejects are written with a reason."""
    rows, rejects = house_request_rows(read_table(spark, data_dir, "score_requests"))
    rejects.write.mode("overwrite").parquet(rejects_path or scratch_path(spark, "request-rejects"))
    return rows


CLICK_REQUEST_FIELDS = [(f"int_feature_{i}", "double") for i in range(1, 14)]
CLICK_LABELS = ["not clicked", "clicked"]
SCORED_SCHEMA_COLUMNS = ["request_id", "model_name", "received_at", "row_no", "model_version", "prediction",
                         "predicted_label", "reject_reason"]


def fit_click_model(clicks: DataFrame):
    """Logistic click model on the integer counts (median-imputed)."""
    numeric = [f for f, _ in CLICK_REQUEST_FIELDS]
    data = models.numeric_double(clicks, numeric).withColumn("label", F.col("clicked").cast("double"))
    stages = models.tabular_preparation(numeric, []) + [LogisticRegression(featuresCol="features", labelCol="label")]
    return Pipeline(stages=stages).fit(data)


def score_requests(requests: DataFrame, price_model, click_model) -> DataFrame:
    """Parse both request layouts, score each with its model, add versions, decode labels, keep rejects."""
    house_rows, house_rejects = house_request_rows(requests)
    clicks = requests.where(F.col("model_name") == "click-rate").distinct()
    click_rows, click_rejects = parse_column_dicts(clicks, "payload", CLICK_REQUEST_FIELDS, REQUEST_KEYS)

    def prepare_house(df: DataFrame) -> DataFrame:
        return models.numeric_double(price_features(df), PRICE_NUMERIC)

    house = models.score_table(house_rows, price_model, "price-gbt-1", preprocess=prepare_house) \
        .select(*REQUEST_KEYS, "row_no", "model_version", "prediction",
                F.lit(None).cast("string").alias("predicted_label"), F.lit(None).cast("string").alias("reject_reason"))
    click = models.score_table(click_rows, click_model, "click-logistic-1", labels=CLICK_LABELS) \
        .select(*REQUEST_KEYS, "row_no", "model_version", "prediction", "predicted_label",
                F.lit(None).cast("string").alias("reject_reason"))
    rejects = house_rejects.unionByName(click_rejects).select(
        *REQUEST_KEYS, F.lit(None).cast("int").alias("row_no"), F.lit(None).cast("string").alias("model_version"),
        F.lit(None).cast("double").alias("prediction"), F.lit(None).cast("string").alias("predicted_label"),
        F.col("reason").alias("reject_reason"))
    return house.unionByName(click).unionByName(rejects)


def request_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests scored in batch by the price and click models, with versions, labels and rejects."""
    price_model = fit_price_model(read_table(spark, data_dir, "homes"))
    click_model = fit_click_model(read_table(spark, data_dir, "ad_impressions"))
    return score_requests(read_table(spark, data_dir, "score_requests"), price_model, click_model)


# ---------------------------------------------------------------- streaming

def _stream_paths(spark: SparkSession, purpose: str, out_root: str | None) -> StreamPaths:
    root = out_root or scratch_path(spark, purpose)
    return StreamPaths(f"{root}/rows", f"{root}/rejects", f"{root}/checkpoint")


def parse_house_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    house = batch.where(F.col("model_name").startswith("house-price"))
    return parse_row_major(house, "payload", HOUSE_REQUEST_FIELDS, REQUEST_KEYS)


def request_stream_parsing(spark: SparkSession, data_dir: str, out_root: str | None = None,
                           pattern: str = "score_requests.parquet") -> DataFrame:
    """House-price requests parsed continuously from request files arriving in ``data_dir``; rows and
    rejects are two sinks, and a restart with the same ``out_root`` resumes from the checkpoint."""
    paths = _stream_paths(spark, "request-stream", out_root)
    run_request_stream(spark, data_dir, pattern, paths, parse_house_batch)
    return read_stream_output(spark, paths.rows)


def request_stream_scoring(spark: SparkSession, data_dir: str, out_root: str | None = None,
                           pattern: str = "score_requests.parquet") -> DataFrame:
    """Arriving requests scored continuously with models fitted once on the tables; equal to the batch scoring."""
    price_model = fit_price_model(read_table(spark, data_dir, "homes"))
    click_model = fit_click_model(read_table(spark, data_dir, "ad_impressions"))

    def score_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        scored = score_requests(batch, price_model, click_model)
        return scored.where(F.col("reject_reason").isNull()), scored.where(F.col("reject_reason").isNotNull())

    paths = _stream_paths(spark, "scoring-stream", out_root)
    run_request_stream(spark, data_dir, pattern, paths, score_batch)
    return read_stream_output(spark, paths.rows).unionByName(read_stream_output(spark, paths.rejects))
