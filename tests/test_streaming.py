"""The streaming request jobs equal their batch counterparts, also across a restart."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from furrow.plans import requests as request_jobs
from tests.oracle import assert_same_rows


def test_stream_parsing_resumes_without_loss_or_duplicates(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts, arriving = os.path.join(work, "parts"), os.path.join(work, "arriving")
    requests = spark.read.parquet(os.path.join(sf_small, "score_requests.parquet"))
    # the logged requests cut into files that arrive in received_at order, late ones included
    requests.repartitionByRange(6, "received_at").write.parquet(parts)
    files = sorted(glob.glob(os.path.join(parts, "part-*.parquet")))
    os.makedirs(arriving)
    out_root = os.path.join(work, "out")
    for f in files[:3]:
        shutil.copy(f, arriving)
    first = request_jobs.request_stream_parsing(spark, arriving, out_root=out_root, pattern="*.parquet").count()
    for f in files[3:]:
        shutil.copy(f, arriving)
    final = request_jobs.request_stream_parsing(spark, arriving, out_root=out_root, pattern="*.parquet")
    batch = request_jobs.requests_to_rows(spark, sf_small)
    assert first < final.count()
    assert_same_rows(final, batch.distinct().toPandas())
    rejects = spark.read.parquet(os.path.join(out_root, "rejects")).drop("batch").distinct()
    _, batch_rejects = request_jobs.house_request_rows(requests)
    assert rejects.count() == batch_rejects.count()


def test_stream_scoring_equals_batch(spark, sf_small):
    stream = request_jobs.request_stream_scoring(spark, sf_small)
    batch = request_jobs.request_batch_scoring(spark, sf_small)
    cols = ["request_id", "model_name", "row_no", "model_version", "predicted_label", "reject_reason"]
    assert_same_rows(stream.select(*cols, F.round("prediction", 6).alias("p")),
                     batch.select(*cols, F.round("prediction", 6).alias("p")).distinct().toPandas())


def _as_folder_table(spark, tables, name, to):
    """The table ``name`` as a folder of several files, as Spark writes it; other tables stay as they are."""
    for table in os.listdir(tables):
        if table != f"{name}.parquet":
            os.symlink(os.path.join(tables, table), os.path.join(to, table))
    spark.read.parquet(os.path.join(tables, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(to, f"{name}.parquet"))
    return to


def test_stream_parsing_reads_a_table_that_is_a_folder(spark, sf_small, tmp_path):
    folder = _as_folder_table(spark, sf_small, "score_requests", str(tmp_path))
    batch = request_jobs.requests_to_rows(spark, sf_small).distinct()
    assert_same_rows(request_jobs.request_stream_parsing(spark, folder), batch.toPandas())


def test_stream_scoring_reads_a_table_that_is_a_folder(spark, sf_small, tmp_path):
    folder = _as_folder_table(spark, sf_small, "score_requests", str(tmp_path))
    n_requests = spark.read.parquet(os.path.join(sf_small, "score_requests.parquet")).select("request_id").distinct().count()
    assert 0 < request_jobs.request_stream_scoring(spark, folder).select("request_id").distinct().count() <= n_requests
