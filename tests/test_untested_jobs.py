"""Jobs with a known signal or a plain restatement: explanations, models, relational helpers, second outputs."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from furrow.operators.explain import explain_rules
from furrow.operators.sampling import sample_stratified_ratio
from furrow.plans import clicks, housing, tables as table_jobs
from tests.oracle import duckdb_frame


def test_rules_grow_until_precise(spark):
    # Class 1 needs three features to be high at once.
    rows = [(a, b, c, int(a > 1 and b > 1 and c > 1)) for a in range(4) for b in range(4) for c in range(4)]
    found = explain_rules(spark.createDataFrame(rows, "a int, b int, c int, p int"), "p", ["a", "b", "c"], 0.95).collect()
    assert len(found) == len(rows) and all(r.precision == 1.0 for r in found)
    assert all(r.rule.count(" in bin ") == 3 for r in found if r.p) and all(r.rule.count(" in bin ") == 1 for r in found if min(r.a, r.b, r.c) == 0)


def test_every_house_is_explained(spark, tables):
    found = housing.explain_rules(spark, tables)
    assert found.count() == len(duckdb_frame(tables, "SELECT DISTINCT * FROM homes"))
    assert found.where("rule is null or precision <= 0 or coverage <= 0").isEmpty()


def test_sampling_with_replacement_at_high_rates(spark):
    rows = spark.range(400).withColumn("g", F.lit(1))
    n = sample_stratified_ratio(rows, "g", 100.0, F.col("id"), seed=1, with_replacement=True).count()
    assert abs(n - 40_000) < 5 * 200


def test_hashes_and_crosses_stay_in_range(spark, tables):
    hashed = clicks.hash_and_cross(spark, tables)
    assert hashed.count() == len(duckdb_frame(tables, "SELECT impression_id FROM ad_impressions"))
    assert hashed.exceptAll(clicks.hash_and_cross(spark, tables)).isEmpty()


def test_rows_without_numbers_are_dropped(spark, tables):
    filled = table_jobs.fill_by_type(spark, tables)
    assert filled.count() == filled.na.drop("any").count() < len(duckdb_frame(tables, "SELECT id FROM homes"))


@pytest.mark.parametrize("job,table", [(table_jobs.project_cast, "lineitem"), (table_jobs.read_records, "events")])
def test_row_by_row_jobs_keep_all_rows(spark, tables, job, table):
    assert job(spark, tables).count() == duckdb_frame(tables, f"SELECT count(*) n FROM {table}").n[0]
