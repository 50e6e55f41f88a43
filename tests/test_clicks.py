import json
import math

import pytest

from furrow.plans import clicks
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (clicks.bucketize, clicks.GEOMETRIC_BUCKETS_SQL),
    (clicks.frequency_vocabulary, clicks.CATEGORY_VOCABULARY_SQL),
    (clicks.sample_cell_budget, clicks.CELL_BUDGET_ROWS_SQL),
    (clicks.sample_systematic, clicks.SYSTEMATIC_SAMPLE_SQL),
    (clicks.scale_max_abs, clicks.MAX_ABS_SCALED_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))


def test_export_requests_round_trip(spark, sf_small):
    got = {r["impression_id"]: json.loads(r["request"]) for r in clicks.export_requests(spark, sf_small).collect()}
    src = duckdb_frame(sf_small, "SELECT * FROM ad_impressions")
    assert len(got) == len(src)
    for rec in src.to_dict("records")[:200]:
        body = got[rec["impression_id"]]
        assert body["key"] == rec["impression_id"] and "clicked" not in body
        for c in clicks.INT_FEATURES + clicks.CAT_FEATURES:
            v = rec[c]
            missing = v is None or (isinstance(v, float) and math.isnan(v))
            assert (c not in body) if missing else body[c] == v


def test_stratified_ratio_within_bounds(spark, sf_small):
    kept = clicks.sample_stratified_ratio(spark, sf_small).toPandas()
    src = duckdb_frame(sf_small, "SELECT clicked, count(*) n FROM ad_impressions GROUP BY 1")
    assert kept.impression_id.is_unique
    for rec in src.to_dict("records"):
        n, k = rec["n"], (kept.clicked == rec["clicked"]).sum()
        assert abs(k - 0.2 * n) <= 4 * math.sqrt(0.2 * 0.8 * n) + 1


def test_rebalanced_classes_match(spark, sf_small):
    out = clicks.rebalance_classes(spark, sf_small).toPandas()
    counts = out.clicked.value_counts()
    assert abs(counts[1] - counts[0]) <= 4 * math.sqrt(counts[0]) + 1


def test_shards_keep_every_row(spark, sf_small):
    out = clicks.write_shards(spark, sf_small)
    assert out.count() == duckdb_frame(sf_small, "SELECT count(*) n FROM ad_impressions").n[0]
    assert out.select("shard").distinct().count() == 8


def test_stratified_exact_variants(spark, sf_small):
    from pyspark.sql import functions as F

    from furrow.operators import sampling

    homes = spark.read.parquet(sf_small + "/homes.parquet")
    sizes = {r[0]: r[1] for r in homes.groupBy("neighborhood").count().collect()}
    frac = {r[0]: r[1] for r in sampling.sample_stratified_exact(homes, "neighborhood", 0.3, seed=1)
            .groupBy("neighborhood").count().collect()}
    assert frac == {k: math.ceil(0.3 * n) for k, n in sizes.items()}
    rep = sampling.sample_stratified_exact(homes, "neighborhood", 7, seed=1, with_replacement=True)
    got = {r[0]: r[1] for r in rep.groupBy("neighborhood").count().collect()}
    assert got == {k: 7 for k in sizes}
    assert rep.join(homes.select("id").distinct(), "id", "left_anti").where(F.col("id").isNotNull()).count() == 0
