"""House-table reports checked against plain pandas computations."""

import math

import numpy as np
import pandas as pd
import pytest

from furrow.plans import housing
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.fixture(scope="module")
def homes(sf_small):
    return duckdb_frame(sf_small, "SELECT * FROM homes")


@pytest.fixture(scope="module")
def numeric(homes):
    return [c for c in homes.columns if str(homes[c].dtype) in ("int32", "int64", "Int32", "Int64", "float64")
            or c in ("ms_sub_class",)]


def test_na_columns(spark, sf_small, homes):
    n = len(homes)
    rows = []
    for c in homes.columns:
        s = homes[c]
        miss = s.isna() | (s.astype(object) == "")
        rows.append((c, int(miss.sum()), 100.0 * miss.sum() / n, bool(100.0 * miss.sum() / n >= 50)))
    exp = pd.DataFrame(rows, columns=["column_name", "missing_count", "missing_pct", "flagged"])
    assert_same_rows(housing.na_columns(spark, sf_small), exp)


def test_constant_columns(spark, sf_small, homes):
    n = len(homes)
    rows = []
    for c in homes.columns:
        top = homes[c].astype(object).where(homes[c].notna(), None).value_counts(dropna=False).iloc[0]
        rows.append((c, 100.0 * top / n, bool(100.0 * top / n >= 95)))
    exp = pd.DataFrame(rows, columns=["column_name", "top_share", "flagged"])
    assert_same_rows(housing.constant_columns(spark, sf_small), exp)


def test_saturated_columns(spark, sf_small, homes):
    df = housing.saturated_columns(spark, sf_small)
    n = len(homes)
    rows = []
    for c in [r.column_name for r in df.select("column_name").collect()]:
        s = homes[c].dropna()
        mn = 100.0 * (s == s.min()).sum() / n if len(s) else 0.0
        mx = 100.0 * (s == s.max()).sum() / n if len(s) else 0.0
        rows.append((c, mn, mx, bool(mn >= 90 or mx >= 90)))
    exp = pd.DataFrame(rows, columns=["column_name", "min_share", "max_share", "flagged"])
    assert_same_rows(df, exp)
    assert df.count() == len([c for c in homes.columns if homes[c].dtype.kind in "iuf"]) + 0


def test_near_zero_variance(spark, sf_small, homes):
    df = housing.near_zero_variance(spark, sf_small)
    n = len(homes)
    num = {f.name for f in spark.read.parquet(sf_small + "/homes.parquet").schema.fields
           if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "byte")}
    rows = []
    for c in homes.columns:
        s = homes[c]
        if c not in num or s.isna().any():
            rows.append((c, None, None, "", False))
            continue
        vc = s.value_counts()
        ratio = vc.iloc[0] / vc.iloc[1] if len(vc) > 1 else None
        uniq = len(vc) / n
        rule = "single" if len(vc) == 1 else "frequency" if ratio is not None and ratio >= 19 else "unique" if uniq >= 0.1 else ""
        rows.append((c, ratio, uniq, rule, rule != ""))
    exp = pd.DataFrame(rows, columns=["column_name", "freq_ratio", "unique_ratio", "rule", "flagged"])
    assert_same_rows(df, exp)


def test_na_rows(spark, sf_small, homes):
    miss = (homes.isna() | (homes.astype(object) == "")).sum(axis=1)
    keep = miss / len(homes.columns) < 0.10
    exp = pd.DataFrame({"id": homes.id[keep], "n_missing": miss[keep].astype(int)})
    assert_same_rows(housing.na_rows(spark, sf_small), exp)


def test_missing_numeric_columns(spark, sf_small, homes):
    num = [f.name for f in spark.read.parquet(sf_small + "/homes.parquet").schema.fields
           if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "byte", "decimal")]
    rows = [("homes." + c, int(homes[c].isna().sum())) for c in num if homes[c].isna().any()]
    exp = pd.DataFrame(rows, columns=["qualified_name", "null_count"])
    assert_same_rows(housing.missing_numeric_columns(spark, sf_small), exp)


def test_dataset_info(spark, sf_small, homes):
    df = housing.dataset_info(spark, sf_small).toPandas()
    n = len(homes)
    dup = n - len(homes.astype(str).drop_duplicates())
    nulls = int(homes.isna().sum().sum())
    assert list(df.column_name) == list(homes.columns)
    assert set(df.n_rows) == {n} and set(df.dup_rows) == {dup} and set(df.null_cells) == {nulls}
    assert math.isclose(df.null_pct[0], 100.0 * nulls / (n * len(homes.columns)))
    assert df.column_type[0] == "bigint" and "string" in set(df.column_type) and "int" in set(df.column_type)


def test_profile_categorical(spark, sf_small, homes):
    rows = []
    for c in homes.columns:
        if homes[c].dtype != object:
            continue
        vc = homes[c].dropna().value_counts().reset_index()
        vc.columns = ["value", "count"]
        vc = vc.sort_values(["count", "value"], ascending=[False, True]).head(10)
        for i, r in enumerate(vc.itertuples(index=False), start=1):
            rows.append((c, i, r.value, int(r.count)))
    exp = pd.DataFrame(rows, columns=["column_name", "rank", "value", "count"])
    assert_same_rows(housing.profile_categorical(spark, sf_small), exp)


def test_profile_numeric(spark, sf_small, homes):
    df = housing.profile_numeric(spark, sf_small)
    names = [r.column_name for r in df.select("column_name").collect()]
    rows = []
    for c in names:
        s = homes[c].dropna().astype(float)
        n = len(s)
        q1, med, q3 = (np.quantile(s, [0.25, 0.5, 0.75]) if n else (None, None, None))
        std = s.std(ddof=1) if n > 1 else None
        rows.append(dict(column_name=c, n=n, n_distinct=s.nunique(), n_missing=int(homes[c].isna().sum()),
                         n_zero=int((s == 0).sum()), mean=s.mean() if n else None, std=std,
                         variance=s.var(ddof=1) if n > 1 else None, sum=s.sum() if n else None,
                         min=s.min() if n else None, max=s.max() if n else None, q1=q1, median=med, q3=q3,
                         iqr=(q3 - q1) if n else None, cv=(std / s.mean()) if n > 1 and s.mean() != 0 else None,
                         skewness=s.skew() if n > 2 and std else None, kurtosis=s.kurt() if n > 3 and std else None))
    exp = pd.DataFrame(rows)
    assert_same_rows(df, exp[df.columns], digits=4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairwise_correlations_match_sql(spark, folder):
    from tests.conftest import data_root
    import os

    d = os.path.join(data_root(), folder)
    from tests.oracle import assert_same_rows
    assert_same_rows(housing.correlation_pairwise(spark, d), duckdb_frame(d, housing.PAIRWISE_HOUSE_CORRELATIONS_SQL))
