import datetime
import json

import pandas as pd
import pytest

from furrow.plans import tables
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (tables.column_containment, tables.CUSTOMER_KEYS_IN_ORDERS_SQL),
    (tables.melt_by_key, tables.CUSTOMER_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), duckdb_frame(tables_dir, sql))


@pytest.fixture(scope="module")
def tables_dir(sf_small):
    return sf_small


def test_fill_missing_uses_modes(spark, sf_small):
    homes = duckdb_frame(sf_small, "SELECT * FROM homes")
    got = tables.fill_missing(spark, sf_small).toPandas().sort_values("id").reset_index(drop=True)
    for c in ["ms_zoning", "neighborhood", "bldg_type", "kitchen_qual", "sale_condition"]:
        vc = homes[c].dropna().value_counts()
        mode = sorted(vc[vc == vc.max()].index)[0]
        exp = homes[["id", c]].assign(**{c: homes[c].where(homes[c].notna(), mode)}).sort_values("id").reset_index(drop=True)
        assert list(got[c]) == list(exp[c])


def test_relative_window(spark, sf_small):
    ev = duckdb_frame(sf_small, "SELECT event_id, ts FROM events")
    now = ev.ts.max()
    lo, hi = now - datetime.timedelta(days=7), now + datetime.timedelta(hours=1)
    exp = set(ev[(ev.ts >= lo) & (ev.ts < hi)].event_id)
    assert set(r.event_id for r in tables.relative_time_filter(spark, sf_small).collect()) == exp


def test_join_key_discovery_finds_the_foreign_key(spark, sf_small):
    top = tables.join_key_discovery(spark, sf_small).first()
    assert (top.left_column, top.right_column, top.containment_pct) == ("o_custkey", "c_custkey", 100.0)


def test_preview_is_first_rows_in_key_order(spark, sf_small):
    rows = [r.json for r in tables.preview_result(spark, sf_small).collect()]
    keys = [int(json.loads(r)["o_orderkey"]) for r in rows]
    assert keys == sorted(duckdb_frame(sf_small, "SELECT o_orderkey FROM orders").o_orderkey)[:100]
