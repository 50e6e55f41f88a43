import json
import re

from furrow.plans import requests as request_jobs
from tests.oracle import assert_same_rows, duckdb_frame

import pandas as pd

FIELDS = [name for name, _ in request_jobs.HOUSE_REQUEST_FIELDS]
INTS = {name for name, t in request_jobs.HOUSE_REQUEST_FIELDS if t == "int"}


def _cell(v, is_int):
    if v is None:
        return None
    if not is_int:
        return v if isinstance(v, str) else json.dumps(v)
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+(\.0*)?\s*", v):
        return int(float(v))
    return None


def brute_force_rows(data_dir):
    src = duckdb_frame(data_dir, "SELECT DISTINCT * FROM score_requests WHERE model_name LIKE 'house-price%'")
    out, rejects = [], 0
    for rec in src.to_dict("records"):
        try:
            body = json.loads(rec["payload"])
        except ValueError:
            rejects += 1
            continue
        inst = body.get("instances") if isinstance(body, dict) else None
        if not isinstance(inst, list) or not all(isinstance(r, list) for r in inst):
            rejects += 1
            continue
        labels = body.get("labels") or []
        for i, row in enumerate(inst):
            vals = {}
            for f in FIELDS:
                pos = labels.index(f) if f in labels else -1
                v = row[pos] if 0 <= pos < len(row) else None
                vals[f] = _cell(v, f in INTS)
            out.append({"request_id": rec["request_id"], "model_name": rec["model_name"],
                        "received_at": rec["received_at"], "row_no": i, **vals})
    return pd.DataFrame(out), rejects


def test_requests_to_rows_matches_brute_force(spark, sf_small):
    got = request_jobs.requests_to_rows(spark, sf_small)
    expected, n_rejects = brute_force_rows(sf_small)
    assert_same_rows(got, expected[got.columns])
    _, rejects = request_jobs.house_request_rows(spark.read.parquet(sf_small + "/score_requests.parquet"))
    assert rejects.count() == n_rejects


def test_index_labels(spark, sf_small):
    from furrow.plans import housing

    got = housing.index_labels(spark, sf_small)
    homes = duckdb_frame(sf_small, "SELECT DISTINCT neighborhood FROM homes WHERE neighborhood IS NOT NULL")
    fitted = sorted(homes.neighborhood, key=lambda s: s.encode("utf-8"))
    ids = {v: i for i, v in enumerate(fitted)}
    rows, _ = brute_force_rows(sf_small)
    seen = set(rows.neighborhood.where(rows.neighborhood.notna(), None))
    exp = pd.DataFrame([(v, ids.get(v, len(fitted))) for v in seen], columns=["neighborhood", "label_id"])
    assert_same_rows(got, exp)


def test_malformed_requests_give_one_reject_each(spark):
    # request bodies made up for this test
    bodies = {"good": '{"labels": ["lot_area"], "instances": [[7], [8]]}', "text": '{"instances": "[[1,2]]"}',
              "tail": '{"instances": [[1]]} more', "two": '{"instances": [[1]]}, {"instances": [[1]]}',
              "inner": '{"instances": ["[1,2]"]}', "list": "[[1]]", "none": None, "blank": "", "absent": "{}"}
    requests = spark.createDataFrame(list(bodies.items()), "id string, payload string")
    rows, rejects = request_jobs.parse_row_major(requests, "payload", [("lot_area", "int")], ["id"])
    assert sorted((r.id, r.row_no, r.lot_area) for r in rows.collect()) == [("good", 0, 7), ("good", 1, 8)]
    assert sorted(r.id for r in rejects.collect()) == sorted(bodies.keys() - {"good"})
