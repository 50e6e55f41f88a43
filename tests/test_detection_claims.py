"""Which truth a detection gets: small cases worked out by hand."""

import numpy as np
import pyarrow as pa

from furrow.operators.detection_eval import CORNERS, IOU_THRESHOLDS, claims, evaluate_detections, match_groups


def at(overlaps, counts, crowd, threshold):
    found = claims(np.array(overlaps, float).reshape(len(overlaps), -1), np.array(counts, bool), np.array(crowd, bool))
    return found[IOU_THRESHOLDS.index(threshold)].tolist()


def test_a_truth_is_taken_once_and_a_crowd_any_number_of_times():
    assert at([[0.9], [0.8]], [True], [False], 0.5) == [0, -1]
    assert at([[0.9], [0.8]], [False], [True], 0.5) == [0, 0]


def test_counting_truths_come_before_larger_overlaps_and_the_last_of_equals_wins():
    assert at([[0.6, 0.9]], [True, False], [False, False], 0.5) == [0]
    assert at([[0.6, 0.9]], [True, False], [False, False], 0.75) == [1]
    assert at([[0.7, 0.7, 0.6], [0.7, 0.7, 0.6], [0.7, 0.7, 0.6]], [True] * 3, [False] * 3, 0.5) == [1, 0, 2]


def test_nothing_to_find():
    assert at([[0.4], [0.0]], [True], [False], 0.5) == [-1, -1]
    assert at([[], []], [], [], 0.5) == [-1, -1]


def test_a_detection_stays_one_row_for_all_settings():
    box = lambda *corners: dict(zip(CORNERS, corners))
    truths = [{**box(0.0, 0.0, 50.0, 50.0), "area": 2500.0, "is_crowd": 0.0}]
    dets = [{"falling": -0.9, "det_id": 7, **box(0.0, 0.0, 50.0, 50.0)}, {"falling": -0.8, "det_id": 8, **box(60.0, 60.0, 70.0, 70.0)}]
    batch = pa.RecordBatch.from_pylist([{"model_version": "m", "label": 1, "dets": dets, "truths": truths}, {"model_version": "m", "label": 2, "dets": dets[1:], "truths": []}],
                                       pa.schema({"model_version": pa.string(), "label": pa.int64(), "dets": pa.list_(pa.struct([(n, pa.int64() if n == "det_id" else pa.float64()) for n in dets[0]])),
                                                  "truths": pa.list_(pa.struct([(n, pa.float64()) for n in truths[0]]))}))
    (found,) = match_groups([batch])
    sizes = lambda *areas: sum(1 << area * 10 + threshold for area in areas for threshold in range(10))
    assert found.select(["label", "det_id", "place", "hits", "shown"]).to_pylist() == [
        {"label": 1, "det_id": 7, "place": 0, "hits": sizes(0, 2), "shown": sizes(0, 2)},
        {"label": 1, "det_id": 8, "place": 1, "hits": 0, "shown": sizes(0, 1)},
        {"label": 2, "det_id": 8, "place": 0, "hits": 0, "shown": sizes(0, 1)}]


def test_precision_counts_on_over_all_ranges_of_score(spark):
    # made-up boxes: one class on 600 images, every third detection misses
    n = 600
    truths = spark.range(n).selectExpr("id AS ann_id", "string(id) AS source_id", "100L AS height", "100L AS width", "0f AS ymin", "0f AS xmin", "0.5f AS ymax", "0.5f AS xmax",
                                       "2500f AS area", "1L AS label", "0L AS is_crowd")
    dets = spark.range(n).selectExpr("id AS det_id", "string(id) AS source_id", "'m' AS model_version", "IF(id % 3 = 0, 0.6f, 0f) AS ymin", "0f AS xmin",
                                     "IF(id % 3 = 0, 0.9f, 0.5f) AS ymax", "0.5f AS xmax", "1L AS label", "float(1 - (id + 1) / 1000) AS score")
    right, best = 0, [0.0] * 101
    for i in range(n):
        right += i % 3 != 0
        for k in range(right * 100 // n + 1):
            best[k] = max(best[k], right / (i + 1))
    row = evaluate_detections(dets, truths).first()
    assert abs(row.ap50 - sum(best) / 101) < 1e-9 and abs(row.ar100 - right / n) < 1e-9
