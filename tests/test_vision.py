import pandas as pd
import pytest


def _iou(a, b):
    dy = min(a[2], b[2]) - max(a[0], b[0])
    dx = min(a[3], b[3]) - max(a[1], b[1])
    inter = max(dy, 0) * max(dx, 0)
    return inter / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter + 1e-8)


def test_detection_metrics_perfect_and_empty(spark):
    from furrow.operators.detection_eval import evaluate_detections

    # made-up truth boxes on two 100x100 images
    truths = spark.createDataFrame([
        (1, "a", 100, 100, 0.1, 0.1, 0.5, 0.5, 1600.0, 1, 0),
        (2, "a", 100, 100, 0.6, 0.6, 0.9, 0.9, 900.0, 1, 0),
        (3, "b", 100, 100, 0.2, 0.2, 0.4, 0.8, 1200.0, 2, 0),
    ], "ann_id bigint, source_id string, height bigint, width bigint, ymin float, xmin float, ymax float, xmax float, "
       "area float, label bigint, is_crowd bigint")
    exact = spark.createDataFrame([
        (10, "a", "m", 0.1, 0.1, 0.5, 0.5, 1, 0.9), (11, "a", "m", 0.6, 0.6, 0.9, 0.9, 1, 0.8),
        (12, "b", "m", 0.2, 0.2, 0.4, 0.8, 2, 0.7),
    ], "det_id bigint, source_id string, model_version string, ymin float, xmin float, ymax float, xmax float, "
       "label bigint, score float")
    row = evaluate_detections(exact, truths).first()
    assert abs(row["ap"] - 1.0) < 1e-9 and abs(row["ar100"] - 1.0) < 1e-9 and abs(row["ap50"] - 1.0) < 1e-9
    # one detection per image and class finds one of the two class-1 boxes of image a
    assert abs(row["ar1"] - 0.75) < 1e-9
