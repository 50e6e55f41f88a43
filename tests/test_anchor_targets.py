"""Detector training targets against a comparison of every box with every anchor."""

import math
import random

import numpy as np

from furrow.operators import anchor_targets

SCHEMA = ("ann_id long, source_id string, height long, width long, ymin float, xmin float, ymax float, xmax float, area float, "
          "label long, is_crowd long")


def plain_targets(rows):
    """Every box against all anchors of its image."""
    anchors = [(lv, r, c, 3 * i + j, (r + .5) * 2 ** lv, (c + .5) * 2 ** lv, 2 ** (lv + 2 + i / 3) / math.sqrt(q), 2 ** (lv + 2 + i / 3) * math.sqrt(q))
               for lv in range(3, 8) for r in range(640 >> lv) for c in range(640 >> lv) for i in range(3) for j, q in enumerate((1, 2, .5))]
    cy, cx, h, w = np.array([a[4:] for a in anchors]).T
    images, found = {}, {}
    for r in set(rows):
        if r.is_crowd == 1 or None in (r.ymin, r.xmin, r.ymax, r.xmax):
            continue
        s = min(640 / r.height, 640 / r.width)
        clip = lambda v, side: min(max(v * side * s, 0), side * s)
        y0, x0, y1, x1 = clip(r.ymin, r.height), clip(r.xmin, r.width), clip(r.ymax, r.height), clip(r.xmax, r.width)
        if y1 > y0 and x1 > x0:
            images.setdefault(r.source_id, []).append((r.ann_id, r.label, y0, x0, y1, x1))
    for source, boxes in images.items():
        boxes.sort()
        shared = [np.maximum(np.minimum(y1, cy + h / 2) - np.maximum(y0, cy - h / 2), 0) * np.maximum(np.minimum(x1, cx + w / 2) - np.maximum(x0, cx - w / 2), 0)
                  for _, _, y0, x0, y1, x1 in boxes]
        ious = np.array([np.round(s / ((b[4] - b[2]) * (b[5] - b[3]) + h * w - s), 6) for b, s in zip(boxes, shared)])
        owner = {int(a): int(ious[:, a].argmax()) for a in np.flatnonzero(ious.max(axis=0) >= 0.5)}
        for b in reversed(range(len(boxes))):
            owner[int(ious[b].argmax())] = b
        for a, b in owner.items():
            ann, label, y0, x0, y1, x1 = boxes[b]
            found[(source, *anchors[a][:4])] = (ann, label, ((y0 + y1) / 2 - cy[a]) / h[a], ((x0 + x1) / 2 - cx[a]) / w[a],
                                                math.log((y1 - y0) / h[a]), math.log((x1 - x0) / w[a]))
    return found


def check(annotations, targets):
    expected, got = plain_targets(annotations.collect()), targets.collect()
    assert len(got) == len(expected)
    for r in got:
        key, value = tuple(r)[:5], tuple(r)[5:]
        assert expected[key][:2] == value[:2] and np.allclose(expected[key][2:], value[2:])


def test_odd_boxes(spark):
    rng = random.Random(4)
    rows = [(1, "a", 480, 640, 0.1, 0.1, 0.5, 0.5, 0.0, 1, 0), (1, "a", 480, 640, 0.1, 0.1, 0.5, 0.5, 0.0, 1, 0), (2, "a", 480, 640, 0.1, 0.1, 0.5, 0.5, 0.0, 2, None),
            (3, "a", 480, 640, None, 0.1, 0.5, 0.5, 0.0, 1, 0), (4, "a", 480, 640, 0.5, 0.5, 0.5, 0.9, 0.0, 1, 0), (5, "a", 480, 640, -1.0, -1.0, 2.0, 2.0, 0.0, 1, 0),
            (6, "b", 100, 900, 0.3, 0.3, 0.3001, 0.3001, 0.0, None, 0), (7, "b", 100, 900, 0.0, 0.0, 1.0, 1.0, 0.0, 1, 1), (8, None, 50, 50, 0.0, 0.0, 1.0, 1.0, 0.0, 1, 0)]
    for i in range(9, 40):
        y, x = rng.random() * 0.8, rng.random() * 0.8
        rows.append((i, "c", 600, 500, y, x, y + rng.random() * 0.4, x + rng.random() * 0.4, 0.0, 1, 0))
    table = spark.createDataFrame(rows, SCHEMA)
    check(table, anchor_targets.training_targets(anchor_targets.boxes_in_pixels(table)))
    assert anchor_targets.training_targets(anchor_targets.boxes_in_pixels(table.limit(0))).count() == 0
