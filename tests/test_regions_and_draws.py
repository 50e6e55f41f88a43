"""Region proposals against a plain greedy pass, and the place of unrated items against a plain list."""

import math

import pytest
from pyspark.sql import functions as F
from furrow.operators.recommend import unrated_position


def overlap(a, b):
    dy, dx = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    both = max(dy, 0.0) * max(dx, 0.0)
    return both / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - both + 1e-8)


def greedy(rows, visited, keep):
    images = {}
    for r in rows:
        scores = [s for s in r.class_scores[1:] if s is not None]
        if not scores:
            continue
        side = math.sqrt((r.anchor_ymax - r.anchor_ymin) * (r.anchor_xmax - r.anchor_xmin))
        level = min(range(2, 7), key=lambda k: (abs(8 * 2 ** k - side), k))
        box = []
        for low, high, move, grow, extent in ((r.anchor_ymin, r.anchor_ymax, r.dy, r.dh, r.height), (r.anchor_xmin, r.anchor_xmax, r.dx, r.dw, r.width)):
            anchor = high - low + 1
            length = anchor * math.exp(min(grow, math.log(1000 / 16)))
            start = low + anchor / 2 + anchor * move - length / 2
            box.append([min(max(edge, 0.0), extent - 1.0) for edge in (start, start + length - 1)])
        corners = (box[0][0], box[1][0], box[0][1], box[1][1])
        images.setdefault(r.source_id, {}).setdefault(level, []).append((-max(scores), r.output_id, corners))
    found = {}
    for levels in images.values():
        stay = []
        for level, candidates in levels.items():
            own = []
            for c in sorted(candidates)[:visited]:
                if all(overlap(c[2], k[2]) < 0.7 for k in own):
                    own.append(c)
            stay += [(*c, level) for c in own]
        found |= {i: (level, 1 / (1 + math.exp(x)), *corners) for x, i, corners, level in sorted(stay)[:keep]}
    return found


def test_unrated_positions_equal_the_list_of_unrated_items(spark):
    n_items, cases = 21, [[], [0], [20], [0, 1, 2, 5, 9, 20], list(range(20)), [3, 4, 5, 6, 19]]
    rows = [(rated, rank) for rated in cases for rank in range(n_items - len(rated))]
    table = spark.createDataFrame(rows, "rated array<bigint>, rank int")
    gaps = F.transform("rated", lambda p, i: p - i)
    found = table.select("rated", "rank", unrated_position(F.col("rank"), gaps, n_items).alias("at")).collect()
    assert all(r.at == [i for i in range(n_items) if i not in r.rated][r.rank] for r in found)
