"""Training targets of an object detector: which anchor box learns which true box, and by which offsets.

Anchors lie on a regular grid, so they are never listed: the overlap of a box
with all anchors of one shape is a height for each grid row times a width for
each grid column.  Every box finds its anchors from these two short arrays,
many boxes at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.joins import spread
from furrow.operators.boxes import CORNERS

IMAGE_SIDE = 640
LEVELS = range(3, 8)
SCALES = 3
RATIOS = (1.0, 2.0, 0.5)
#: An anchor's side in strides of its level.
ANCHOR_STRIDES = 4.0
PLACE = ["level", "row_no", "column_no", "shape"]
DIGITS = 6
#: How many boxes are compared with the anchors together.
BOXES_AT_ONCE = 256


def anchor_shapes() -> list[tuple[int, int, float, float]]:
    """``(level, shape, height, width)`` of every kind of anchor."""
    sides = [(level, i, ANCHOR_STRIDES * 2 ** level * 2 ** (i / SCALES)) for level in LEVELS for i in range(SCALES)]
    return [(level, len(RATIOS) * i + j, side / math.sqrt(r), side * math.sqrt(r)) for level, i, side in sides for j, r in enumerate(RATIOS)]


def boxes_in_pixels(truths: DataFrame, side: int = IMAGE_SIDE) -> DataFrame:
    """``source_id, ann_id, label`` and corners in pixels of images scaled to fit a square of ``side``.

    ``truths`` holds corners as shares of ``height`` and ``width``.  Repeated
    rows count once; crowds, boxes with a null corner and boxes without extent
    inside the image are left out.
    """
    scale = F.least(side / F.col("height"), side / F.col("width"))
    single = truths.where(~F.col("is_crowd").eqNullSafe(1)).distinct()
    corners = {}
    for c in CORNERS:
        extent = F.col("height" if c.startswith("y") else "width") * scale
        # least and greatest skip nulls, so a missing corner is kept missing
        corners[c] = F.when(F.col(c).isNotNull(), F.greatest(F.least(F.col(c).cast("double") * extent, extent), F.lit(0.0)))
    placed = single.select("source_id", "ann_id", "label", *[v.alias(c) for c, v in corners.items()])
    return placed.where("ymax > ymin and xmax > xmin")


def _rounded(values: np.ndarray) -> np.ndarray:
    """``values`` to ``DIGITS`` places, halves up by their decimal form."""
    scaled = values * 10 ** DIGITS
    out = np.floor(scaled + 0.5) / 10 ** DIGITS
    for at in zip(*np.nonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6)):
        out[at] = float(Decimal(repr(float(values[at]))).quantize(Decimal(1).scaleb(-DIGITS), ROUND_HALF_UP))
    return out


def _covered(low: np.ndarray, high: np.ndarray, level: int, side: float) -> np.ndarray:
    """For every box and grid line of the level, how much of ``low .. high`` an anchor centred there covers."""
    centre = (np.arange(IMAGE_SIDE // 2 ** level) + 0.5) * 2.0 ** level
    return np.maximum(np.minimum(high[:, None], centre + side / 2) - np.maximum(low[:, None], centre - side / 2), 0.0)


def anchors_of_boxes(corners: np.ndarray, min_iou: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors that overlap each box by at least ``min_iou``, and every box's claim, its first best anchor.

    ``corners`` has a row ``ymin, xmin, ymax, xmax`` for each box.  Returns the
    boxes' rows, the overlaps, the places (columns as ``PLACE``) and which are claims.
    """
    ymin, xmin, ymax, xmax = corners.T
    own = (ymax - ymin) * (xmax - xmin)
    everyone = np.arange(len(corners))
    top, claim = np.full(len(corners), -1.0), np.zeros((len(corners), len(PLACE)), int)
    found = []
    for level, shape, height, width in anchor_shapes():
        def iou(box: np.ndarray, covered_height: np.ndarray, covered_width: np.ndarray) -> np.ndarray:
            shared = covered_height * covered_width
            return _rounded(shared / (own[box][:, None] + height * width - shared))

        rows, columns = _covered(ymin, ymax, level, height), _covered(xmin, xmax, level, width)
        # Overlap grows with height and width, so the first best anchor lies in the first row that can reach the best overlap.
        by_row = iou(everyone, rows, columns.max(axis=1, keepdims=True))
        best, row = by_row.max(axis=1), by_row.argmax(axis=1)
        column = iou(everyone, rows[everyone, row][:, None], columns).argmax(axis=1)
        place = np.stack([np.full(len(row), level), row, column, np.full(len(row), shape)], axis=1)
        # Shapes come level by level; within a level the first row, column and shape win.
        earlier = (place[:, 0] == claim[:, 0]) & ((row < claim[:, 1]) | (row == claim[:, 1]) & (column < claim[:, 2]))
        better = (best > top) | (best == top) & earlier
        top[better], claim[better] = best[better], place[better]

        box, row = np.nonzero(by_row >= min_iou)
        overlap = iou(box, rows[box, row][:, None], columns[box])
        near, column = np.nonzero(overlap >= min_iou)
        found.append((box[near], overlap[near, column], np.stack([np.full(len(near), level), row[near], column, np.full(len(near), shape)], axis=1), np.zeros(len(near), bool)))
    found.append((everyone, top, claim, np.ones(len(top), bool)))
    return tuple(np.concatenate(x) for x in zip(*found))


def training_targets(boxes: DataFrame, min_iou: float = 0.5) -> DataFrame:
    """One row for every anchor that learns a box of ``boxes`` (see :func:`boxes_in_pixels`).

    An anchor learns the box of its image that it overlaps most, if by at
    least ``min_iou``.  Each box also claims its best anchor, even from
    another box.  Ties go to the lowest ``ann_id`` and to the first anchor by
    level, row, column and shape.  ``ty, tx`` are the distances of the centres
    in anchor sides; ``th, tw`` the logarithms of the sides' ratios.
    """
    given = ["source_id", "ann_id", "label", *CORNERS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BOXES_AT_ONCE):
                some = batch.slice(start, BOXES_AT_ONCE)
                box, overlap, places, claimed = anchors_of_boxes(np.stack([some.column(c).to_numpy(zero_copy_only=False) for c in CORNERS], axis=1), min_iou)
                columns = [*some.take(pa.array(box)).columns, *[pa.array(p, pa.int32()) for p in places.T], pa.array(np.where(claimed, 0.0, -overlap)), pa.array(claimed)]
                yield pa.RecordBatch.from_arrays(columns, [*given, *PLACE, "_rank", "claimed"])

    kinds = ", ".join([f"{c} {boxes.schema[c].dataType.simpleString()}" for c in given] + [f"{c} int" for c in PLACE])
    candidates = spread(boxes.select(*given), "source_id", "ann_id").mapInArrow(find, f"{kinds}, _rank double, claimed boolean")

    # Claims come before matches, then the higher overlap, then the lower ann_id.
    order = F.struct((~F.col("claimed")).alias("free"), "_rank", F.struct("ann_id", "label", *CORNERS).alias("box"))
    taken = candidates.groupBy("source_id", *PLACE).agg(F.min(order).alias("_t")).select("source_id", *PLACE, "_t.box.*")
    sizes = F.create_map(*[x for lv, s, h, w in anchor_shapes() for x in (F.lit(lv * 100 + s), F.array(F.lit(h), F.lit(w)))])
    sized = taken.withColumn("_size", sizes[F.col("level") * 100 + F.col("shape")])
    stride = F.pow(F.lit(2.0), F.col("level"))

    def offsets(low: str, high: str, line: str, side: Column) -> tuple[Column, Column]:
        centre = (F.col(line) + F.lit(0.5)) * stride
        return ((F.col(low) + F.col(high)) / 2 - centre) / side, F.log((F.col(high) - F.col(low)) / side)

    ty, th = offsets("ymin", "ymax", "row_no", F.col("_size")[0])
    tx, tw = offsets("xmin", "xmax", "column_no", F.col("_size")[1])
    return sized.select("source_id", *PLACE, "ann_id", "label", ty.alias("ty"), tx.alias("tx"), th.alias("th"), tw.alias("tw"))
