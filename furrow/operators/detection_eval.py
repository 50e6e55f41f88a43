"""Box detection metrics: average precision and recall over IoU thresholds, object sizes
and detection budgets (the twelve-number summary used for object detection).

Matching is greedy by falling score within each (model, image, class) group,
a bounded set of boxes.  Every detection stays one row: what it gets under the
forty settings of threshold and object size is one bit each.  Recall is a sum of
these bits.  For precision the detections of a class are cut into ranges of
score; each range counts on from the sums of those before it, so no step holds
a class's detections as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.joins import spread
from furrow.session import saved

IOU_THRESHOLDS = [round(0.5 + 0.05 * i, 2) for i in range(10)]
AREA_RANGES = [("all", 0.0, 1e10), ("small", 0.0, 32.0 ** 2), ("medium", 32.0 ** 2, 96.0 ** 2), ("large", 96.0 ** 2, 1e10)]
MAX_DETECTIONS = [1, 10, 100]

#: A setting is a size range and a threshold; its number is also its bit in ``hits`` and ``shown``.
SETTINGS = range(len(AREA_RANGES) * len(IOU_THRESHOLDS))
CORNERS = ["ymin", "xmin", "ymax", "xmax"]
MATCH_SCHEMA = "model_version string, label bigint, det_id bigint, score double, place int, hits bigint, shown bigint"
POINT_SCHEMA = "model_version string, label bigint, setting int, k int, p double"


def _ious(d: np.ndarray, g: np.ndarray, crowd: np.ndarray) -> np.ndarray:
    """IoU of detections (rows) with truths (columns); a crowd truth uses the detection's area as the union."""
    dy = np.minimum(d[:, None, 2], g[None, :, 2]) - np.maximum(d[:, None, 0], g[None, :, 0])
    dx = np.minimum(d[:, None, 3], g[None, :, 3]) - np.maximum(d[:, None, 1], g[None, :, 1])
    inter = np.clip(dy, 0, None) * np.clip(dx, 0, None)
    ad = ((d[:, 2] - d[:, 0]) * (d[:, 3] - d[:, 1]))[:, None]
    ag = ((g[:, 2] - g[:, 0]) * (g[:, 3] - g[:, 1]))[None, :]
    union = np.where(crowd[None, :], ad, ad + ag - inter)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(union > 0, inter / union, 0.0)


def claims(overlaps: np.ndarray, counts: np.ndarray, crowd: np.ndarray) -> np.ndarray:
    """Which truth each detection gets under every IoU threshold: an array (thresholds, detections), -1 for none.

    ``overlaps`` has the detections in falling order of score.  All thresholds
    are settled together, one detection after the other.  A detection prefers
    truths that ``count`` for the size range, then the largest overlap, then
    the last truth.  A truth is gone once it is taken, but a crowd serves any
    number of detections.
    """
    n, m = overlaps.shape
    found = np.full((len(IOU_THRESHOLDS), n), -1)
    near = overlaps[None] >= np.array(IOU_THRESHOLDS)[:, None, None]
    preferred = np.lexsort((np.broadcast_to(np.arange(m), (n, m)), overlaps, np.broadcast_to(counts, (n, m))))[:, ::-1]
    free = np.ones((len(IOU_THRESHOLDS), m), bool)
    for i in np.flatnonzero(near[0].any(axis=1)):
        offered = (near[:, i] & free)[:, preferred[i]]
        hit = np.flatnonzero(offered.any(axis=1))
        truth = preferred[i][offered[hit].argmax(axis=1)]
        found[hit, i] = truth
        free[hit, truth] = crowd[truth]
    return found


def _numbers(boxes: pa.ListArray, names: list[str]) -> np.ndarray:
    """Fields of all structs in a column of lists, one column each; null is NaN."""
    fields = dict(zip([f.name for f in boxes.type.value_type], boxes.flatten().flatten()))
    return np.column_stack([fields[n].cast(pa.float64()).to_numpy(zero_copy_only=False) for n in names])


def match_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes of detections under all settings; a row of the input is one image, class and model.

    ``dets`` are in falling order of score.  A bit of ``shown`` is set where the
    detection matters, and the same bit of ``hits`` if it found a truth that
    counts; else it is a false alarm.  A truth outside the size range, or a
    crowd, excuses its detection; so does a detection's own size if it found
    nothing.  What the first k detections get does not depend on later ones, so
    ``place``, from 0, tells the budgets to which a detection belongs.
    """
    for batch in batches:
        group, dets, truths = batch.select(["model_version", "label"]), batch.column("dets"), batch.column("truths")
        n_dets, n_truths = (np.asarray(x.value_lengths()) for x in (dets, truths))
        ends, truth_ends = np.cumsum(n_dets), np.cumsum(n_truths)
        corners, true = _numbers(dets, CORNERS), _numbers(truths, [*CORNERS, "area", "is_crowd"])
        crowd, truth_size = true[:, 5].astype(bool), true[:, 4]
        counts = np.array([~crowd & (truth_size >= low) & (truth_size <= high) for _, low, high in AREA_RANGES])
        hits, missed = np.zeros((len(AREA_RANGES), len(IOU_THRESHOLDS), len(corners)), bool), np.ones((len(AREA_RANGES), len(IOU_THRESHOLDS), len(corners)), bool)
        for end, n, truth_end, m in zip(ends, n_dets, truth_ends, n_truths):
            of, to = slice(end - n, end), slice(truth_end - m, truth_end)
            overlaps = _ious(corners[of], true[to, :4], crowd[to])
            if not (overlaps >= IOU_THRESHOLDS[0]).any():
                continue
            done = {}  # size ranges in which the same truths count have the same outcome
            for area, counting in enumerate(counts[:, to]):
                if (key := counting.tobytes()) not in done:
                    done[key] = claims(overlaps, counting, crowd[to])
                hits[area, :, of] = np.append(counting, False)[done[key]]
                missed[area, :, of] = done[key] < 0
        size = (corners[:, 2] - corners[:, 0]) * (corners[:, 3] - corners[:, 1])
        # Without truths an image's size is unknown: its detections are false alarms of the whole range only.
        fits = np.array([(size >= low) & (size <= high) | np.isnan(size) & (area == 0) for area, (_, low, high) in enumerate(AREA_RANGES)])
        bits = lambda flags: np.bitwise_or.reduce(flags.reshape(len(SETTINGS), -1).astype(np.int64) << np.array(SETTINGS)[:, None], axis=0)
        fields = dict(zip([f.name for f in dets.type.value_type], dets.flatten().flatten()))
        rows = group.take(pa.array(np.repeat(np.arange(batch.num_rows), n_dets)))
        yield pa.RecordBatch.from_arrays([
            *rows.columns, fields["det_id"], pa.array(-_numbers(dets, ["falling"])[:, 0]), pa.array(np.arange(len(corners)) - np.repeat(ends - n_dets, n_dets), pa.int32()),
            pa.array(bits(hits)), pa.array(bits(hits | missed & fits[:, None]))], ["model_version", "label", "det_id", "score", "place", "hits", "shown"])


def precision_points(rows: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
    """The best precision at or beyond each of 101 recall points that one range of a class's detections reaches.

    ``before`` is one row: for each setting the hits and the detections of all
    ranges with higher scores, and for each size range the number of truths.
    """
    found = [pd.DataFrame(columns=["model_version", "label", "setting", "k", "p"])]
    if len(rows) and len(before):
        rows, start = rows.sort_values(["_unit", "det_id"]), before.iloc[0]
        hits, shown = rows["hits"].to_numpy(), rows["shown"].to_numpy()
        for setting in SETTINGS:
            hit, truths = np.flatnonzero(hits >> setting & 1), start["truths"][setting // len(IOU_THRESHOLDS)]
            if len(hit) and truths:
                right = start["hits_before"][setting] + np.arange(1, len(hit) + 1)
                precision = right / (start["shown_before"][setting] + np.cumsum(shown >> setting & 1)[hit])
                point = np.minimum(np.floor(right / truths * 100 + 1e-9), 100).astype(int)
                best = np.zeros(point[-1] + 1)
                np.maximum.at(best, point, precision)
                found.append(pd.DataFrame({"model_version": start["model_version"], "label": start["label"], "setting": setting, "k": np.arange(len(best)),
                                           "p": np.maximum.accumulate(best[::-1])[::-1]}))
    return pd.concat(found[1:] or found)


def truth_pixels(truths: DataFrame) -> DataFrame:
    return truths.select("source_id", "label", "ann_id", "is_crowd", "area", "height", "width",
                         *[(F.col(c) * F.col("height" if c.startswith("y") else "width")).cast("double").alias(c)
                           for c in ["ymin", "xmin", "ymax", "xmax"]])


def evaluate_detections(detections: DataFrame, truths: DataFrame) -> DataFrame:
    """The twelve summary metrics per model version: AP over IoU .50:.95, AP50, AP75, AP by size,
    AR with 1, 10 and 100 detections, AR by size.  Detections on images without truths are false alarms."""
    gt = truth_pixels(truths)
    sizes = truths.select("source_id", "height", "width").distinct()
    dt = detections.where(F.col("score").isNotNull()).join(sizes, "source_id", "left").select(
        "model_version", "source_id", "label", "det_id", F.col("score").cast("double"),
        *[(F.col(c) * F.col("height" if c.startswith("y") else "width")).cast("double").alias(c)
          for c in ["ymin", "xmin", "ymax", "xmax"]])
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("falling"), "det_id", *CORNERS))), 1, max(MAX_DETECTIONS))
    boxes = F.sort_array(F.collect_list(F.struct("ann_id", *CORNERS, "area", "is_crowd")))
    true = gt.groupBy("source_id", "label").agg(boxes.alias("truths"))
    groups = dt.groupBy("model_version", "source_id", "label").agg(best.alias("dets")).join(true, ["source_id", "label"], "left") \
        .withColumn("truths", F.coalesce("truths", F.array().cast(true.schema["truths"].dataType)))
    # both the bounds of the score ranges and the ranges themselves read the matches
    matched = saved(spread(groups, "source_id", "label", "model_version").mapInArrow(match_groups, MATCH_SCHEMA), "matched-detections")

    # ranges of each class in falling order of score; scores lie in (0, 1)
    group = ["model_version", "label"]
    unit = F.least(F.greatest(F.lit(1.0) - F.col("score"), F.lit(0.0)), F.lit(1.0 - 1e-12))
    ranges = saved(matched.withColumn("_unit", unit).repartitionByRange(*group, "_unit", "det_id").withColumn("_part", F.spark_partition_id()), "score-ranges")
    total = lambda bits, n: F.array(*[F.sum(F.when(F.col("place") < n, F.getbit(bits, F.lit(i))).otherwise(0)) for i in SETTINGS])
    sums = saved(ranges.groupBy(*group, "_part").agg(total("shown", 100).alias("shown"), *[total("hits", n).alias(f"hits{n}") for n in MAX_DETECTIONS]), "range-sums")
    above = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda name: F.array(*[F.coalesce(F.sum(F.col(name)[i]).over(above), F.lit(0)) for i in SETTINGS])

    # truths that count, for each size range
    truths = gt.groupBy("label").agg(F.array(*[
        F.count(F.when((F.col("is_crowd") == 0) & (F.col("area") >= low) & (F.col("area") <= high), 1)) for _, low, high in AREA_RANGES]).alias("truths"))
    before = sums.select(*group, "_part", earlier("hits100").alias("hits_before"), earlier("shown").alias("shown_before")).join(truths, "label")
    points = ranges.groupBy(*group, "_part").cogroup(before.groupBy(*group, "_part")).applyInPandas(precision_points, POINT_SCHEMA)
    ap = points.groupBy(*group, "setting", "k").agg(F.max("p").alias("p")).groupBy(*group, "setting").agg((F.sum("p") / 101.0).alias("ap"))

    # every class and setting with truths counts, with AP and AR 0 when nothing matched; the model versions are a handful of names
    models = sorted(r[0] for r in sums.select("model_version").distinct().collect())
    per_model = F.explode(F.array(*[F.lit(m) for m in models])) if models else F.lit(None).cast("string")
    found = sums.select(*group, F.posexplode(F.arrays_zip(*[f"hits{n}" for n in MAX_DETECTIONS])).alias("setting", "_h")) \
        .groupBy(*group, "setting").agg(*[F.sum(f"_h.hits{n}").alias(f"hits{n}") for n in MAX_DETECTIONS])
    grid = truths.withColumn("model_version", per_model).withColumn("setting", F.explode(F.array(*map(F.lit, SETTINGS)))) \
        .withColumn("area", F.floor(F.col("setting") / len(IOU_THRESHOLDS)).cast("int")).withColumn("_n", F.get("truths", F.col("area"))).where(F.col("_n") > 0)
    per = grid.join(found, [*group, "setting"], "left").join(ap, [*group, "setting"], "left").fillna(0.0, ["ap"]) \
        .withColumns({f"ar{n}": F.coalesce(F.col(f"hits{n}") / F.col("_n"), F.lit(0.0)) for n in MAX_DETECTIONS})

    def metric(name: str, stat: str, area: int, threshold: int | None = None):
        wanted = F.col("area") == area if threshold is None else F.col("setting") == area * len(IOU_THRESHOLDS) + threshold
        return F.avg(F.when(wanted, F.col(stat))).alias(name)

    return per.groupBy("model_version").agg(
        metric("ap", "ap", 0), metric("ap50", "ap", 0, 0), metric("ap75", "ap", 0, 5),
        metric("ap_small", "ap", 1), metric("ap_medium", "ap", 2), metric("ap_large", "ap", 3),
        metric("ar1", "ar1", 0), metric("ar10", "ar10", 0), metric("ar100", "ar100", 0),
        metric("ar_small", "ar100", 1), metric("ar_medium", "ar100", 2), metric("ar_large", "ar100", 3))
