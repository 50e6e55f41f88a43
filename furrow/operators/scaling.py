"""Column scalers fitted on one table and applied to any other.

Each scaler's ``fit`` runs one aggregation over the training rows and keeps
a few numbers per column (collected: their count is bounded by the number of
columns).  ``transform`` is then a narrow projection with those numbers as
literals, so applying a fitted scaler never shuffles.  Scaled columns
replace the originals; null stays null.  State round-trips through JSON.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import col, round_half_up
from furrow.functions.quantiles import quantile_dict


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.withColumns({c: e for c, e in exprs.items()})


def _maybe_round(c: Column, digits: int | None) -> Column:
    return round_half_up(c, digits) if digits is not None else c.cast("double")


@dataclass
class FittedScaler:
    kind: str
    columns: list[str]
    stats: dict[str, dict[str, float | None]]
    params: dict = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        digits = self.params.get("digits")
        exprs = {}
        for c in self.columns:
            s = self.stats[c]
            x = col(c).cast("double")
            if self.kind == "min_max":
                lo, hi = self.params["min"], self.params["max"]
                if s["min"] is None:
                    e = F.lit(None).cast("double")
                elif s["max"] == s["min"]:
                    e = F.when(x.isNotNull(), F.lit((lo + hi) / 2.0))
                else:
                    e = (x - F.lit(s["min"])) / F.lit(s["max"] - s["min"]) * F.lit(hi - lo) + F.lit(lo)
            elif self.kind == "standard":
                e = x
                if self.params.get("with_mean", True) and s["mean"] is not None:
                    e = e - F.lit(s["mean"])
                if self.params.get("with_std", True):
                    std = s["std"]
                    e = F.when(x.isNotNull(), F.lit(0.0)) if not std else e / F.lit(std)
            elif self.kind == "robust":
                e = x
                if self.params.get("with_centering", True):
                    e = e - F.lit(s["median"]) if s["median"] is not None else F.lit(None).cast("double")
                if self.params.get("with_scaling", True):
                    iqr = None if s["q1"] is None else s["q3"] - s["q1"]
                    e = e / F.lit(iqr) if iqr else F.lit(None).cast("double")
            elif self.kind == "max_abs":
                m = s["max_abs"]
                e = F.when(x.isNotNull(), F.lit(0.0)) if not m else x / F.lit(m)
            else:
                raise ValueError(self.kind)
            exprs[c] = _maybe_round(e, digits)
        return _replace(df, exprs)

    def to_json(self) -> str:
        return json.dumps({"kind": self.kind, "columns": self.columns, "stats": self.stats, "params": self.params})

    @staticmethod
    def from_json(text: str) -> "FittedScaler":
        d = json.loads(text)
        return FittedScaler(d["kind"], d["columns"], d["stats"], d["params"])


def fit_min_max(df: DataFrame, columns: list[str], lo: float = 0.0, hi: float = 1.0, digits: int | None = 3) -> FittedScaler:
    """Linear map onto ``[lo, hi]``; a constant column maps to the midpoint."""
    r = df.agg(*[F.min(col(c)).cast("double").alias(f"mn{i}") for i, c in enumerate(columns)],
               *[F.max(col(c)).cast("double").alias(f"mx{i}") for i, c in enumerate(columns)]).first()
    stats = {c: {"min": r[f"mn{i}"], "max": r[f"mx{i}"]} for i, c in enumerate(columns)}
    return FittedScaler("min_max", columns, stats, {"min": lo, "max": hi, "digits": digits})


def fit_standard(df: DataFrame, columns: list[str], with_mean: bool = True, with_std: bool = True,
                 sample: bool = True, digits: int | None = 3) -> FittedScaler:
    """z-scores with the sample (or population) deviation; zero deviation gives 0."""
    dev = F.stddev_samp if sample else F.stddev_pop
    r = df.agg(*[F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(columns)],
               *[dev(col(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    stats = {c: {"mean": r[f"m{i}"], "std": r[f"s{i}"]} for i, c in enumerate(columns)}
    return FittedScaler("standard", columns, stats, {"with_mean": with_mean, "with_std": with_std, "digits": digits})


def fit_robust(df: DataFrame, columns: list[str], with_centering: bool = True, with_scaling: bool = True,
               digits: int | None = None) -> FittedScaler:
    """``(x - median) / (Q3 - Q1)`` with exact interpolated quantiles; a zero IQR gives null."""
    qs = quantile_dict(df, columns, [0.25, 0.5, 0.75])
    stats = {c: {"q1": qs.get((c, 0.25)), "median": qs.get((c, 0.5)), "q3": qs.get((c, 0.75))} for c in columns}
    return FittedScaler("robust", columns, stats,
                        {"with_centering": with_centering, "with_scaling": with_scaling, "digits": digits})


def fit_max_abs(df: DataFrame, columns: list[str], digits: int | None = 3) -> FittedScaler:
    """``x / max(|x|)``; an all-zero column gives 0."""
    r = df.agg(*[F.max(F.abs(col(c))).cast("double").alias(f"a{i}") for i, c in enumerate(columns)]).first()
    stats = {c: {"max_abs": r[f"a{i}"]} for i, c in enumerate(columns)}
    return FittedScaler("max_abs", columns, stats, {"digits": digits})


def normalize_rows(df: DataFrame, columns: list[str], norm: str = "l2", digits: int | None = 3,
                   scope: str = "row") -> DataFrame:
    """Divide each row's vector ``columns`` by its L1, L2 or L-infinity norm.

    A row with a null component or a zero norm gets null in every component.
    ``scope='column'`` treats every column as its own one-element vector,
    which leaves only the sign of each value.
    """
    xs = [col(c).cast("double") for c in columns]
    if scope == "column":
        return _replace(df, {c: _maybe_round(F.signum(x), digits) for c, x in zip(columns, xs)})
    if norm == "l1":
        size = sum((F.abs(x) for x in xs), F.lit(0.0))
    elif norm == "l2":
        size = F.sqrt(sum((x * x for x in xs), F.lit(0.0)))
    else:
        size = F.greatest(*[F.abs(x) for x in xs]) if len(xs) > 1 else F.abs(xs[0])
    any_null = F.lit(False)
    for x in xs:
        any_null = any_null | x.isNull()
    ok = ~any_null & (size != 0)
    return _replace(df, {c: _maybe_round(F.when(ok, x / size), digits) for c, x in zip(columns, xs)})


def scale_array_values(df: DataFrame, column: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Min-max scale every element of an array column by the min and max over all elements."""
    r = df.agg(F.min(F.array_min(col(column))).alias("mn"), F.max(F.array_max(col(column))).alias("mx")).first()
    mn, mx = r["mn"], r["mx"]
    if mn is None or mx == mn:
        return df.withColumn(column, F.transform(col(column), lambda v: F.lit((lo + hi) / 2.0)))
    return df.withColumn(column, F.transform(col(column), lambda v: (v - F.lit(mn)) / F.lit(mx - mn) * (hi - lo) + lo))
