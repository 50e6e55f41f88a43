"""Logged scoring requests turned into typed rows, with malformed requests set aside.

Two payload layouts are read:

* row-major: ``{"instances": [[...], ...], "labels": [...], "types": [...]}``;
  each cell is matched to the label at the same position;
* column dicts: ``{"inputs": [{"<feature>": {"0": value}}, ...]}``; features
  are matched by name, extra names are ignored, missing ones are null.

Parsing is ``from_json`` with text-typed leaves (Spark keeps the raw JSON text
of any value read as a string), then one typed conversion per output column;
everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

HOUSE_REQUEST_FIELDS = [
    ("ms_zoning", "string"), ("lot_area", "int"), ("neighborhood", "string"), ("overall_qual", "int"),
    ("year_built", "int"), ("first_flr_sf", "int"), ("second_flr_sf", "int"), ("garage_cars", "int"),
    ("lot_frontage", "string"),
]


def typed_cell(text: Column, type_name: str) -> Column:
    """Convert the raw JSON text of one cell: text as is, whole numbers for ints, numbers for floats."""
    if type_name == "string":
        return text
    if type_name in ("int", "bigint"):
        whole = F.regexp_extract(text, WHOLE_NUMBER, 0) != ""
        digits = F.regexp_extract(text, r"[+-]?[0-9]+", 0)
        return F.when(whole, digits.try_cast(type_name))
    if type_name in ("double", "float"):
        return F.when(F.regexp_extract(text, DECIMAL_NUMBER, 0) != "", F.trim(text).try_cast(type_name))
    raise ValueError(type_name)


def _kind(value: Column) -> Column:
    """The type of a parsed JSON value as text, empty for a missing one."""
    return F.coalesce(F.schema_of_variant(value), F.lit(""))


def _parsed(payload: Column) -> Column:
    """``payload`` as one JSON value; null if it is malformed or more text follows."""
    # Inside brackets, text after the value's end is an error too.
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(items) == 1, F.get(items, 0))


def parse_row_major(requests: DataFrame, payload: str, fields: list[tuple[str, str]],
                    keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Row-major payloads → ``(rows, rejects)``.

    A request is valid when ``payload`` is a JSON object whose ``instances``
    member is a list of lists.  ``rows`` has the ``keys``, ``row_no`` (0-based
    position of the instance) and one typed column per field, taken from the
    cell under that field's label (null if absent).  ``rejects`` has the keys
    and a ``reason``.  An object that repeats a member's name counts as malformed.
    """
    parsed = requests.withColumn("_v", _parsed(F.col(payload))) \
        .withColumn("_b", F.from_json(F.col(payload), "instances string, labels array<string>", {"mode": "PERMISSIVE"}))
    instances = F.try_variant_get("_v", "$.instances", "array<variant>")
    reason = (F.when(~_kind(F.col("_v")).startswith("OBJECT"), "payload is not a JSON object")
              .when(F.col("_b.instances").isNull(), "instances is missing")
              .when(instances.isNull(), "instances is not a list")
              .when(~F.forall(instances, lambda x: _kind(x).startswith("ARRAY")), "instances is not a list of lists"))
    checked = parsed.withColumn("_reason", reason)
    rejects = checked.where(F.col("_reason").isNotNull()).select(*keys, F.col("_reason").alias("reason"))

    good = checked.where(F.col("_reason").isNull()).select(
        *keys, F.col("_b.labels").alias("_labels"),
        F.posexplode(F.from_json(F.col("_b.instances"), "array<array<string>>")).alias("row_no", "_cells"))
    cols = []
    for name, type_name in fields:
        pos = F.array_position(F.col("_labels"), F.lit(name))
        cell = F.when(pos > 0, F.try_element_at(F.col("_cells"), pos.cast("int")))
        cols.append(typed_cell(cell, type_name).alias(name))
    rows = good.select(*keys, F.col("row_no").cast("int").alias("row_no"), *cols)
    return rows, rejects


def parse_column_dicts(requests: DataFrame, payload: str, fields: list[tuple[str, str]],
                       keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Column-dict payloads ``{"inputs": [{"name": {"0": value}}, ...]}`` → ``(rows, rejects)``.

    One row per element of ``inputs`` (``row_no``); each field takes the
    first value of the member with its name; extras are ignored.  A request is
    valid when ``payload`` is a JSON object whose ``inputs`` member is a list of
    objects that hold objects only.
    """
    parsed = requests.withColumn("_v", _parsed(F.col(payload))) \
        .withColumn("_b", F.from_json(F.col(payload), "inputs string", {"mode": "PERMISSIVE"}))
    inputs = F.try_variant_get("_v", "$.inputs", "array<variant>")
    columns = lambda x: F.map_values(F.try_variant_get(x, "$", "map<string, variant>"))
    is_dict = lambda x: _kind(x).startswith("OBJECT") & F.forall(columns(x), lambda c: _kind(c).startswith("OBJECT"))
    items = F.from_json(F.col("_b.inputs"), "array<map<string, map<string, string>>>")
    reason = (F.when(~_kind(F.col("_v")).startswith("OBJECT"), "payload is not a JSON object")
              .when(F.col("_b.inputs").isNull(), "inputs is missing")
              .when(inputs.isNull() | ~F.coalesce(F.forall(inputs, is_dict), F.lit(False)), "inputs is not a list of column dicts"))
    checked = parsed.withColumn("_reason", reason)
    rejects = checked.where(F.col("_reason").isNotNull()).select(*keys, F.col("_reason").alias("reason"))
    good = checked.where(F.col("_reason").isNull()).select(*keys, F.posexplode(items).alias("row_no", "_m"))
    cols = []
    for name, type_name in fields:
        inner = F.col("_m")[F.lit(name)]
        first = F.try_element_at(F.map_values(inner), F.lit(1))
        cols.append(typed_cell(first, type_name).alias(name))
    return good.select(*keys, F.col("row_no").cast("int").alias("row_no"), *cols), rejects
