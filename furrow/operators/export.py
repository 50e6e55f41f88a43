"""Rows rendered as scoring-request payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import col


def to_request_lines(df: DataFrame, key: str, features: list[str], key_name: str = "key") -> DataFrame:
    """Add ``request``: a JSON object with ``key_name`` = the row key and one member per feature.

    Null features are left out of the object.
    """
    body = F.struct(col(key).alias(key_name), *[col(c) for c in features])
    return df.withColumn("request", F.to_json(body, {"ignoreNullFields": "true"}))


def to_base64_payload_lines(df: DataFrame, key: str, payload: str, key_name: str = "key") -> DataFrame:
    """JSON lines ``{"key": ..., "payload": {"b64": ...}}`` for binary payloads, without line breaks."""
    b64 = F.regexp_replace(F.base64(col(payload)), "[\\r\\n]", "")
    return df.withColumn("request", F.to_json(F.struct(col(key).alias(key_name), F.struct(b64.alias("b64")).alias("payload"))))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write the ``request`` column as text files, one JSON object per line."""
    df.select("request").write.mode("overwrite").text(path)
