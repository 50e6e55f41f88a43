"""Deterministic pseudo-random draws derived from row keys.

Samplers here never call a random generator: every draw is a pure function
of a seed and the row's key, so a retried task, a re-run job and a SQL
restatement of the same rule all pick the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def keyed_text(seed, *parts) -> Column:
    """The text ``seed:part1:part2...`` that a draw is hashed from."""
    pieces = [F.lit(str(seed))]
    for part in parts:
        pieces.append(F.lit(":"))
        pieces.append(part.cast("string") if isinstance(part, Column) else F.lit(str(part)))
    return F.concat(*pieces)


def md5_hex_prefix(text: Column, digits: int) -> Column:
    """Integer value of the first ``digits`` hex digits of MD5(text); up to 15 digits fit a bigint."""
    if not 1 <= digits <= 15:
        raise ValueError("digits must be between 1 and 15")
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def md5_unit(text: Column) -> Column:
    """A uniform draw in [0, 1): the first 8 hex digits of MD5(text) over 2^32."""
    return md5_hex_prefix(text, 8).cast("double") / F.lit(TWO_POW_32)


def md5_mod(text: Column, modulus: int) -> Column:
    """The full 128-bit MD5 digest of ``text`` (big-endian) modulo ``modulus``.

    The digest is folded 32 bits at a time, so intermediate values stay far
    below the bigint range for any modulus under 2^31.
    """
    digest = F.md5(text)
    acc = F.lit(0).cast("bigint")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
        acc = F.pmod(acc * F.lit(2**32) + chunk, F.lit(modulus))
    return acc


def hash_bucket(cols: list, buckets: int) -> Column:
    """Stable bucket in [0, buckets) of one value or a tuple of values (xxhash64)."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets))
