"""Token sequences for language-model training: masking, stream packing and sentence pairs.

Sequences are arrays of token ids held one per row (a document chunk is
bounded by its length parameter).  Random choices come from keyed hashes,
so a re-run or a retried task produces the same instances.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from furrow.functions.hashing import TWO_POW_32
from furrow.functions.ordinal import with_prefix_sum


#: How many sequences a Python worker masks before it passes them on.
SEQUENCES_AT_ONCE = 1000


def _md5(text: str) -> str:
    return hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()


def hashed_unit(text: str) -> float:
    """The draw in [0, 1) that ``md5_unit`` makes from the same text."""
    return int(_md5(text)[:8], 16) / TWO_POW_32


def _hashed_order(start: str, places: Iterable[int], end: str = "") -> list[int]:
    """``places`` in the order of the hashes of their texts, as ``md5_hex_prefix`` with 13 digits sorts them."""
    return [p for _, p in sorted((_md5(f"{start}{p}{end}")[:13], p) for p in places)]


def _with_masked(df: DataFrame, key: Column, ids: str, places: str, masked: str,
                 mask: Callable[[str, list[int]], tuple[list[int], list[int]]]) -> DataFrame:
    """Add the sorted masked ``places`` of every sequence, and its ids after masking as ``masked``.

    ``mask`` takes the key as text and the ids, and returns the places and the new ids there.
    """
    columns, at = df.columns, df.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SEQUENCES_AT_ONCE):
                part = batch.slice(start, SEQUENCES_AT_ONCE)
                rows = part.column(at)
                bounds = np.cumsum([0, *(n or 0 for n in rows.value_lengths().to_pylist())])
                old = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                new, found = old.copy(), []
                for name, low, high in zip(part.column(len(columns)).to_pylist(), bounds, bounds[1:]):
                    chosen, changed = mask(name, old[low:high].tolist())
                    new[[low + p for p in chosen]] = changed
                    found.append(chosen)
                after = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(new), mask=rows.is_null())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.list_(pa.int32())), after], [*columns, places, masked])

    added = [StructField(places, ArrayType(IntegerType())), StructField(masked, ArrayType(LongType()))]
    return df.withColumn("_key", key.cast("string")).mapInArrow(run, StructType([*df.schema.fields, *added]))


def mask_sequence(df: DataFrame, key: Column, ids: str, special_ids: list[int], mask_id: int, vocab_size: int,
                  seed: int, rate: float = 0.15, max_predictions: int = 20) -> DataFrame:
    """Choose ``min(max_predictions, max(1, round(rate * n)))`` non-special positions per sequence.

    Chosen positions are the candidates with the smallest keyed hash; each
    becomes the mask id with probability 0.8, stays with 0.1, or becomes a
    random id with 0.1.  Adds ``masked_positions`` (sorted), ``masked_ids``
    and ``masked_labels`` (the original ids).
    """
    specials = frozenset(special_ids)

    def mask(name: str, tokens: list[int]) -> tuple[list[int], list[int]]:
        start = f"{seed}:{name}:"
        n_pick = min(max_predictions, max(1, round(len(tokens) * rate)))
        chosen = sorted(_hashed_order(start, (p for p, t in enumerate(tokens) if t not in specials))[:n_pick])
        draws = [hashed_unit(f"{start}{p}:how") for p in chosen]
        return chosen, [mask_id if u < 0.8 else tokens[p] if u < 0.9 else int(hashed_unit(f"{start}{p}:id") * vocab_size) for p, u in zip(chosen, draws)]

    labels = F.transform("masked_positions", lambda p: F.element_at(F.col(ids), p + 1).cast("bigint"))
    return _with_masked(df, key, ids, "masked_positions", "masked_ids", mask).withColumn("masked_labels", labels)


def narrow_ids(ids: str, n_ids: int) -> Column:
    """The array ``ids`` of numbers below ``n_ids`` in the smallest type that holds them, so less is moved and sorted."""
    kind = "tinyint" if n_ids <= 1 << 7 else "smallint" if n_ids <= 1 << 15 else "int"
    return F.col(ids).cast(f"array<{kind}>")


def pack_stream(docs: DataFrame, key: str, ids: str, eod_id: int, seq_len: int) -> DataFrame:
    """Concatenate every document's ids (in ``key`` order) with an end-of-document id after each,
    and cut the stream into windows of ``seq_len`` inputs with targets shifted by one.

    Document offsets are a distributed prefix sum of lengths.  A window inside
    one document is cut from it in place.  Only the slices of windows that
    reach over a document's bounds are moved and joined; the token after a
    window belongs to it too, as the last target.
    The incomplete final window is dropped.
    """
    kind = docs.schema[ids].dataType.elementType
    lengths = docs.select(key, F.concat(F.col(ids), F.array(F.lit(eod_id).cast(kind))).alias("_t")).withColumn("_len", F.size("_t"))
    placed = with_prefix_sum(lengths, [F.col(key)], F.col("_len"), "_end").withColumn("_start", F.col("_end") - F.col("_len")).where(F.col("_len") > 0)
    total = placed.agg(F.max("_end").alias("n")).first()["n"] or 0
    n_windows = (total - 1) // seq_len if total > 0 else 0

    def part(window: Column) -> Column:
        low, high = F.greatest("_start", window * seq_len), F.least("_end", (window + 1) * seq_len + 1)
        return F.struct(window.alias("window"), low.alias("at"), F.slice("_t", (low - F.col("_start") + 1).cast("int"), (high - low).cast("int")).alias("tokens"))

    # Windows first .. last touch the document; from..to lie in it as a whole, with their last target.
    first, last = F.greatest(F.floor((F.col("_start") - 1) / seq_len), F.lit(0)), F.floor((F.col("_end") - 1) / seq_len)
    start, end = F.ceil(F.col("_start") / seq_len), F.floor((F.col("_end") - 1) / seq_len) - 1
    inner = F.when(start <= end, F.sequence(start, end))
    outer = F.when(start <= end, F.filter(F.array_distinct(F.array(first, start - 1, end + 1, last)), lambda w: ((w < start) | (w > end)) & (w >= first))) \
        .otherwise(F.sequence(first, last))
    cut = lambda windows: placed.select(F.explode(F.transform(windows, part)).alias("_p")).select("_p.*").where(F.col("window") < n_windows)
    joined = cut(outer).groupBy("window").agg(F.sort_array(F.collect_list(F.struct("at", "tokens"))).alias("_p")) \
        .select("window", F.flatten(F.transform("_p", lambda p: p["tokens"])).alias("_w"))
    whole = cut(inner).select("window", F.col("tokens").alias("_w")).unionByName(joined).withColumn("_w", F.col("_w").cast("array<bigint>"))
    return whole.select("window", F.slice("_w", 1, seq_len).alias("inputs"), F.slice("_w", 2, seq_len).alias("targets"))


def chunk_sequences(docs: DataFrame, key: str, ids: str, max_len: int) -> DataFrame:
    """Cut each document's ids into consecutive chunks of at most ``max_len`` (``chunk_no`` from 0)."""
    n_chunks = F.greatest(F.ceil(F.size(ids) / F.lit(max_len)).cast("int"), F.lit(1))
    return docs.select(key, ids, F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_no")) \
        .select(key, "chunk_no", F.slice(F.col(ids), F.col("chunk_no") * max_len + 1, max_len).alias("chunk"))


def mask_spans(df: DataFrame, key: Column, ids: str, mask_id: int, seed: int, rate: float = 0.15, max_gram: int = 5) -> DataFrame:
    """Span masking: exactly ``round(rate * len)`` tokens are masked in spans of 1..``max_gram`` tokens.

    Starts are visited in hashed order; a span's length n is drawn with weight
    1/n and cut where it would meet a masked token or pass the goal.  Adds
    ``span_positions`` (sorted) and ``span_masked_ids``.
    """
    weights = [1.0 / n for n in range(1, max_gram + 1)]
    steps = [sum(weights[:n]) / sum(weights) for n in range(1, max_gram)]

    def mask(name: str, tokens: list[int]) -> tuple[list[int], list[int]]:
        start, goal = f"{seed}:{name}:", round(len(tokens) * rate)
        masked: set[int] = set()
        for first in _hashed_order(start, range(len(tokens)), ":at") if goal else ():
            if len(masked) == goal:
                break
            if first in masked:
                continue
            length = 1 + bisect_right(steps, hashed_unit(f"{start}{first}:len"))
            for p in range(first, min(first + length, first + goal - len(masked), len(tokens))):
                if p in masked:
                    break
                masked.add(p)
        return sorted(masked), [mask_id] * len(masked)

    return _with_masked(df, key, ids, "span_positions", "span_masked_ids", mask)
