"""Pairs of text segments for next-sentence pretraining."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.hashing import keyed_text, md5_unit
from furrow.functions.ordinal import with_prefix_sum
from furrow.operators.sequences import hashed_unit
from furrow.operators.text import TEXTS_AT_ONCE
from furrow.session import saved


def _cuts(name: str, ends: list[int], target: int, seed: int, others: bool) -> Iterator[tuple[int, int, int, bool]]:
    """Where a document's sentences are cut: ``start, middle, end`` as sentence places, and ``random``.

    ``ends`` holds the running sums of the sentences' pieces.  Each step reads
    on until ``target`` pieces are reached.  If the second segment will come
    from elsewhere, the next step starts at the first sentence not used.
    """
    at = 0
    while at < len(ends):
        end = max(at + 1, bisect_right(ends, (ends[at - 1] if at else 0) + target, at))
        draw = lambda what: hashed_unit(f"{seed}:{name}{at}:{what}")
        middle = at + 1 + int(draw("split") * (end - at - 1))
        random = others and (end - at == 1 or draw("next") < 0.5)
        yield at, middle, end, random
        at = middle if random else end


def _cut_runs(docs: DataFrame, target: int, seed: int, others: bool) -> DataFrame:
    """``doc_id, chunk_no, is_random_next, a, rest`` and the document's number of runs, ``_own``."""
    def joined(flat: np.ndarray, parts: list[tuple[int, int]]) -> pa.ListArray:
        ends = np.cumsum([0, *(high - low for low, high in parts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([flat[:0], *(flat[low:high] for low, high in parts)])))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                sentences = some.column(2).flatten()
                flat, ends = sentences.flatten().to_numpy(), np.cumsum([0, *sentences.value_lengths().to_pylist()])
                rows, a, rest, low = [], [], [], 0
                for doc, (name, count) in enumerate(zip(some.column(1).to_pylist(), some.column(2).value_lengths().to_pylist())):
                    at = ends[low:low + count + 1]
                    cuts = list(_cuts(name, (at[1:] - at[0]).tolist(), target, seed, others))
                    rows += [(doc, chunk_no, cut[3], len(cuts)) for chunk_no, cut in enumerate(cuts)]
                    a += [(at[first], at[middle]) for first, middle, _, _ in cuts]
                    rest += [(at[middle], at[end]) for _, middle, end, _ in cuts]
                    low += count
                doc, chunk_no, random, own = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    some.column(0).take(pa.array(doc)), pa.array(chunk_no, pa.int32()), pa.array(random), joined(flat, a), joined(flat, rest), pa.array(own, pa.int32()),
                ], ["doc_id", "chunk_no", "is_random_next", "a", "rest", "_own"])

    name = F.coalesce(F.concat(F.col("doc_id").cast("string"), F.lit(":")), F.lit(""))
    ids = docs.schema["sentences"].dataType.elementType.simpleString()
    return docs.select("doc_id", name.alias("_name"), "sentences").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, chunk_no int, is_random_next boolean, a {ids}, rest {ids}, _own int")


def sentence_pairs(docs: DataFrame, target: int, seed: int = 0) -> DataFrame:
    """``doc_id, chunk_no, is_random_next, a, b`` from ``docs``, one row per document: ``doc_id, sentences`` (arrays of piece ids).

    Segment ``a`` is a run of sentences of about ``target`` pieces cut at a
    hashed place.  ``b`` is the rest of the run, or half the time, and always
    for a run of one sentence, a run drawn from all those of other documents.
    The sentences that this displaces start the next run, so every sentence
    is part of some ``a`` or ``b`` of its document.  Empty sentences are left
    out.  With a single document, ``b`` is never random and may be empty.
    """
    full = docs.select("doc_id", F.filter("sentences", lambda s: F.size(s) > 0).alias("sentences")).where(F.size("sentences") > 0)
    full = saved(full, "sentences")
    others = full.select("doc_id").limit(2).count() > 1
    runs = saved(_cut_runs(full, target, seed, others), "sentence-runs")

    # A document's runs are numbered in a row: a step past them, round the end of all runs, leads to another document.
    last = with_prefix_sum(runs.where(F.col("chunk_no") == 0).select("doc_id", "_own"), [F.col("doc_id")], F.col("_own"), "_last")
    total = runs.count()
    placed = runs.join(last.select("doc_id", (F.col("_last") - F.col("_own")).alias("_first")), "doc_id")
    step = F.floor(md5_unit(keyed_text(seed, F.concat_ws(":", "doc_id", "chunk_no"), "run")) * (F.lit(total) - F.col("_own")))
    wanted = placed.where("is_random_next").select("doc_id", "chunk_no", "is_random_next", "a", ((F.col("_first") + F.col("_own") + step) % F.lit(max(total, 1))).alias("_want"))
    drawn = placed.select((F.col("_first") + F.col("chunk_no")).alias("_want"), F.concat("a", "rest").alias("b"))
    return wanted.join(drawn, "_want", "left").drop("_want").unionByName(
        runs.where(~F.col("is_random_next")).select("doc_id", "chunk_no", "is_random_next", "a", F.col("rest").alias("b")))
