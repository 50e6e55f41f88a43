"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint holds the majority bits of its shingles'
hashes.  Fingerprints that differ in at most ``radius`` bits are linked and
documents connected by links form one class.

To find all links without comparing all pairs, a fingerprint is cut into
``radius + 2`` blocks: two fingerprints within the radius agree on at least
two whole blocks, so they meet in the shard of those two.  A shard is held in
BK-trees (children keyed by their Hamming distance to the parent) of bounded
size; a search follows only edges that can lead to fingerprints within the
radius.  A shard with more fingerprints than one tree holds is dealt over
several trees, and each pair of them is searched in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import content_key, renamed
from furrow.llm.components import connected_components
from furrow.session import saved

SHINGLE_WORDS = 3
RADIUS = 3
TREE_SIZE = 4096
_HASH = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles of a UTF-8 text, as a signed integer.

    A-Z are lower-cased; words are split at ASCII white space.  Fewer words
    than a shingle count as one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 or len(words) == shingle_words \
        else iter([b" ".join(words)])
    hashes = np.fromiter(map(_HASH, shingles), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, n, 16384):
        bits = np.unpackbits(hashes[k:k + 16384].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", keep: list[str | Column] | None = None,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of every row with the ``fingerprint`` of its text; a null text counts as empty."""
    kept = docs.select(*(keep or []))
    schema = kept.schema.add("fingerprint", "long")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())],
                                             [*batch.schema.names[:-1], "fingerprint"])

    return docs.select(*(keep or []), F.col(text_col).cast("binary").alias("_text")).mapInArrow(sign, schema)


class BKTree:
    """Fingerprints by Hamming distance: a node is ``[value, {distance: child}]``."""

    def __init__(self, values: list[int]):
        self.root: list | None = None
        for v in values:
            self.add(v)

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while True:
            d = (node[0] ^ value).bit_count()
            if d == 0:
                return
            child = node[1].get(d)
            if child is None:
                node[1][d] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            other, children = open_nodes.pop()
            d = (other ^ value).bit_count()
            if d <= radius:
                found.append(other)
            for edge, child in children.items():
                if d - radius <= edge <= d + radius:
                    open_nodes.append(child)
        return found


def _forest(tree: list[int], queries: list[int] | None, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within the radius of each other, at most one for each fingerprint."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    mask = (1 << 64) - 1
    index, links = BKTree([] if queries is None else [v & mask for v in tree]), []
    for q in (v & mask for v in (tree if queries is None else queries)):
        for other in index.within(q, radius):
            a, b = root(q), root(other)
            if a != b:
                parent[a] = b
                links.append((q, other))
        if queries is None:
            index.add(q)
    return links


def near_links(prints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``prints.fingerprint``, enough to connect every pair within ``radius``."""
    count = radius + 2
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(count)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    shards = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("k")) \
        .select("fingerprint", "k.pair", "k.bits")
    sizes = shards.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1")
    trees = F.ceil(F.col("n") / tree_size).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    dealt = shards.join(sizes, ["pair", "bits"]).withColumn("trees", trees).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    dealt = dealt.select("pair", "bits", "fingerprint", "own", low.alias("low"), high.alias("high"))
    tasks = dealt.groupBy("pair", "bits", "low", "high").agg(
        F.collect_list(F.when(F.col("own") == F.col("low"), value)).alias("tree"),
        F.collect_list(F.when((F.col("own") == F.col("high")) & (F.col("low") != F.col("high")), value)).alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for same, tree, queries in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
                     for link in _forest(tree, None if same else queries, radius)]
            ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return tasks.select((F.col("low") == F.col("high")).alias("same"), "tree", "queries").mapInArrow(search, "a long, b long")


def near_duplicate_classes(signed: DataFrame, id_col: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """Add ``component_id``, the smallest ``id_col`` among all rows connected by links, to a saved table with ``fingerprint``.

    Null ids take part but never name a class unless it has no other id.
    Equal texts, empty ones included, share a fingerprint and so a class.
    """
    prints = saved(signed.groupBy("fingerprint").agg(F.min(id_col).alias("_least")), "fingerprints")
    parts = connected_components(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    named = prints.join(parts, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("_least").alias("component_id"))
    classes = saved(named.join(ids, "component").select("fingerprint", "component_id", "component"), "classes")
    return signed.join(classes, "fingerprint")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = RADIUS,
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of every class of near duplicates: the one with the smallest id, ties broken by the row's hash.

    Identical rows count as copies, so one of them stays.
    """
    keys = [F.col(id_col).alias("_id"), content_key(docs).alias("_row")]
    signed = saved(fingerprints(docs, text_col, keys, shingle_words), "signed")
    classes = near_duplicate_classes(signed, "_id", radius)
    # Ids sort before a missing id; the row's hash makes the choice unique.
    best = classes.groupBy("component").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("best"))
    stays = saved(best.select(F.col("best._row").alias("_row")), "representatives")
    # Identical rows meet in the join's partition, where all but one are dropped.
    held, columns = renamed(docs)
    return held.withColumn("_row", content_key(held)).join(stays, "_row").dropDuplicates(["_row"]).select(*columns)
