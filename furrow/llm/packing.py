"""Token sequences of fixed capacity: documents cut into pieces, pieces packed best-fit decreasing.

A segment tree over the remaining capacities 0..capacity tells which
capacities have an open sequence, so the tightest sequence that still takes
a piece is found in logarithmic time.  The pieces are dealt at random into
groups of bounded size and every group is packed by one task; a group leaves
at most a few sequences part-filled, a share that does not grow with the data.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 4096
END_ID = 1
#: What one task packs at a time: pieces without their ids, or bytes of text where the ids travel along.
GROUP_PIECES = 32768
GROUP_BYTES = 32 << 20
#: Most words kept with their ids by a task's process: white-space separated chunks, and the parts in them.
CHUNKS_KEPT, PARTS_KEPT = 300_000, 700_000

PIECE_SCHEMA = "doc_id {id_type}, piece int, start long, length long, ids binary"


class WordIds(dict):
    """Ids of white-space separated chunks as little-endian 32-bit bytes, looked up or computed once.

    A tokenizer that splits at white space and encodes every word on its own
    gives a text the joined ids of its chunks.  Chunks of Latin-1 letters are
    cut into the tokenizer's words here, so that ``end.`` and ``End`` share
    one entry; all others are left to the tokenizer whole.
    """

    PLAIN = re.compile(r"[!-~¡-¬®-ÿ]+")
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.parts: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if self.PLAIN.fullmatch(chunk) and "<|" not in chunk:
            found = []
            for part in self.PARTS.findall(chunk.lower()):
                ids = self.parts.get(part)
                if ids is None:
                    ids = self._encode(part)
                    if len(self.parts) < PARTS_KEPT:
                        self.parts[part] = ids
                found.append(ids)
            ids = b"".join(found)
        else:
            ids = self._encode(chunk)
        if len(self) < CHUNKS_KEPT:
            self[chunk] = ids
        return ids


@functools.lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``capacity`` ids.

    ``tokenizer_file`` is a word-level tokenizer definition (JSON) with lower-case
    words split at white space; the calling process reads it and sends it to the
    tasks.  Each document ends with ``end_id``.  Returns ``doc_id, piece`` (from
    0), ``start`` (ids of the document before the piece), ``length, ids``
    (little-endian unsigned 32-bit ids).  A null or empty text is the end id
    alone.  Rows that repeat an id are pieces of their own documents.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    cut = 4 * capacity
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(definition)
        for batch in batches:
            rows, piece, ids = [], [], []
            for i, text in enumerate(batch.column(1)):
                chunks = (text.as_py() or "").replace("\n", " ").split(" ")
                whole = b"".join(map(ids_of.__getitem__, filter(None, chunks))) + end
                for k in range(0, len(whole), cut):
                    rows.append(i)
                    piece.append(k // cut)
                    ids.append(whole[k:k + cut])
            numbers = np.array(piece, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers.astype(np.int32)),
                pa.array(numbers * capacity), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
            ], ["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(encode, PIECE_SCHEMA.format(id_type=id_type))


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.some = bytearray(2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, remaining: int) -> None:
        self.at[remaining].append(sequence)
        node = remaining + self.leaves
        while node and not self.some[node]:
            self.some[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(sequence, remaining)`` with the least remaining capacity that takes ``length``."""
        some, node = self.some, length + self.leaves
        while not some[node]:
            while node & 1:  # a right child: go on to the right of its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if some[2 * node] else 2 * node + 1
        remaining = node - self.leaves
        sequence = self.at[remaining].pop()
        if not self.at[remaining]:
            some[node] = 0
            while node > 1 and not some[node ^ 1]:
                node >>= 1
                some[node] = 0
        return sequence, remaining


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length its sequence number (from 0) and its offset there."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, count = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.take_tightest(length)
        if found is None:
            found, count = (count, capacity), count + 1
        sequences[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            opened.add(found[0], found[1] - length)
    return sequences, offsets


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of one sequence lie without gaps from offset 0.  Other columns are
    carried along.  The pieces are dealt evenly over ``groups`` tasks, each of
    which keeps its share in memory.  An empty table stays empty.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        lengths = np.concatenate([b.column("length").to_numpy(zero_copy_only=False) for b in held])
        sequences, offsets = best_fit_decreasing(lengths, capacity)
        sequences += TaskContext.get().partitionId() << 32
        at = 0
        for b in held:
            part = slice(at, at + b.num_rows)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(sequences[part]), pa.array(offsets[part])],
                                             [*b.schema.names, "sequence_id", "offset"])
            at += b.num_rows

    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")
    return pieces.drop("sequence_id", "offset").repartition(max(1, groups)).mapInArrow(fill, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Documents to packed sequences with their ids: :func:`token_pieces`, then :func:`pack` in groups of about ``group_bytes`` of text."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return pack(token_pieces(docs, tokenizer_file, id_col, text_col), -(-size // group_bytes))
