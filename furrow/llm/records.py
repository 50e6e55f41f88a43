"""Token sequences in binary record files, with a separate index of offsets for reads in any order.

A record is framed so that a reader can tell a damaged file from a good one::

    payload length   8 bytes, unsigned
    its checksum     4 bytes
    payload          1 byte with the width of an id (2 or 4), then the ids
    its checksum     4 bytes

All numbers are little-endian.  A checksum is the CRC-32 of the bytes before
it, rotated and shifted by a constant, so that records which themselves hold
checksums still give checksums of their own.

Tasks write their files straight to the store that the folder's address names
(a mounted path, or any address that ``pyarrow.fs`` opens).  Every attempt of
a task writes a file of its own, and the index names only the files of the
attempts that Spark accepted; what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import functools
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.packing import WordIds

FILE_BYTES = 64 << 20
HEAD, SUM = struct.Struct("<QI"), struct.Struct("<I")
INDEX_SCHEMA = "doc_id {id_type}, part int, file string, offset long, length long, n_tokens long"


def masked_checksum(data: bytes) -> int:
    """CRC-32 of ``data``, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    """One record of non-negative ids below 2**32."""
    narrow = not len(ids) or ids.max() < 1 << 16
    payload = (b"\2" if narrow else b"\4") + ids.astype("<u2" if narrow else "<u4").tobytes()
    length = len(payload).to_bytes(8, "little")
    return length + SUM.pack(masked_checksum(length)) + payload + SUM.pack(masked_checksum(payload))


def unframe(record: bytes) -> np.ndarray:
    """The ids of one record as 32-bit numbers; ``ValueError`` if the record is damaged or cut off."""
    if len(record) < HEAD.size + 1 + SUM.size:
        raise ValueError("record is cut off")
    length, checksum = HEAD.unpack_from(record)
    payload = record[HEAD.size:-SUM.size]
    if checksum != masked_checksum(record[:8]) or length != len(payload):
        raise ValueError("record has a damaged length")
    if SUM.unpack(record[-SUM.size:])[0] != masked_checksum(payload):
        raise ValueError("record has damaged ids")
    return np.frombuffer(payload, "<u2" if payload[0] == 2 else "<u4", offset=1).astype("<u4")


@functools.lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The tokenizer with the words that this process has met; kept from task to task."""
    return WordIds(definition)


def open_store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder's address and the folder's path there."""
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write each document's ids and ``end_id`` as one record, in ascending order of ``id_col``, and return the index.

    ``folder`` must be new and shared by the cluster.  It gets record files of
    about ``file_bytes`` of text each in ``records``, and the index as Parquet
    in ``index``: ``doc_id``, the number of the file in document order
    (``part``), its name (``file``), the record's ``offset`` and ``length``
    in bytes, and ``n_tokens``.

    Null ids come first.  Rows that share an id follow each other in the order
    of their text's hash.  A null or empty text is the end id alone.  An empty
    table gives an empty index.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    records = f"{folder.rstrip('/')}/records"
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, ids_of, offset, out = f"{part:07d}-{uuid.uuid4().hex}.rec", word_ids(definition), 0, None
        try:
            for batch in batches:
                if out is None:
                    store, path = open_store(records)
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}")
                lengths, counts = [], []
                for text in batch.column(1):
                    chunks = (text.as_py() or "").replace("\n", " ").split(" ")
                    ids = np.frombuffer(b"".join(map(ids_of.__getitem__, filter(None, chunks))) + end, "<u4")
                    lengths.append(out.write(frame(ids)))
                    counts.append(len(ids))
                ends = offset + np.cumsum(lengths, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([part] * len(ends), pa.int32()), pa.array([name] * len(ends), pa.string()),
                    pa.array(ends - lengths), pa.array(lengths, pa.int64()), pa.array(counts, pa.int64()),
                ], ["doc_id", "part", "file", "offset", "length", "n_tokens"])
                offset = int(ends[-1]) if len(ends) else offset
        finally:
            if out is not None:
                out.close()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("doc_id"), F.xxhash64("text")]
    index = rows.repartitionByRange(1 + size // file_bytes, *order).sortWithinPartitions(*order) \
        .mapInArrow(write, INDEX_SCHEMA.format(id_type=rows.schema["doc_id"].dataType.simpleString()))
    index.write.parquet(f"{folder.rstrip('/')}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark, folder: str) -> DataFrame:
    """The index that :func:`write_records` left in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, in the rows' own order and partitions, with their ``ids`` added.

    ``index`` may be any selection of the index in any order, so a shuffled
    epoch is ``read_records(index.orderBy(F.xxhash64(F.lit(epoch), "file", "offset")), folder)``.
    ``ids`` holds little-endian unsigned 32-bit numbers.  A damaged record
    fails the task with its file and offset.
    """
    records = f"{folder.rstrip('/')}/records"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(records)
        opened, source = None, None
        for batch in batches:
            ids = []
            for name, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if name != opened:
                    if source is not None:
                        source.close()
                    opened, source = name, store.open_input_file(f"{path}/{name}")
                try:
                    ids.append(unframe(source.read_at(length, offset)).tobytes())
                except ValueError as damage:
                    raise ValueError(f"{name} at {offset}: {damage}") from damage
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])
        if source is not None:
            source.close()

    return index.mapInArrow(read, T.StructType([*index.schema, T.StructField("ids", T.BinaryType())]))


def in_file_order(index: DataFrame) -> DataFrame:
    """``index`` dealt by file and sorted by offset, so that every file is read once from front to back."""
    return index.repartition("file").sortWithinPartitions("file", "offset")
