"""Binary token records: the frame, the order, damaged files and reads in any order."""

import functools
import glob
import os
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from furrow.llm import records
from furrow.llm.jobs import tokenizer_file, write_token_records
from furrow.session import scratch_path

ROWS = [(7, "Seven small words lie in this text.", "x"), (2, None, "x"), (5, "", "x"), (None, "no id", "y"), (5, "twice 5", None), (3, "long " * 30000, "x")]


@pytest.fixture(scope="module")
def written(spark):
    folder = scratch_path(spark, "records-test")
    docs = spark.createDataFrame(ROWS, "doc_id int, text string, offset string").repartition(3)
    return folder, records.write_records(docs, folder, tokenizer_file(), 2, file_bytes=40000)


@functools.cache
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def expected(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("ids", [[], [0], [5, 65535], [65536, 1, 2**32 - 1]])
def test_frame_gives_ids_back_and_finds_damage(ids):
    record = records.frame(np.array(ids, np.int64))
    assert records.unframe(record).tolist() == ids
    for place in range(len(record)):
        with pytest.raises(ValueError):
            records.unframe(record[:place] + bytes([record[place] ^ 1]) + record[place + 1:])
    with pytest.raises(ValueError):
        records.unframe(record[:-1])


def test_records_lie_in_order_and_without_gaps(written):
    folder, index = written
    rows = index.orderBy("part", "offset").collect()
    assert [r.doc_id for r in rows] == [None, 2, 3, 5, 5, 7]
    for name in {r.file for r in rows}:
        own = [r for r in rows if r.file == name]
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert os.path.getsize(f"{folder.removeprefix('file:')}/records/{name}") == sum(r.length for r in own)
    assert len({r.file for r in rows}) > 1


def test_shuffled_reads_give_the_same_texts(written):
    folder, index = written
    read = records.read_records(index.orderBy(F.xxhash64(F.lit(3), "file", "offset")), folder)
    found = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in read.collect())
    assert found == sorted(expected(text) for _, text, _ in ROWS)


def test_damaged_file_is_named(spark, written):
    """One byte of a copy of the files is changed on purpose."""
    folder, index = written
    copy = scratch_path(spark, "damaged").removeprefix("file:")
    os.makedirs(f"{copy}/records")
    for path in glob.glob(f"{folder.removeprefix('file:')}/records/*.rec"):
        data = bytearray(open(path, "rb").read())
        data[13] ^= 1
        open(f"{copy}/records/{os.path.basename(path)}", "wb").write(data)
    with pytest.raises(PythonException) as failure:
        records.read_records(index, copy).collect()
    assert ".rec at 0: record has damaged ids" in str(failure.value)


def test_empty_table(spark):
    folder = scratch_path(spark, "empty-records")
    index = records.write_records(spark.createDataFrame([], "doc_id int, text string"), folder, tokenizer_file(), 2)
    assert records.read_records(index, folder).collect() == []


def test_job_reports_what_the_files_hold(spark, tables):
    start = 0
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    found = {r.doc_id: tuple(r) for r in write_token_records(spark, tables).collect()}
    assert len(found) == len(docs)
    for doc_id, text in docs:
        ids = expected(text)
        assert found[doc_id] == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
