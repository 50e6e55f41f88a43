"""Merkle manifests against a plain tree."""

import hashlib

import pytest

from furrow.llm import merkle
from tests.llm import plain

FIELDS = ("leaf", "found", "subroot", "root", "proof_sha256", "folded_root")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def folded(spark, rows, height=merkle.LEVELS):
    table = spark.createDataFrame(rows, "source string, id int, leaf string, found string, _at string, root int")
    return merkle.fold(*merkle.build_manifest(table, "source", ["id"], "leaf", height), "found", height)


@pytest.mark.parametrize("sizes, height", [
    ({"a": 1}, 3), ({None: 1, "a": 16, "b": 17, "é": 2}, 3), ({"hot": 300, None: 17, **{f"s{i}": 1 for i in range(18)}}, 1),
], ids=["one row", "null group", "many subtrees"])
def test_manifest_equals_plain_tree(spark, sizes, height):
    rows = [(group, i // 2, digest(f"{group}{i // 3}"), digest(f"{i}") if i % 5 == 0 else digest(f"{group}{i // 3}")) for group, n in sizes.items() for i in range(n)]
    found = folded(spark, [(*r, "kept", 0) for r in rows], height)
    assert found.columns == ["source", "id", "leaf", "found", "_at", "subroot", "root", "proof_sha256", "folded_root"]
    assert {r._at for r in found.collect()} == {"kept"}
    key = lambda r: (r[0] or "", *r[1:])
    got = sorted(((r.source, r.id, *(r[f] for f in FIELDS)) for r in found.collect()), key=key)
    assert got == sorted(plain.merkle(rows), key=key)


def test_empty_table(spark):
    assert folded(spark, []).collect() == []


def test_row_hash_tells_null_from_text_and_fields_apart(spark):
    rows = spark.createDataFrame([(None, "a"), ("-", "a"), ("", "a"), ("é", "1:a"), ("é1:", "a")], "a string, b string")
    found = [r[0] for r in rows.select(merkle.row_hash([rows.a, rows.b])).collect()]
    assert found == [digest(t) for t in ("-1:a", "1:-1:a", "0:1:a", "2:é3:1:a", "4:é1:1:a")]
