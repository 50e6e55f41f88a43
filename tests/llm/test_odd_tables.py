"""Clashing column names, copies, overlaps and gaps that once lost or leaked rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from furrow.llm import mixing, pii, quality_rules, shards, simhash, url_templates
from furrow.llm.jobs import poor_page

CLASHING = ["_row", "_row_key", "row_key", "_copies", "_copy", "_label_id", "_id", "_text", "shard", "source_size", "_doc_1", "fingerprint", "bad"]


@pytest.fixture(scope="module")
def clashing(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "ab"[i % 2], *([f"kept {i}"] * len(CLASHING))) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING))


def rows_of(table):
    return Counter(map(tuple, table.collect()))


def test_clashing_names_are_kept(spark, clashing, tmp_path):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    before = rows_of(clashing)
    assert rows_of(simhash.drop_near_duplicates(clashing)) == before
    assert rows_of(quality_rules.keep_good(clashing, labels.limit(0))) == before
    assert set(rows_of(quality_rules.keep_good(clashing, labels))) <= set(before)
    assert rows_of(pii.mask_personal_data(clashing.withColumn("text", F.lit("plain words")))).total() == 40
    mixed = rows_of(mixing.repeat_rows(clashing, mixing.mix_sources(clashing, mixing.cyclic_weights(clashing))))
    assert mixed and set(mixed) <= set(before)
    shards.write_shards(clashing, shards.assign_shards(clashing, shard_bytes=2000), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert rows_of(written.select(*clashing.columns)) == before


def test_rows_that_differ_by_the_place_of_a_null_both_stay(spark):
    docs = spark.createDataFrame([(1, "some text", "x", None), (1, "some text", None, "x")], "doc_id long, text string, lang string, source string")
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs))
    assert mix.select("row_key").distinct().count() == 2


def test_copies_are_written_to_their_own_shards(spark, tmp_path):
    docs = spark.createDataFrame([(7, "x" * 100)] * 50 + [(8, "y" * 10)], "doc_id long, text string")
    path = str(tmp_path / "shards")
    shards.write_shards(docs, shards.assign_shards(docs, shard_bytes=1000), path)
    written = spark.read.parquet(path)
    assert written.count() == 51 and dict(written.dtypes)["shard"] == "string"
    assert written.groupBy("shard").agg(F.sum(F.length("text")).alias("n")).agg(F.max("n")).first()[0] <= 1000


def test_masking_covers_a_span_that_holds_many_others(spark):
    # A made-up address whose local part holds 600 numbers like network addresses.
    text = "to a_10.0.0.1" + "".join(f"_{i % 250}.1.1.1" for i in range(600)) + "@mail.example.org end"
    masked = spark.createDataFrame([(text,)], "text string").select(pii.masked(F.col("text"), pii.fixed_spans(F.col("text")))).first()[0]
    assert masked == "to [email] end"


def test_one_large_document_does_not_shut_out_small_ones(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * (5000 if i % 50 == 0 else rng.randint(5, 60))), "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.mix_sources(docs, mixing.cyclic_weights(docs)).collect():
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)


def test_bad_pages_block_their_section(spark):
    good = "<p>" + " ".join(f"word{i}" for i in range(80)) + "</p>"
    poor = "<script>" + "x y z " * 90 + "</script><p>buy now</p>"
    pages = [(f"http://site.org/{part}/{i}", poor if part == "ads" else good) for part in ("ads", "news") for i in range(30)]
    pages += [("http://site.org/ads/x", good), ("http://site.org/news/x", poor), ("http://site.org/news/y", None), ("http://other.org/ads/1", poor)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {pages[r.page_id][0]: r.verdict for r in url_templates.judge_urls(table, [], bad=poor_page(F.col("html"))).collect()}
    assert all((verdict == "block") == url.startswith("http://site.org/ads/") for url, verdict in found.items())
