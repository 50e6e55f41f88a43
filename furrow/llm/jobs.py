"""Corpus jobs over the tables of a folder: each reads its table, applies one operator and reports the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.ordinal import with_prefix_sum
from furrow.llm import (alignment, licenses, merkle, mixing, order_minhash, packing, pii, quality_rules, records, shards, simhash, toxicity,
                        url_templates)
from furrow.llm.common import bound, words
from furrow.session import saved, scratch_path
from furrow.sources.tables import read_table

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
RANGES_PER_TASK = 4
TOXIC_FROM = 0.3
TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer, by default the word-level one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document; no shard exceeds 64 MiB of text unless one document does."""
    return shards.assign_shards(read_table(spark, data_dir, "documents")).drop("row_key")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's url, by rules and path templates learned from them and from the pages' own texts."""
    return url_templates.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, bad=poor_page(F.col("html")))


def poor_page(html: Column) -> Column:
    """Whether the text of a web page has too few words or repeats itself too much; null for a null page."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^<>]*+>", " ")
    return F.when(html.isNotNull(), bound(words(text), lambda w: quality_rules.base_failed(
        {"n_words": F.size(w), "n_repeat_words": quality_rules.repeated_words(w)}.__getitem__)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    docs = read_table(spark, data_dir, "documents")
    signed = saved(simhash.fingerprints(docs, keep=["doc_id"]), "signed")
    return simhash.near_duplicate_classes(signed).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    held_out = lambda c: F.crc32(c.cast("string").cast("binary")) % 4 == 2
    scored = toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                      trains=~held_out(F.col("doc_id")))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    starts = F.transform("places", lambda p: p["first"])
    listed = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    base = F.transform("places", lambda p: p["label"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform("detections", lambda d: d["label"]))).alias("labels"),
        F.greatest(F.when(F.size("places") > 0, 0.6).otherwise(0.0),
                   F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0))).alias("score"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of at most 4096 tokens, packed into as few sequences as possible."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file())
    digests = saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "piece-digests")
    return packing.pack(digests, -(-digests.count() // packing.GROUP_PIECES))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    docs = quality_rules.with_statistics(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counted = saved(docs.select("doc_id", "_statistics.*"), "text-statistics")
    training = quality_rules.labelled_statistics(counted, read_table(spark, data_dir, "labels"))
    rules = quality_rules.learn_rules(training.where(~quality_rules.base_failed()), F.col("doc_id"))
    failed = quality_rules.base_failed()
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash fingerprints of every document and of a copy whose second half comes from the next document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("fingerprint", order_minhash.order_minhash(F.col("text")))
    paired = with_next(marked, "doc_id", ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    both = paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    signed = both.withColumn("edited_fingerprint", order_minhash.order_minhash(F.col("edited")))
    return signed.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                         order_minhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         order_minhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def with_next(rows: DataFrame, key: str, columns: list[str], range_rows: int = 2000) -> DataFrame:
    """Add ``next_<column>`` from the row with the next higher ``key``; the last row is followed by the first.

    The key order is cut into ranges of about ``range_rows`` rows, or of more
    where that would make over ``RANGES_PER_TASK`` times the session's shuffle partitions.  The first
    row of each range is also sent to the range before it, so each range finds
    its rows' successors alone.  Null keys come first; rows that share a key
    follow each other in the order of their hashes.
    """
    keys = rows.select(key)
    count = keys.count()
    most = RANGES_PER_TASK * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(1, min(count // range_rows, most))
    cuts = keys.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges).alias("c")).first()["c"]
    starts = sorted(set(cuts or [])) if ranges > 1 else []
    place = _range_of(F.col(key), starts)
    heads = keys.groupBy(place.alias("_range")).agg(F.min(F.struct(F.col(key).isNotNull(), key)).alias("h")).collect()
    first = {r["_range"]: r["h"][key] for r in heads}
    order = sorted(first)
    before = {r: order[i - 1] for i, r in enumerate(order)}
    previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if order else F.create_map(F.lit(0), F.lit(0))
    head = F.create_map(*[x for r in order for x in (F.lit(r), F.lit(first[r]).cast(rows.schema[key].dataType))]) if order else None
    own = F.struct(F.col("_own").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.element_at(previous, F.col("_own")).alias("range"), F.lit(True).alias("guest"))
    placed = rows.withColumn("_own", place)
    leads = F.lit(False) if head is None else F.col(key).eqNullSafe(F.element_at(head, F.col("_own")))
    dealt = placed.withColumn("_to", F.explode(F.when(leads, F.array(own, guest)).otherwise(F.array(own))))
    window = Window.partitionBy("_to.range").orderBy("_to.guest", F.col(key).asc_nulls_first(), F.xxhash64(*columns))
    following = dealt.select("*", *[F.lead(c).over(window).alias(f"next_{c}") for c in columns])
    return following.where(~F.col("_to.guest")).drop("_own", "_to")


def _range_of(key: Column, starts: list) -> Column:
    """How many of the sorted ``starts`` lie below ``key``, found in two steps: by block, then inside the block."""
    if not starts:
        return F.lit(0)
    width = max(1, int(len(starts) ** 0.5))
    blocks = [starts[i:i + width] for i in range(0, len(starts), width)]
    heads = F.array(*[F.lit(b[0]) for b in blocks])
    inner = F.array(*[F.array(*[F.lit(x) for x in b]) for b in blocks])
    block = F.size(F.filter(heads, lambda s: s < key))
    inside = F.size(F.filter(F.get(inner, F.greatest(block - 1, F.lit(0))), lambda s: s < key))
    return F.when(key.isNull() | (block == 0), F.lit(0)).otherwise((block - 1) * width + inside).cast("int")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digests of the fixed kinds, and all spans."""
    detected = pii.detect(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    found = saved(detected.withColumn("_row", F.monotonically_increasing_id()), "personal-data")
    new = pii.discovered(found, pii.learn_patterns(found), ["_row"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("_fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.join(new, "_row", "left").select("doc_id", *[count(k) for k in pii.KINDS], F.sha2(listed(F.col("_fixed")).cast("binary"), 256).alias("base_sha256"),
                        listed(pii.all_spans()).alias("spans"))


def write_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as binary token records in order of their ids; what the files then hold for each document."""
    folder = scratch_path(spark, "token-records")
    index = records.write_records(read_table(spark, data_dir, "documents"), folder, tokenizer_file(), end_id=2)
    read = records.read_records(records.in_file_order(index), folder)
    digests = read.select("doc_id", "part", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    placed = with_prefix_sum(digests, [F.col("part"), F.col("offset")], F.col("n_tokens"), "_end")
    return placed.select("doc_id", (F.col("_end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, and whether it tells apart the texts that lost their capital letters."""
    docs = read_table(spark, data_dir, "documents")
    hashed = lambda text: merkle.row_hash([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("doc_id", "source", hashed(F.col("text")).alias("leaf"), F.when(changed, hashed(lowered)).alias("found"))
    leaves = saved(leaves.withColumn("found", F.coalesce("found", "leaf")), "leaves")
    folded = merkle.fold(*merkle.build_manifest(leaves, "source", ["doc_id"], "leaf"), "found")
    return folded.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a byte-level and a piece tokenizer meet in every document, and how common their links are in the corpus."""
    aligned = alignment.align_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    aligned = saved(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    common = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return aligned.drop("pairs").join(alignment.link_strength(aligned, "_row"), "_row", "left") \
        .select("doc_id", *alignment.COUNTS, common("n_best"), common("count_sum"), "groups_sha256")
