"""Corpus operators against plain Python versions, on small rows that include odd ones."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import licenses, mixing, order_minhash, packing, pii, quality_rules, shards, simhash, toxicity, url_templates
from furrow.llm.components import connected_components
from furrow.llm.jobs import with_next
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, piece string"
random.seed(5)
VOCABULARY = ["alpha", "Beta", "gamma,", "delta", "épée", "Zürich.", "one", "two", "three", "four"]


def prose(n):
    return " ".join(random.choice(VOCABULARY) + random.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(120)
    # Invented contact data and keys, made up for these tests.
    odd = [None, "", " \n\t ", "word", "a b", base, base, base + " tail", "same line\nsame line\nother\n", prose(6000),
           "mail a.b@x.example.org or _c@y.example.net_d@z.example.com now", "host 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5",
           "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 12 34", "call +1 (555) 010-9999 or +12", "x" * 20000 + "@", "7 " * 9000,
           "Released under the MIT License. Apache License, CC BY-NC 4.0 gnu general public license", "mit license mit license", "İstanbul 'S <|endoftext|> ½ ﬁ"]
    return odd + [prose(random.randint(1, 300)) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 3 else None, t, "en", [None, "a", "b", "c"][i % 4 if i % 3 else 1], 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_classes(docs):
    found = simhash.near_duplicate_classes(simhash.fingerprints(docs, keep=["doc_id", "text"])).collect()
    mask = (1 << 64) - 1
    assert len(found) == docs.count()
    assert all(r.fingerprint & mask == plain.simhash(r.text) for r in found)
    named = [(r.doc_id if r.doc_id is not None else 10**9, r.fingerprint & mask) for r in found]
    expected = [c if c != 10**9 else None for c in plain.classes(named)]
    assert [r.component_id for r in found] == expected


def test_small_trees_find_all_links(spark):
    rng = random.Random(3)
    centers = [rng.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centers for _ in range(60)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), tree_size=7)
    found = {r.node: r.component for r in connected_components(links).collect()}
    groups = plain.classes([(i, v) for i, v in enumerate(values)])
    assert len({found.get(s, s) for s in signed}) == len(set(groups))


def test_one_row_of_each_class_stays(docs, empty):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    classes = simhash.near_duplicate_classes(simhash.fingerprints(docs, keep=["doc_id"]))
    assert kept.count() == classes.select("component").distinct().count()
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_text_statistics(docs):
    for r in quality_rules.with_statistics(docs).select("text", "_statistics.*").collect():
        assert {k: r[k] for k in plain.statistics(r.text)} == plain.statistics(r.text)


def test_rules_find_a_planted_cause(spark, empty):
    rows = [(i, (prose(80) if i % 4 else " ".join(w + "###" for w in prose(80).split()))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()}
    assert kept == {i for i in range(400) if i % 4}
    assert quality_rules.keep_good(docs, labels.limit(0)).count() == 400
    assert quality_rules.keep_good(empty, labels).count() == 0


def test_rules_find_rare_junk_beside_a_vague_cause(spark):
    rng, rows = random.Random(1), []
    for i in range(6000):
        rare, capitals = i % 100 == 0, rng.randint(0, 500)
        bad = rare or capitals > 400 and rng.random() < 0.5
        rows.append((i, 200, 1000, rng.randint(101, 120) if rare else rng.randint(0, 100), 0, 0, capitals, 150, int(bad)))
    table = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in ["doc_id", *quality_rules.COUNTS, "bad"]))
    rules = quality_rules.learn_rules(table, F.col("doc_id"))
    dropped = {r.doc_id for r in table.where(~quality_rules.verdict(rules)).collect()}
    rare = set(range(0, 6000, 100))
    assert len(dropped & rare) >= 50 and len(dropped - rare) <= 10


def test_personal_data_spans(docs):
    for r in pii.detect(docs, keep=["text"]).collect():
        assert [(s.kind, s.start, s.end) for s in r._fixed] == plain.personal(r.text)


def test_context_discovers_unknown_identifiers(spark, empty):
    # Made-up keys: most have a known shape, the last one is found only by what stands before it.
    rows = [(i, f"{prose(5)} api_key = {random.getrandbits(160) | 1 << 159:040x} {prose(5)}") for i in range(20)]
    rows += [(20, "the api_key = Zq81-77aXw end"), (21, "room 1234567 end"), (22, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r for r in pii.mask_personal_data(docs).collect()}
    assert masked[20].text == "the api_key = [identifier] end" and masked[20].n_chars == len(masked[20].text)
    assert masked[21].text == "room 1234567 end" and masked[22].text is None
    assert pii.mask_personal_data(empty).count() == 0


def test_every_reliable_context_discovers_identifiers(spark):
    # Made-up keys after 1100 different words; the last key of each word is found only by that word.
    names = ["".join(chr(97 + i // 26 ** k % 26) for k in range(3)) for i in range(1100)]
    secret = lambda: f"{random.getrandbits(160) | 1 << 159:040x}"
    rows = [(i, "\n".join([f"{name} = {secret()}" for _ in range(8)] + [f"{name} = Zq81-{i}aXw"])) for i, name in enumerate(names)]
    masked = pii.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(masked) == 1100 and all(r.text.endswith(f"\n{names[r.doc_id]} = [identifier]") for r in masked)


def test_masking_keeps_other_text(docs):
    for r in docs.select("text", pii.masked(F.col("text"), pii.fixed_spans(F.coalesce("text", F.lit("")))).alias("masked")).collect():
        expected, at = "", 0
        for kind, start, end in sorted(plain.personal(r.text), key=lambda s: (s[1], s[2])):
            if start >= at:
                expected += r.text[at:start] + f"[{kind}]"
            at = max(at, end)
        assert (r.masked or "") == expected + (r.text or "")[at:]


def test_mix_meets_targets(spark, empty):
    rows = [(i, prose(5 + i % 40), ["a", "b", "c", None][min(3, i % 7)]) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs)).collect()
    taken, size, target = Counter(), Counter(), {}
    for r in mix:
        taken[r.source] += r.copies * r.size
        size[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 45 for s in size)
    assert sorted(mix) == sorted(mixing.mix_sources(docs, mixing.cyclic_weights(docs)).collect())
    repeated = mixing.repeat_rows(docs, mixing.mix_sources(docs, mixing.cyclic_weights(docs)))
    assert repeated.count() == sum(r.copies for r in mix)
    assert mixing.mix_sources(empty, mixing.cyclic_weights(empty)).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(dict), defaultdict(list)
    unique = docs.dropDuplicates()
    for r in packing.pack_documents(unique, path, group_bytes=20_000).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for d in unique.collect():
        joined = sum((pieces[d.doc_id][k] for k in sorted(pieces[d.doc_id])), [])
        assert joined == tokenizer.encode(d.text or "", add_special_tokens=False).ids + [1]
    for held in sequences.values():
        ends = [0] + [o + n for o, n in sorted(held)]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 4096
    assert packing.pack_documents(empty, path).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.array([random.randint(1, 100) for _ in range(500)])
    found, _ = packing.best_fit_decreasing(lengths, 100)
    rest, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in rest if r >= lengths[i]]
        if fits:
            rest.remove(min(fits))
        expected[i] = (min(fits) if fits else 100) - lengths[i]
        rest.append(expected[i])
    assert len(set(found.tolist())) == len(rest)


def test_license_phrases(docs, empty):
    for r in licenses.scan_licenses(docs, keep=["text"]).collect():
        n, places = plain.phrase_places(r.text, licenses.PHRASES)
        assert r.n_words == n and sorted((p["first"], p["label"]) for p in r.places) == places
    assert licenses.scan_licenses(empty).count() == 0


def test_license_rules_suppress_contained_names(spark):
    text = "This file is licensed under the GNU Lesser General Public License, version 2.1."
    found = licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first().detections
    assert {d.label for d in found} == {"lgpl"} and max(d.confidence for d in found) == 1.0


def license_labels(text):
    return {d["label"] for d in licenses.Scanner().scan(text.encode())[2]}


def test_ordinary_words_alone_are_no_license():
    assert license_labels("Lizenz und license: wir fahren mit dem Zug, Apache helicopters, expat life, FreeBSD") == set()
    assert license_labels("See the MIT license and the Apache License, Version 2.0") == {"mit", "apache"}


@pytest.mark.parametrize("label", licenses.LICENSES)
def test_every_license_name_is_found(label):
    alone, *others = [[n for n in group.split("|") if n] for group in licenses.LICENSES[label]]
    for name in sum(others, alone):
        assert license_labels(f"SPDX-License-Identifier: {name.upper()}") == {label}, name
        assert license_labels(f"see the {name}" + ("" if name in alone else " licence")) == {label}, name


def test_license_short_names_and_longer_names():
    for text, label in {"SPDX-License-Identifier: GPL-2.0-only": "gpl", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl", "under GPLv3": "gpl",
                        "SPDX-License-Identifier: MPL-2.0": "mpl", "you may redistribute it under the GNU Lesser General Public License": "lgpl",
                        "You may copy the work, see the GNU Library General Public License": "lgpl"}.items():
        assert license_labels(text) == {label}, text


def test_licenses_are_found_without_the_word():
    for text, label in {"Distributed under the Apache 2.0": "apache", "released under MIT": "mit", "available under the new BSD": "bsd-3-clause"}.items():
        assert license_labels(text) == {label}, text
    assert license_labels("available under X11 and Python 3, you may use PHP") == set()


def test_order_minhash(docs):
    rows = docs.select("text", order_minhash.order_minhash(F.col("text")).alias("print")).collect()
    prints = defaultdict(set)
    for r in rows:
        prints[r.text or ""].add(r.print)
    assert all(len(p) == 1 for p in prints.values())
    a = " ".join(f"w{i}" for i in range(400))
    moved = " ".join(f"w{i}" for i in [*range(200, 400), *range(200)])
    near = docs.sparkSession.createDataFrame([(a, a + " end", moved, "other text entirely")], "a string, b string, c string, d string")
    sign = lambda c: order_minhash.order_minhash(F.col(c))
    same, shuffled, other = near.select(*[order_minhash.likeness(sign("a"), sign(c)) for c in "bcd"]).first()
    assert same > 0.9 and 0.2 < shuffled < 0.8 and other < 0.1


def test_next_row_over_ranges(spark):
    ids = random.sample(range(10**6), 700)
    rows = with_next(spark.createDataFrame([(i, str(i)) for i in ids], "k long, v string"), "k", ["v"], range_rows=50).collect()
    order = sorted(ids)
    assert {r.k: r.next_v for r in rows} == {k: str(order[(i + 1) % 700]) for i, k in enumerate(order)} and len(rows) == 700


def test_shards_fit_their_limit(docs, empty):
    found = shards.assign_shards(docs, shard_bytes=3000).collect()
    size, rows = Counter(), Counter()
    for r in found:
        size[r.shard] += r.bytes
        rows[r.shard] += 1
    assert len(found) == docs.count() and all(size[s] <= 3000 or rows[s] == 1 for s in size)
    assert not any(a != b and b.startswith(a) for a in size for b in size)
    assert shards.assign_shards(empty).count() == 0


def test_url_rules_and_templates(spark):
    rules = [("com/", "allow"), ("shop.com/old/", "block"), ("net/es/", "block")]
    urls = [None, "no scheme", "http://A.com", "http://A.com/x?y", "https://www.shop.com/old/1#t", "http://site.net/es/1"]
    urls += [f"http://site.net/es/{i}" for i in range(40)] + ["http://site.net/fr/9", "http://new.org/a/b"]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r for r in url_templates.judge_urls(table, rules).collect()}
    assert len(found) == len(urls)
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(6)] == [
        ("", "", None), ("", "", None), ("a.com", "", None), ("a.com", "/x", "com/"), ("www.shop.com", "/old/1", "shop.com/old/"),
        ("site.net", "/es/1", "net/es/")]
    assert found[4].verdict == "block" and found[len(urls) - 1].verdict == "allow"


def test_url_branches_without_examples_are_allowed(spark):
    urls = [f"http://site.net/{lang}/{i}" for lang in ("es", "fr", "en", "de") for i in range(30)] + ["http://site.net/", "http://site.net/es"]
    urls += [f"http://site.net/es/a/b/c/{i}" for i in range(9)]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    judged = lambda *blocked: {urls[r.page_id]: r for r in url_templates.judge_urls(table, [(b, "block") for b in blocked]).collect()}
    found = judged("net/es/", "net/fr/")
    assert len(found) == len(urls) and all((r.verdict == "block") == (r.rule is not None) for r in found.values())
    assert found["http://site.net/en/3"].template != found["http://site.net/fr/3"].template
    # Below the last level that tells templates apart, one blocked example speaks for its neighbours.
    found = judged("net/es/a/b/c/1", "net/es/1")
    assert {u for u, r in found.items() if r.verdict == "block" and r.rule is None} == {f"http://site.net/es/a/b/c/{i}" for i in range(9) if i != 1}


def test_fuzzy_lexicon_matches_edit_distance():
    terms = ["idiot", "clown", "scum"]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    lexicon = toxicity.FuzzyLexicon(terms)
    words = {t[:i] + c + t[j:] for t in terms for i in range(len(t) + 1) for j in (i, i + 1, i + 2) for c in ("", "x", "id")}
    for w in words:
        near = [edits(w, t) for t in terms if edits(w, t) == 0 or edits(w, t) == 1 and len(t) >= toxicity.FUZZY_LENGTH]
        assert lexicon[w] == (min(near) if near else None), w


def test_toxicity_on_held_out_documents(spark, empty):
    # Mild insults planted in made-up prose.
    rows = [(i, prose(30) + (f" you {random.choice(['moron', 'clown'])} " + prose(5) if i % 5 == 0 else "")) for i in range(600)] + [(600, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels, trains=F.col("doc_id") % 4 != 2).collect()}
    held = [i for i in range(600) if i % 4 == 2]
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in held) and scores[600] < 0.3
    assert toxicity.score_documents(empty, labels).count() == 0
