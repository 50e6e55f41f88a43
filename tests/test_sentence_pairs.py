"""Next-sentence pairs: no sentence is lost, and random segments come from other documents."""

import random

from furrow.operators.sentence_pairs import sentence_pairs


def test_every_sentence_is_used(spark):
    rng, made, token = random.Random(1), {}, 0
    for doc in range(30):
        made[doc] = []
        for _ in range(rng.choice([1, 2, 40])):
            n = rng.choice([0, 1, 5, 12, 90])
            made[doc].append(list(range(token, token + n)))
            token += n
    owner = {t: d for d, sentences in made.items() for s in sentences for t in s}
    docs = spark.createDataFrame(list(made.items()), "doc_id long, sentences array<array<int>>")
    pairs = sentence_pairs(docs, target=60).collect()
    used = {t for r in pairs for t in r.a} | {t for r in pairs if not r.is_random_next for t in r.b}
    assert used == set(owner)
    assert all({owner[t] for t in r.a} == {r.doc_id} for r in pairs)
    assert all(r.b and (r.doc_id not in {owner[t] for t in r.b}) for r in pairs if r.is_random_next)
    assert all(r.a[-1] + 1 == r.b[0] for r in pairs if not r.is_random_next)
    share = sum(r.is_random_next for r in pairs) / len(pairs)
    assert 0.4 < share < 0.9 and len({tuple(r.b) for r in pairs if r.is_random_next}) > 10


def test_single_and_no_documents(spark):
    docs = spark.createDataFrame([(1, [[1, 2], [3]]), (2, [])], "doc_id long, sentences array<array<int>>")
    assert sum((r.a + r.b for r in sentence_pairs(docs, target=10).collect()), []) == [1, 2, 3]
    assert sentence_pairs(docs.limit(0), target=10).count() == 0
