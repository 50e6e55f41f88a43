import math
from collections import Counter

import pandas as pd
import pytest
import regex

from furrow.operators.evaluation import lcs_length
from furrow.plans import translations
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (translations.split_train_test, translations.SEEDED_SPLIT_SQL),
    (translations.epoch_batches, translations.EPOCH_BATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))


@pytest.fixture(scope="module")
def segs(sf_small):
    return duckdb_frame(sf_small, "SELECT * FROM translations")


def _bleu_tokens(t):
    return regex.sub(r"(\p{P})", r" \1 ", t.lower()).split()


def test_bleu(spark, sf_small, segs):
    matches, possible = [0] * 4, [0] * 4
    c = r = 0
    for ref, hyp in zip(segs.reference, segs.hypothesis):
        rt, ht = _bleu_tokens(ref), _bleu_tokens(hyp)
        c, r = c + len(ht), r + len(rt)
        for n in range(1, 5):
            hg = Counter(tuple(ht[i:i + n]) for i in range(len(ht) - n + 1))
            rg = Counter(tuple(rt[i:i + n]) for i in range(len(rt) - n + 1))
            matches[n - 1] += sum(min(v, rg[g]) for g, v in hg.items())
            possible[n - 1] += max(len(ht) - n + 1, 0)
    logs, smooth = 0.0, 1
    for m, p in zip(matches, possible):
        if p == 0:
            continue
        if m:
            logs += math.log(m / p)
        else:
            smooth *= 2
            logs += math.log(1 / (smooth * p))
    bp = math.exp(1 - r / c) if c < r else 1.0
    expected = 100 * bp * math.exp(logs / 4)
    got = translations.eval_bleu(spark, sf_small).first()["bleu"]
    assert abs(got - expected) < 1e-9


def test_rouge(spark, sf_small, segs):
    f2, fl = [], []
    for ref, hyp in zip(segs.reference, segs.hypothesis):
        rt, ht = ref.split(), hyp.split()
        hb = {tuple(ht[i:i + 2]) for i in range(len(ht) - 1)}
        rb = {tuple(rt[i:i + 2]) for i in range(len(rt) - 1)}
        o = len(hb & rb)
        p = o / len(hb) if hb else 0.0
        rc = o / len(rb) if rb else 0.0
        f2.append(2 * p * rc / (p + rc + 1e-8))
        lcs = lcs_length(ht, rt)
        p = lcs / len(ht) if ht else 0.0
        rc = lcs / len(rt) if rt else 0.0
        beta = p / (rc + 1e-12)
        den = rc + beta ** 2 * p
        fl.append((1 + beta ** 2) * rc * p / den if den else 0.0)
    assert abs(translations.eval_rouge_n(spark, sf_small).first()[0] - sum(f2) / len(f2)) < 1e-12
    assert abs(translations.eval_rouge_l(spark, sf_small).first()[0] - sum(fl) / len(fl)) < 1e-12


def test_lcs_against_dynamic_programming():
    import random

    rng = random.Random(4)
    for _ in range(200):
        a = [rng.choice("abcd") for _ in range(rng.randint(0, 12))]
        b = [rng.choice("abcd") for _ in range(rng.randint(0, 12))]
        dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                dp[i + 1][j + 1] = dp[i][j] + 1 if a[i] == b[j] else max(dp[i][j + 1], dp[i + 1][j])
        assert lcs_length(a, b) == dp[len(a)][len(b)]


def test_length_buckets(spark, sf_small, segs):
    out = translations.length_buckets(spark, sf_small).toPandas()
    lengths = {s: max(len(r.split()), len(h.split())) for s, r, h in zip(segs.segment_id, segs.reference, segs.hypothesis)}
    assert set(out.segment_id) == {s for s, n in lengths.items() if n <= 64}
    assert (out.length < out.bucket_max).all()
    for _, g in out.groupby("bucket_id"):
        counts = g.groupby("batch_id").size()
        assert (counts.iloc[:-1] == g.batch_size.iloc[0]).all()
