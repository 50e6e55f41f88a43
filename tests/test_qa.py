import collections
import re
import string

import pandas as pd

from furrow.plans import qa
from tests.oracle import assert_same_rows, duckdb_frame


def _articles(sf):
    return duckdb_frame(sf, "SELECT * FROM qa_articles")


def _questions(sf):
    out = []
    for a in _articles(sf).to_dict("records"):
        for p in a["paragraphs"]:
            for q in p["qas"]:
                out.append((a["title"], p["context"], q))
    return out


def test_qa_examples(spark, sf_small):
    rows = []
    for title, ctx, q in _questions(sf_small):
        imp = bool(q["is_impossible"]) if q["is_impossible"] is not None else False
        if imp:
            rows.append((q["id"], title, ctx, q["question"], True, "", -1))
            continue
        answers = list(q["answers"]) if q["answers"] is not None else []
        if not answers:
            continue
        t, s = answers[0]["text"], answers[0]["answer_start"]
        if s is not None and s >= 0 and ctx[s:s + len(t)] == t:
            rows.append((q["id"], title, ctx, q["question"], False, t, s))
    exp = pd.DataFrame(rows, columns=["qa_id", "title", "context", "question", "is_impossible", "answer_text", "answer_start"])
    assert_same_rows(qa.qa_examples(spark, sf_small), exp)


def _norm(s):
    s = "".join(ch for ch in s.lower() if ch not in set(string.punctuation))
    s = re.sub(r"\b(a|an|the)\b", " ", s)
    return " ".join(s.split())


def _f1(p, g):
    pt, gt = _norm(p).split(), _norm(g).split()
    common = collections.Counter(pt) & collections.Counter(gt)
    same = sum(common.values())
    if not pt or not gt:
        return float(pt == gt)
    if same == 0:
        return 0.0
    pr, rc = same / len(pt), same / len(gt)
    return 2 * pr * rc / (pr + rc)


def test_eval_qa(spark, sf_small):
    preds = duckdb_frame(sf_small, "SELECT * FROM qa_predictions")
    pmap = dict(zip(preds.qa_id, preds.prediction))
    em, f1 = [], []
    for _, _, q in _questions(sf_small):
        answers = list(q["answers"]) if q["answers"] is not None else []
        golds = [""] if q["is_impossible"] or not answers else [a["text"] for a in answers]
        p = pmap.get(q["id"], "")
        em.append(max(float(_norm(p) == _norm(g)) for g in golds))
        f1.append(max(_f1(p, g) for g in golds))
    got = qa.eval_qa(spark, sf_small).first()
    assert got["n_questions"] == len(em)
    assert abs(got["exact"] - 100 * sum(em) / len(em)) < 1e-9
    assert abs(got["f1"] - 100 * sum(f1) / len(f1)) < 1e-9


def test_best_threshold_runs(spark, sf_small):
    row = qa.eval_best_threshold(spark, sf_small).first()
    assert 0 <= row["best_exact"] <= 100 and 0 <= row["best_threshold"] <= 1


def test_best_threshold_matches_sequential_sweep(spark, sf_small):
    preds = duckdb_frame(sf_small, "SELECT * FROM qa_predictions WHERE no_answer_prob IS NOT NULL")
    pmap = {r.qa_id: r for r in preds.itertuples()}
    scores, has_ans = {}, {}
    for _, _, q in _questions(sf_small):
        if q["id"] not in pmap:
            continue
        answers = list(q["answers"]) if q["answers"] is not None else []
        golds = [""] if q["is_impossible"] or not answers else [a["text"] for a in answers]
        scores[q["id"]] = max(float(_norm(pmap[q["id"]].prediction) == _norm(g)) for g in golds)
        has_ans[q["id"]] = any(_norm(g) != "" for g in golds)
    cur = best = sum(1 for k in scores if not has_ans[k])
    thresh = 0.0
    for k in sorted(scores, key=lambda k: (pmap[k].no_answer_prob, k)):
        cur += scores[k] if has_ans[k] else (-1 if pmap[k].prediction else 0)
        if cur > best:
            best, thresh = cur, pmap[k].no_answer_prob
    row = qa.eval_best_threshold(spark, sf_small).first()
    assert abs(row["best_exact"] - 100.0 * best / len(scores)) < 1e-9
    assert row["best_threshold"] == thresh


def test_training_windows_mark_answers(spark, sf_small):
    out = qa.qa_training_features(spark, sf_small).toPandas()
    ex = qa.qa_examples(spark, sf_small).toPandas().set_index("qa_id")
    assert set(out.qa_id) == set(ex.index)
    for r in out.itertuples():
        assert len(r.input_ids) == len(r.segment_ids) <= 384
        n_doc = int(sum(r.segment_ids)) - 1
        assert len(r.max_context) == n_doc
        if ex.loc[r.qa_id, "is_impossible"]:
            assert r.start_position == 0 and r.end_position == 0
        else:
            assert (r.start_position == 0) == (r.end_position == 0)
            assert r.start_position <= r.end_position < len(r.input_ids) - 1
    answered = out[(out.start_position > 0)]
    assert answered.qa_id.nunique() >= 0.9 * (~ex.is_impossible).sum()


def test_examples_in_pieces_are_cut_without_joins(spark):
    from furrow.operators.qa import examples_in_pieces

    pieces = ["[UNK]", "the", "bo", "##at", "is", "red", "!", "what"]
    # Made-up examples: an answer of two words, none, and a context without words.
    rows = [("a", "The  boat is red!", "What?", "boat is", 5, False), ("b", "the boat", "what", "", -1, True), ("c", " ", "what", "", -1, True)]
    examples = spark.createDataFrame(rows, "qa_id string, context string, question string, answer_text string, answer_start int, is_impossible boolean")
    cut = examples_in_pieces(examples, pieces)
    assert "Join" not in cut._jdf.queryExecution().executedPlan().toString()
    assert {(r.qa_id, tuple(r.doc_ids), tuple(r.query_ids), r.tok_start, r.tok_end) for r in cut.collect()} == {
        ("a", (1, 2, 3, 4, 5, 6), (7, 0), 1, 3), ("b", (1, 2, 3), (7,), -1, -1)}
