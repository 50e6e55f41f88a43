"""Jobs over model outputs, raw task files and rank statistics, against SQL restatements or plain Python."""

import math
from collections import defaultdict
from itertools import combinations, product

import pandas as pd
import pytest

from furrow.operators.rank_correlation import rank_correlations
from furrow.plans import housing, qa, ratings
from tests.oracle import assert_same_rows, duckdb_frame


def plain_rank_correlation(x, y):
    """Coefficients by comparing all pairs of rows."""
    sign = lambda a, b: (a > b) - (a < b)
    rank = lambda v: [sum(b < a for b in v) + (sum(b == a for b in v) + 1) / 2 for a in v]
    pairs = [(sign(x[i], x[j]), sign(y[i], y[j])) for i, j in combinations(range(len(x)), 2)]
    free_x, free_y = sum(a != 0 for a, _ in pairs), sum(b != 0 for _, b in pairs)
    if not free_x or not free_y:
        return None, None
    return pd.Series(rank(x)).corr(pd.Series(rank(y))), sum(a * b for a, b in pairs) / math.sqrt(free_x * free_y)


@pytest.mark.parametrize("range_rows", [7, 100_000])
def test_rank_correlations_match_all_pairs(spark, range_rows):
    # b has one value in a third of the rows, c is constant, d is known in one row only.
    rows = [((i * 37) % 23 if i % 11 else None, 5 if i % 3 == 0 else (i * i) % 17, 1, 2 if i == 4 else None) for i in range(120)]
    columns = ["a", "b", "c", "d"]
    got = {(r.col_a, r.col_b): r for r in rank_correlations(
        spark.createDataFrame(rows, "a int, b int, c int, d int"), columns, range_rows).collect()}
    assert len(got) == 16
    for (i, a), (j, b) in product(enumerate(columns), repeat=2):
        known = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
        expected = plain_rank_correlation([k[0] for k in known], [k[1] for k in known])
        assert got[a, b].n == len(known)
        assert (got[a, b].spearman, got[a, b].kendall) == pytest.approx(expected), (a, b)


def test_house_rank_correlations(spark, sf_tiny):
    homes = duckdb_frame(sf_tiny, "SELECT lot_area, sale_price FROM homes WHERE lot_area IS NOT NULL AND sale_price IS NOT NULL")
    expected = plain_rank_correlation(homes.lot_area.tolist(), homes.sale_price.tolist())
    row = housing.rank_correlation(spark, sf_tiny).where("col_a = 'lot_area' and col_b = 'sale_price'").first()
    assert (row.n, row.spearman, row.kendall) == (len(homes), pytest.approx(expected[0]), pytest.approx(expected[1]))


def test_best_answers(spark, tables, tmp_path):
    contexts = {q["id"]: p["context"].split() for a in duckdb_frame(tables, "SELECT paragraphs FROM qa_articles").paragraphs
                for p in a for q in p["qas"] if p["context"] is not None}
    texts, nothing = defaultdict(dict), {}
    null = lambda x: x is None or math.isnan(x)
    for w in duckdb_frame(tables, "SELECT * FROM qa_span_scores").to_dict("records"):
        q, words = w["qa_id"], contexts.get(w["qa_id"])
        if words is None:
            continue
        starts, ends = (sorted((-float(s), p) for p, s in enumerate(w[c]) if not null(s))[:20] for c in ("start_scores", "end_scores"))
        if not null(w["start_scores"][0]) and not null(w["end_scores"][0]):
            nothing[q] = min(nothing.get(q, math.inf), float(w["start_scores"][0]) + float(w["end_scores"][0]))
        for (a, s), (b, e) in product(starts, ends):
            if s and s <= e < s + 30 and w["first_word"] + e <= len(words) and w["is_best_window"][s]:
                text = " ".join(words[w["first_word"] + s - 1:w["first_word"] + e])
                texts[q][text] = max(texts[q].get(text, -math.inf), -a - b)
    rows = []
    for q in texts.keys() | nothing.keys():
        some = sorted((-s, t) for t, s in texts[q].items())
        every = sorted(some + ([(-nothing[q], "")] if q in nothing else []))
        kept = every[:20] + [x for x in every[20:] if x[1] == ""]
        answer = some[0][1] if some and not (q in nothing and -nothing[q] < some[0][0]) else ""
        total = sum(math.exp(-s) for s, _ in kept)
        rows += [(q, i + 1, t, -s, math.exp(-s) / total, t == answer) for i, (s, t) in enumerate(kept)]
    expected = pd.DataFrame(rows, columns=["qa_id", "rank", "text", "score", "probability", "is_answer"])
    assert_same_rows(qa.qa_n_best(spark, tables, str(tmp_path / "answers")), expected)
    answers = spark.read.parquet(str(tmp_path / "answers"))
    assert {(r.qa_id, r.answer) for r in answers.collect()} == {(r[0], r[2]) for r in rows if r[5]}


def test_history_recommendations(spark, tables):
    vectors = {}
    for line in duckdb_frame(tables, "SELECT line FROM text_files WHERE file_name LIKE '%/vectors/%' ORDER BY line_no").line:
        fields = line.split("\t")
        if len(fields) == 18:
            vectors[fields[0]] = [float(x) for x in fields[1:]]
    rated = defaultdict(list)
    for r in duckdb_frame(tables, "SELECT DISTINCT * FROM ratings").itertuples():
        rated[r.user_id].append((r.movie_id, r.rating))
    users = sorted(rated)[:40]
    rows = []
    for u in users:
        known = [(vectors[m], float(r)) for m, r in rated[u] if m in vectors and not pd.isna(r)]
        length = math.sqrt(sum(r * r for _, r in known))
        own = [sum(r * v[i + 1] for v, r in known) / length if length else 0.0 for i in range(16)]
        seen = {m for m, _ in rated[u]}
        best = sorted((-(v[0] + sum(a * b for a, b in zip(own, v[1:], strict=True))), m) for m, v in vectors.items() if m not in seen)
        rows += [(u, i + 1, -s) for i, (s, _) in enumerate(best[:100])]
    got = ratings.history_recommendations(spark, tables)
    assert got.select("user_id").distinct().count() == len(rated)
    assert_same_rows(got.where(got.user_id.isin(users)).select("user_id", "rank", "score"), pd.DataFrame(rows, columns=["user_id", "rank", "score"]))
