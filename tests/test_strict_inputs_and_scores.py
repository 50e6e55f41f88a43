"""Malformed column-dict requests, and chi-square selection with a planted feature."""

import pytest

from furrow.operators.selection import chi_square_pvalue, select_chi_square
from furrow.sources.requests import parse_column_dicts

# Request bodies made up for the test; the second group is malformed on purpose.
GOOD = {'{"inputs": [{"a": {"0": 1}, "other": {"0": "x"}}, {"b": {"0": 2.5}}]}': [(1, None), (None, 2.5)], ' {"inputs": [{}], "more": 3} ': [(None, None)], '{"inputs": []}': []}
BAD = ['{"inputs": [{"a": {"0": 1}}]} tail', '{"inputs": "[{\\"a\\": {\\"0\\": 1}}]"}', '{"inputs": [{"a": 1}]}', '{"inputs": [3]}', '{"inputs": {"a": {"0": 1}}}',
       '{"inputs": [{"a": {"0": 1}}', '[]', '', None, '{"other": 1}', '{"inputs": null}', '{"inputs": [null]}', '{"inputs": []} {"inputs": []}']


def test_column_dicts_are_rejected_once_if_malformed(spark):
    bodies = [*GOOD, *BAD]
    table = spark.createDataFrame(list(enumerate(bodies)), "id int, payload string")
    rows, rejects = parse_column_dicts(table, "payload", [("a", "int"), ("b", "double")], ["id"])
    assert sorted(r.id for r in rejects.collect()) == list(range(len(GOOD), len(bodies)))
    found = [(r.id, r.row_no, r.a, r.b) for r in rows.collect()]
    assert sorted(found, key=lambda r: r[:2]) == [(i, n, *cells) for i, cells in enumerate(GOOD.values()) for n, cells in enumerate(cells)]


def test_tail_probabilities_of_known_values(spark):
    for stat, dof, tail in [(3.841458820694124, 1, 0.05), (18.307038053275146, 10, 0.05), (0.0, 3, 1.0)]:
        assert chi_square_pvalue(spark, stat, dof) == pytest.approx(tail, abs=1e-12)
    assert chi_square_pvalue(spark, 1.0, 0) is None


@pytest.mark.parametrize("planted", [True, False])
def test_selection_finds_the_feature_that_follows_the_label(spark, planted):
    rows = [(i % 2, str((i % 2 if planted else i // 2) % 3), str(i // 2 % 4), "same") for i in range(480)]
    table = spark.createDataFrame(rows, "label int, signal string, noise string, constant string")
    scores = {r.feature: r for r in select_chi_square(table, ["noise", "constant", "signal"], "label", 1).collect()}
    assert scores["signal"].selected == planted and (scores["signal"].p_value < 1e-9) == planted
    assert scores["constant"].p_value is None and not scores["constant"].selected
