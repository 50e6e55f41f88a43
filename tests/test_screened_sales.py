"""The screened house table against pandas on the same rows."""

import pandas as pd

from furrow.plans import housing
from tests.oracle import duckdb_frame


def fails(column: pd.Series) -> set:
    n, text = len(column), column.dtype == object or pd.api.types.is_string_dtype(column)
    counts, failed = column.value_counts(dropna=False), set()
    if (column.isna() | (column == "" if text else False)).sum() * 2 >= n:
        failed.add("missing")
    if counts.iloc[0] * 100 >= 95 * n:
        failed.add("constant")
    if not text:
        if max((column == column.min()).sum(), (column == column.max()).sum()) * 100 >= 90 * n:
            failed.add("saturated")
        if column.notna().all() and (len(counts) == 1 or counts.iloc[0] >= 19 * counts.iloc[1]):
            failed.add("near-constant")
    return failed


def test_columns_that_fail_a_screen_are_dropped(spark, tables, tmp_path):
    homes = duckdb_frame(tables, "SELECT * FROM homes")
    expected = {c: fails(homes[c]) for c in homes.columns if c != "id" and fails(homes[c])}
    rows = housing.screened_sale_table(spark, tables, str(tmp_path / "out")).collect()
    dropped = {r.column_name: set(r.screens) for r in spark.read.parquet(str(tmp_path / "out" / "dropped_columns")).collect()}
    assert dropped == expected and expected
    kept = [c for c in homes.columns if c != "id" and c not in expected]

    def cell(column, value):
        if pd.isna(value):
            return "None" if homes[column].dtype == object or pd.api.types.is_string_dtype(homes[column]) else None
        return value if isinstance(value, str) else str(int(value)) if float(value).is_integer() else str(value)

    plain = [(r["id"], tuple((c, cell(c, r[c])) for c in kept)) for r in homes.to_dict("records")]
    order = lambda rows: sorted(rows, key=repr)
    assert order([(None if pd.isna(i) else int(i), c) for i, c in plain]) == order([(r.id, tuple((c, r.cells[c]) for c in kept)) for r in rows])
    assert all(set(r.cells) == set(kept) for r in rows)
