"""Each query that has reference SQL beside its code returns what the SQL returns."""

from pathlib import Path

import pytest

from aerolake.plans import audits, capacity, delivery, insights, reports, status
from compare import assert_same, duckdb_rows, rows_of

LIBRARY = Path(__file__).resolve().parent.parent / "aerolake"

QUERIES = {}
for module in (reports, status, delivery, audits, insights, capacity):
    for path in sorted((LIBRARY / "plans").glob("*.sql")):
        fn = getattr(module, path.stem, None)
        if callable(fn):
            QUERIES[path.stem] = (fn, path)


def test_every_sql_file_has_a_query():
    names = {p.stem for p in (LIBRARY / "plans").glob("*.sql")}
    assert names == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_sql(name, tables, spark, request):
    tables_dir = request.getfixturevalue(tables)
    fn, path = QUERIES[name]
    df = fn(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, path.read_text())
    assert df.columns == columns
    assert_same(rows_of(df), expected)
