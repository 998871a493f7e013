"""Every query with an SQL statement returns what DuckDB returns for that statement."""

import os

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from txlens.plans import catalog

NAMES = catalog.sql_statement_names()


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [f"{root}/sf0.001", f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("tables_dir", _dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_statement(spark, name, tables_dir):
    df = getattr(catalog, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, catalog.sql_statement(name))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
