"""Every query with reference SQL returns exactly what DuckDB returns for that SQL, on the
sf0.01 tables and on the small tables with NULLs, repeated rows and repeated keys."""

import pytest

from fraudstar.plans.reference_sql import reference_sql
from helpers import duckdb_rows, query, rows

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = rows(query(name)(spark, root).collect())
    assert got == duckdb_rows(root, SQL[name])
