"""Check each query that has reference SQL against DuckDB's result for that SQL."""

import pytest

from dialgraph.queries.catalog import QUERIES, sql_of
from tests.samples import make_edge_case_tables, write_tables
from tests.support import assert_same_table, data_dir, connect_duckdb


@pytest.fixture(scope="module", params=["delivered", "awkward"])
def folder(request, spark, tmp_path_factory) -> str:
    if request.param == "delivered":
        return data_dir("sf0.001")
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.mark.parametrize("name", [name for name in QUERIES if sql_of(name)])
def test_query_matches_reference_sql(spark, folder, name):
    result = QUERIES[name](spark, folder)
    assert_same_table(
        result.toArrow(), connect_duckdb(folder).sql(sql_of(name)).to_arrow_table()
    )
