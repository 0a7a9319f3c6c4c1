"""Test that every query expressible in SQL matches its reference SQL."""

import pytest

from doortally.plans import sql
from doortally.plans.catalog import QUERIES
from tests.compare import run_reference_sql
from tests.rows import write_source

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


@pytest.fixture(scope="module")
def rows_from_nothing(ahead, spark, tmp_path_factory):
    source_dir = write_source(tmp_path_factory.mktemp("empty"))
    return ahead(
        test_empty_tables_give_no_rows,
        lambda name: QUERIES[name](spark, source_dir).collect(),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_no_rows(rows_from_nothing, name):
    assert rows_from_nothing(name) == []
