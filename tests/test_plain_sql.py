"""Every job that has plain SQL returns the same rows as that SQL on DuckDB."""

import os

import pytest

from metrolens.plans import arrivals, plain_sql, reports, ridership, tables_build
from tests.compare import assert_same_rows, duckdb_for

MODULES = (ridership, arrivals, reports, tables_build)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(plain_sql.BY_QUERY))
def test_matches_plain_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    expected = duckdb_for(data_dir).execute(plain_sql.BY_QUERY[name]).df()
    assert_same_rows(job(name)(spark, data_dir), expected)
