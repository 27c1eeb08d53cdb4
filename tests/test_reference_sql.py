"""Each job that has reference SQL returns the same rows as DuckDB running that SQL over
the same raw tables, on the regular and on the deliberately dirty tables."""

from __future__ import annotations

import pytest

from aridity.plans import (climate, forecasts, foodsecurity, gauges, impact, palmer, rainfall,
                           reference_sql, reference_sql_names, store)
from tests.conftest import table_dir
from tests.reference import assert_same, duckdb_views

MODULES = [climate, forecasts, foodsecurity, gauges, impact, palmer, rainfall, store]


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    root = table_dir(folder)
    actual = job(name)(spark, root)
    expected = duckdb_views(root).execute(reference_sql(name)).df()
    assert_same(actual, expected)
