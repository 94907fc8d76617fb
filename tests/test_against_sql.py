"""Every query that has reference SQL returns the same rows and columns as DuckDB does."""

from __future__ import annotations

import os

import pytest

from moundlab.plans import from_files
from moundlab.plans.reference_sql import ORACLES
from tests.compare import diff, duck_rows, duckdb_with_tables, spark_rows

# Means are exact in both engines, so rounded values agree exactly; unrounded
# statistics may differ in the last bits of a double.
ROUNDING_TOL = 1e-9


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(from_files, name)(spark, sf001)
    con = duckdb_with_tables(sf001)
    cols = [d[0] for d in con.execute(ORACLES[name]).description]
    assert df.columns == cols
    problems = diff(spark_rows(df), duck_rows(con, ORACLES[name]), tol=ROUNDING_TOL)
    assert not problems, "\n".join(problems)
