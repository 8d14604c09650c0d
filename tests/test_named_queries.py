"""Tests that each named query with a reference SQL statement returns exactly the same result."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from riskgrove.plans import named_queries, sql
from tests import made_up
from tests.comparison import assert_same_table, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_root, awkward_folder, tmp_path_factory):
    if request.param == "empty":
        return made_up.write_data_folder(
            tmp_path_factory.mktemp("empty"), made_up.generate_forest_tables()
        )
    return f"{data_root}/sf0.01" if request.param == "sample" else awkward_folder


@pytest.fixture(scope="module")
def results(spark, folder, awkward_folder):
    """Return a future per query. Queries run concurrently, as they mostly wait on small tables."""

    def run_query(name):
        return named_queries()[name](spark, folder).toArrow()

    scale_context = (
        made_up.like_large_tables() if folder == awkward_folder else nullcontext()
    )
    with scale_context, ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in sql.statement_names()}


@pytest.mark.parametrize("name", sql.statement_names())
def test_query_matches_reference_sql(folder, results, name):
    assert_same_table(results[name].result(), run_sql(folder, sql.statement(name)))
