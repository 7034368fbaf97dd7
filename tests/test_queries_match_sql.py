"""Verify that each query with a ``*_SQL`` reference statement returns the same result as the SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan, collect_sql_test_cases
from tillworks.queries import warehouse
from tillworks.queries.listing import QUERY_MODULES


@pytest.fixture(scope="module")
def comparisons(request, spark, shop_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    statements = {case["query"]: case["statement"] for case in cases}

    def compare(query):
        result = query(spark, shop_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
        )
        assert_matches_sql(result, shop_dir, statements[query])

    # Run the warehouse queries serially because they overwrite the same tables.
    with ThreadPoolExecutor(3) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        pools = {warehouse.__name__: serial_pool}
        yield {
            q: pools.get(q.__module__, parallel_pool).submit(compare, q)
            for q in statements
        }


@pytest.mark.parametrize(("query", "statement"), collect_sql_test_cases(*QUERY_MODULES))
def test_query_matches_reference_sql(comparisons, query, statement):
    comparisons[query].result()
