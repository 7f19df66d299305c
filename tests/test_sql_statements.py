"""Test that every query with reference SQL matches it exactly and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import DataFrameWriter

from hitloom.catalog import get_builtin_queries, load_sql, list_sql_queries
from hitloom.operators.traffic.queries import website_overview
from tests.support import assert_same_rows, open_tables, get_physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plan of each intermediate Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@pytest.fixture(scope="module")
def runs(request, spark, sample, written_plans):
    """Yield a (plan, rows) future per selected query. Queries are small, so they run in parallel."""

    def run_query(query):
        result_df = query(spark, sample)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_tests = {item.name for item in request.session.items}
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, query)
            for name, query in get_builtin_queries().items()
            if f"test_query_matches_its_statement[{name}]" in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_its_statement(runs, sample, name):
    expected = open_tables(sample).sql(load_sql(name)).to_arrow_table()
    plan, rows = runs[name].result()
    assert expected.num_rows > 0
    assert_same_rows(rows, expected)
    assert not [op for op in UNSCALABLE_OPERATORS if op in plan]


def test_write_plans_have_no_unscalable_operators(runs, written_plans):
    wait(runs.values())
    violations = {
        path: op
        for path, plan in written_plans.items()
        for op in UNSCALABLE_OPERATORS
        if op in plan
    }
    assert not violations


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(website_overview(spark, sample))
    assert "GreaterThanOrEqual(created_at" in plan
    assert "url_path" not in plan
