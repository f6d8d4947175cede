"""Compare each query's result with its reference SQL."""

import pytest

from devigil.queries.statements import list_statement_names, load_statement
from devigil.threads import SparkThreadPool
from tests.awkward_tables import write_tables
from tests.support import discover_queries, to_multiset, run_duckdb_sql, settings

QUERIES = discover_queries()

# These queries cannot be expressed in SQL; test_estimates.py and test_code_lists.py cover them instead.
QUERIES_WITHOUT_REFERENCE_SQL = {
    "approx_distinct_overview",
    "approx_load_delay_quantiles",
    "load_code_list_csv",
    "predict_event_type",
    "suggest_problem_categories",
}


@pytest.fixture(scope="module")
def folders(sample_tables, awkward_tables, tmp_path_factory):
    empty_tables = tmp_path_factory.mktemp("empty")
    write_tables(empty_tables, {})
    return {
        "sample": sample_tables,
        "awkward": awkward_tables,
        "empty": str(empty_tables),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Run the selected cases concurrently, since query planning dominates the runtime on small tables."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with SparkThreadPool(spark) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_statement_names())
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(runs, folders, name, tables):
    actual = runs[name, tables].result()
    expected = run_duckdb_sql(folders[tables], load_statement(name))
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_REFERENCE_SQL))
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    runs, name, tables
):
    assert runs[name, tables].result().num_rows == 0


@pytest.mark.parametrize(
    "name",
    [
        "reports_as_listed",
        "unlisted_devices",
        "withdrawn_reports",
        "reload_source_files",
        "fact_selected_rebuild",
    ],
)
def test_salted_joins_match_reference_sql(spark, awkward_tables, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(
            discover_queries()[name](spark, awkward_tables)
        ) == to_multiset(run_duckdb_sql(awkward_tables, load_statement(name)))
