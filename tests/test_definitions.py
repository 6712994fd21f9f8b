"""Check that every query with a SQL definition matches it on typical, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.builders import write_dataset
from tests.comparison import assert_matches_sql, discover_queries
from tillhouse.definitions import list_defined_queries, load_sql_definition

# These columns hold the wall-clock time of the refresh.
WALL_CLOCK_COLUMNS = {
    "category_summary": ("last_updated",),
    "elt_first_run": ("last_updated",),
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, spark_at_scale, shop_data, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected comparisons, which run concurrently because each leaves most cores idle."""
    datasets = {
        "ordinary": (spark, shop_data),
        "awkward": (
            spark_at_scale,
            write_dataset(
                tmp_path_factory.mktemp("awkward"),
                generate_edge_case_tables(seed=1),
                files=3,
            ),
        ),
        "empty": (spark, write_dataset(tmp_path_factory.mktemp("empty"), {})),
    }
    queries = discover_queries()

    def compare(name: str, dataset: str) -> None:
        session, data_dir = datasets[dataset]
        result = queries[name](session, data_dir)
        assert_matches_sql(
            result,
            load_sql_definition(name),
            data_dir,
            WALL_CLOCK_COLUMNS.get(name, ()),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["name"], params["dataset"]): pool.submit(compare, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_defined_queries())
@pytest.mark.parametrize("dataset", ["ordinary", "awkward", "empty"])
def test_query_matches_sql_definition(comparisons, name, dataset):
    comparisons[name, dataset].result()


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_query"):
        load_sql_definition("no_such_query")
