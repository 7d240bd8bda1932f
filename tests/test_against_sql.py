"""Compare each query with its reference SQL, where one is defined, in four input scenarios."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tarebook.catalog import get_named_queries, get_reference_sql
from tarebook.session import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from tests.awkward import write_awkward_tables, write_tables
from tests.support import assert_matches_sql, configured

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if get_reference_sql(query)
}

# Force the large-input code paths, and verify that results do not depend on ANSI mode.
LARGE_SCALE_CONF = {
    ROWS_PER_TASK_CONF: "40",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward_as_if_huge", "empty"]
)
def comparisons(
    request, spark, data_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    if request.param == "sample":
        input_dir = data_dir
    else:
        write_inputs = (
            write_tables if request.param == "empty" else write_awkward_tables
        )
        input_dir = write_inputs(tmp_path_factory.mktemp("tables"))

    @inheritable_thread_target(spark)
    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, input_dir), get_reference_sql(QUERIES[name]), input_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    settings = LARGE_SCALE_CONF if request.param.endswith("huge") else {}
    with configured(spark, settings), ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(compare, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
