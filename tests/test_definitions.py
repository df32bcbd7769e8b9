"""Check that every query with a reference SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from navlake.definitions import list_definition_names
from navlake.queries import QUERIES
from tests.support import assert_same_rows, run_reference_query, write_inputs

DEFINED = sorted(set(QUERIES) & list_definition_names())


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def results(request, spark):
    """Run the test class's selected queries concurrently and yield futures keyed by query name."""
    data_dir = request.getfixturevalue(request.cls.tables)
    tests = [test for test in request.session.items if test.cls is request.cls]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        query_names = [test.callspec.params["name"] for test in tests]
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    tables = "sample_dir"

    @pytest.mark.parametrize("name", DEFINED)
    def test_equals_definition(self, results, sample_dir, name):
        assert_same_rows(results[name].result(), run_reference_query(name, sample_dir))


class TestOnAwkwardRows:
    tables = "awkward_dir"

    @pytest.mark.parametrize("name", DEFINED)
    def test_equals_definition(self, results, awkward_dir, name):
        expected = run_reference_query(name, awkward_dir)
        assert len(expected) > 0
        assert_same_rows(results[name].result(), expected)


class TestOnEmptyTables:
    tables = "empty_dir"

    @pytest.mark.parametrize("name", sorted(QUERIES))
    def test_gives_no_rows(self, results, name):
        assert len(results[name].result()) == 0
