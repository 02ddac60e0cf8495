"""Check that each job with a SQL definition returns the same rows, columns and types as that query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from examloom.definitions import get_sql_definition
from examloom.jobs import JOBS
from tests.support.compare import assert_same_rows


def _column_types(table: pa.Table):
    return [(field.name, field.type.id) for field in table.schema]


@pytest.fixture(scope="module")
def results(request, spark, data):
    """Return a future per selected job. Jobs run concurrently because they must be able to share a SparkSession."""

    def run_job(name):
        return JOBS[name](spark, data.path).toArrow()

    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name) for name in sorted(job_names, reverse=True)
        }


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_sql_definition(job)]
)
def test_job_matches_sql_definition(results, data, name):
    actual = results[name].result()
    expected = data.sql(get_sql_definition(JOBS[name]))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)
