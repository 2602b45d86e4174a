"""Test each job against its reference SQL on the sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from amparo.jobs import JOBS
from tests.support.tables import to_multiset, run_sql

# The edge-case dataset runs with auto-broadcast disabled to force large-table query plans,
# in a time zone with a fractional-hour UTC offset.
SETTINGS = {
    "small_dir": {},
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    },
    "empty_dir": {},
}


def get_reference_sql(job_name: str) -> str | None:
    module = JOBS[job_name].__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return each column's name and type, ignoring time zones since they only affect display."""
    return [
        (field.name, re.sub("tz=[^]]*", "tz", str(field.type)))
        for field in table.schema
    ]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for each selected job's result and physical plan.

    Jobs run concurrently because they spend most of their time waiting on inputs this small.
    """

    def run_job(name, data_dir, settings):
        session = spark.newSession()
        for setting in settings.items():
            session.conf.set(*setting)
        result_df = JOBS[name](session, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(
            run_job, name, request.getfixturevalue(data), SETTINGS[data]
        )
        for name, data in dict.fromkeys(
            (params["name"], params["data"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", SETTINGS)
def test_result_matches_reference_sql(request, results, name, data):
    actual, _ = results[name, data].result()
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(data))
    assert get_column_types(actual) == get_column_types(expected)
    assert to_multiset(actual) == to_multiset(expected)
    assert (
        data != "awkward_dir" or expected.num_rows
    ), "the tables give this job nothing to find"


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
@pytest.mark.parametrize("data", ["empty_dir"])
def test_empty_input_returns_no_rows(results, name, data):
    actual, _ = results[name, data].result()
    assert actual.num_rows == 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["awkward_dir"])
def test_plan_has_no_python_udfs_and_only_equi_joins(results, name, data):
    _, plan = results[name, data].result()
    assert not re.findall("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)
