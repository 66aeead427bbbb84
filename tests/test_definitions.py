"""Check that every job with a SQL definition matches it exactly and uses a scalable plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from payops.definitions import get_definition_names
from payops.jobs import get_all_jobs
from payops.operators.skew import SLICE_ROWS_CONFIG_KEY
from tests.compare import assert_matches_definition, physical_plan
from tests.tables import SMALL_SLICE_ROWS

# The warehouse load is covered by the database tests.
JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if name != "payer_marts_to_database"
}
JOBS_WITH_SQL = sorted(JOBS.keys() & get_definition_names())

# Jobs without a SQL definition have their own tests; here they only run against empty input.
CASES = [(kind, name) for kind in ("sample", "awkward") for name in JOBS_WITH_SQL]
CASES += [("empty", name) for name in JOBS]


def _checked_result(spark, kind, folder, name):
    session = spark.newSession()
    if kind == "awkward":
        session.conf.set(SLICE_ROWS_CONFIG_KEY, SMALL_SLICE_ROWS)
    result_df = JOBS[name](session, folder)
    row_count = (
        assert_matches_definition(result_df, folder, name)
        if name in JOBS_WITH_SQL
        else len(result_df.collect())
    )
    assert row_count > 0 or kind == "empty"
    assert row_count == 0 or name in JOBS_WITH_SQL
    return result_df


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since each job uses only one core on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (kind, name): pool.submit(
            _checked_result, spark, kind, request.getfixturevalue(kind), name
        )
        for kind, name in ((case["kind"], case["name"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("kind", "name"), CASES)
def test_job(checks, kind, name):
    plan = physical_plan(checks[kind, name].result())
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
