"""Test every job on generated, edge-case and empty tables, against reference SQL if available."""

import re
from functools import partial

import pytest

from runrate import plain_sql
from runrate.catalog import JOBS
from tests.builders import physical_plan, settings
from tests.comparison import assert_matches_sql
from tests.side_by_side import run_selected_cases

SQL = plain_sql.load_statements()

# Physical operators that compare all row pairs or process rows outside the JVM.
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|ExistingRDD"
)


def check_job(spark, name: str, data_dir: str, may_be_empty: bool = False) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert not UNSCALABLE_PLAN_PATTERN.search(physical_plan(result_df))
    if name in SQL:
        assert_matches_sql(result_df, SQL[name], data_dir, may_be_empty)
    else:
        assert result_df.collect() or may_be_empty


@pytest.fixture(scope="module")
def job_checks(spark, request):
    def make_check(name, folder):
        data_dir = request.getfixturevalue(folder)
        may_be_empty = folder != "odd_dir"
        return partial(check_job, spark.newSession(), name, data_dir, may_be_empty)

    return run_selected_cases(request, test_job, make_check)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job(job_checks, request, name, folder):
    job_checks[request.node.nodeid].result()


def test_every_sql_statement_has_matching_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", ["arr_point_in_time", "stream_daily_bookings"])
def test_dates_use_utc_regardless_of_session_time_zone(spark, odd_dir, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        check_job(spark, name, odd_dir)
