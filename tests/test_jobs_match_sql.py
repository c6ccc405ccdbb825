"""Compare each deterministic job's column names, types and rows with its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from stagewright.jobs import all_jobs, expected_sql
from tests.awkward_export import make_single_row_tables, write_export
from tests.support import assert_matches_sql, get_data_folder

JOBS = all_jobs()
JOBS_WITH_SQL = sorted(
    path.stem for path in files("stagewright.jobs").joinpath("sql").glob("*.sql")
)
# These jobs generate new load IDs on every run; test_jobs_by_property.py checks those IDs.
JOBS_WITH_CURRENT_TIMESTAMPS = (
    "initial_load",
    "incremental_append_load",
    "stream_append_load",
)
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def assert_job_matches_sql(spark, name: str, folder: str) -> None:
    result_df = JOBS[name](spark, folder)
    if name in JOBS_WITH_CURRENT_TIMESTAMPS:
        result_df = result_df.drop("load_id")
    assert_matches_sql(result_df, expected_sql(name), folder)


@pytest.fixture(scope="module", params=["sample", "awkward", "one row", "empty"])
def folder(request, spark, awkward_folder, tmp_path_factory):
    """Yield the input folder for each test dataset.

    The edge-case export exercises the large-table code paths: broadcast joins are disabled and
    hot keys are salted.
    """
    if request.param == "sample":
        yield get_data_folder("sf0.01")
    elif request.param == "one row":
        yield write_export(
            tmp_path_factory.mktemp("one_row"), make_single_row_tables(seed=11)
        )
    elif request.param == "empty":
        yield write_export(tmp_path_factory.mktemp("empty"), {})
    else:
        spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("stagewright.operators.skew._SAMPLE_SHARE", 1.0)
            patch.setattr("stagewright.operators.skew._MIN_SAMPLED_ROWS", 1)
            yield awkward_folder
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Check the selected jobs concurrently, since one job leaves most cores idle on small tables."""
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in module_tests)
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(assert_job_matches_sql, spark, name, folder)
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
