"""Every job that has an SQL definition returns exactly its columns, types and rows."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from tidymart import plans, streaming
from tidymart.cli import all_jobs
from tidymart.definitions import definition_path, load_sql_definition
from tidymart.plans.profiling.columns import audit_any_schema

JOBS = [job for job in all_jobs().values() if definition_path(job).exists()]


def test_every_definition_belongs_to_a_job():
    files = {
        path
        for package in (plans, streaming)
        for path in Path(package.__file__).parent.rglob("*.sql")
    }
    assert files == {definition_path(job) for job in JOBS}


@pytest.mark.parametrize(
    ("session", "folder"),
    [
        ("spark", "sample_dir"),
        ("spark_at_scale", "awkward_dir"),
        ("spark", "empty_dir"),
    ],
)
def test_jobs_match_their_definitions(request, subtests, session, folder):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(folder)
    jobs = [
        job for job in JOBS if job is not audit_any_schema or folder == "sample_dir"
    ]

    def check(job: Callable) -> None:
        assert_matches_sql(job(spark, data_dir), load_sql_definition(job), data_dir)

    with ThreadPoolExecutor(6) as pool:
        checks = {job.__name__: pool.submit(check, job) for job in jobs}
    for name, outcome in checks.items():
        with subtests.test(name):
            outcome.result()
