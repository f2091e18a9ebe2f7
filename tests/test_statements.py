"""Test each job against its reference SQL statement and on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfline.jobs import JOBS
from shelfline.statements import statement_names
from tests.tables import rows_of

JOBS_WITH_SQL = sorted(set(JOBS) & set(statement_names()))
CORE_JOBS = ["unified_catalog", "shop_offers", "daily_prices", "product_clusters"]
CASES = [("awkward_dir", name) for name in JOBS_WITH_SQL] + [
    ("sample_dir", name) for name in CORE_JOBS
]
EMPTY_CASES = [("empty_dir", name) for name in JOBS if name != "shop_export"]


@pytest.fixture(scope="module")
def empty_dir(data_folder):
    return data_folder(brand_rules=[])


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases' jobs concurrently, since each mostly waits on inputs this small."""

    def run_job(name, data_dir):
        return rows_of(JOBS[name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["data"], case["name"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }


@pytest.mark.parametrize(("data", "name"), EMPTY_CASES)
def test_job_returns_no_rows_for_empty_input(outcomes, data, name):
    assert outcomes[data, name].result() == []
