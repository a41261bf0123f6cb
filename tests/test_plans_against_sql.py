"""Test each plan against its reference SQL, if any, on the supplied and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from tripyard import plans

PLANS = plans.catalog()
PLANS_WITH_SQL = sorted(
    {file.stem for file in Path(plans.__file__).parent.glob("*/*.sql")} & set(PLANS)
)


@pytest.fixture(scope="module")
def comparisons(request, spark, exports_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(
            PLANS[name](spark, exports_dir), plans.sql_text(name), exports_dir
        )

    tests = (item for item in request.session.items if item.module is request.module)
    selected_plans = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in selected_plans}


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
