"""Every job with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

import pytest

from compare import assert_same, data_dir, duck
from tally.jobs import activity, cohorts, etl, experiments, monitoring, orders, report

MODULES = [activity, etl, experiments, cohorts, monitoring, orders, report]
CASES = [(m, name) for m in MODULES for name in m.REFERENCE_SQL]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("module,name", CASES, ids=[name for _, name in CASES])
def test_job_matches_reference_sql(spark, tables, module, name):
    path, con = tables
    result = getattr(module, name)(spark, path)
    assert_same(result, con, module.REFERENCE_SQL[name])
