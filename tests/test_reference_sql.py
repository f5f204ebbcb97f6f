"""Every job that has reference SQL returns exactly the rows that SQL states,
on the regular tables and on the small tables with nulls and repeats."""

import pytest

from forumlake import plans
from forumlake.plans import history, ingest, learning, refine, reports, state_jobs, streams
from tests.compare import assert_same, duck

MODULES = [refine, reports, ingest, learning, state_jobs, streams, history]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", plans.reference_sql_names())
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(name)(spark, data_dir), duck(data_dir), plans.reference_sql(name))
