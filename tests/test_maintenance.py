"""Item maintenance, quality checks, zones, traffic and transforms against DuckDB."""

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, fill
from tillwright.functions import timezones as Z
from tillwright.operators import quality as Q
from tillwright.plans import maintenance as M

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", ROOTS)
@pytest.mark.parametrize("job,sql", [
    (M.check_constraints, Q.CHECK_CONSTRAINTS_SQL),
    (M.find_orphans, Q.FIND_ORPHANS_SQL),
    (M.normalize_store_timezones, Z.NORMALIZE_STORE_TIMEZONES_SQL),
    (M.store_local_time, Z.STORE_LOCAL_TIME_SQL),
])
def test_job_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("name", sorted(M.STRING_JOBS_SQL))
def test_string_jobs(spark, name):
    root = data_root("odd")
    assert_same_rows(getattr(M, name)(spark, root), root, M.STRING_JOBS_SQL[name])


def test_add_timestamp_and_chain(spark):
    root = data_root("sf0.01")
    assert_same_rows(M.add_timestamp(spark, root), root, fill(M.ADD_TIMESTAMP_SQL, as_of=M.RUN_AS_OF))
    assert_same_rows(M.apply_transforms(spark, root), root,
                     fill(M.APPLY_TRANSFORMS_SQL, as_of=M.RUN_AS_OF))
