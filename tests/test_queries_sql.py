"""Every query that has result SQL agrees with it on the small tables and on the odd tables."""

from __future__ import annotations

import os

import pytest

from ballotmap.plans import expected_sql, jobs
from ballotmap.streaming import jobs as stream_jobs

from .sqlcheck import assert_same, connect


def _job(name):
    return getattr(jobs, f"{name}_job", None) or getattr(stream_jobs, f"{name}_job")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(expected_sql.ALL))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} tables are not present")
    assert_same(_job(name)(spark, data_dir), connect(data_dir), expected_sql.ALL[name])
