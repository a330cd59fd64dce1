"""Estimates checked against brute-force exact answers, within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest
from ballotmap.plans import jobs


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_share_quantiles_within_rank_bounds(spark, mid_dir):
    facts = jobs.tabulate_municipality_job(spark, mid_dir)
    got = {r.sq_candidato: r for r in jobs.approx_share_quantiles_job(spark, mid_dir).collect()}
    per = {}
    for r in facts.where("proportion IS NOT NULL").select("sq_candidato", "place_key", "proportion").dropDuplicates(["sq_candidato", "place_key"]).collect():
        per.setdefault(r.sq_candidato, []).append(r.proportion)
    assert set(per) == set(got)
    for sq, values in per.items():
        values.sort()
        n = len(values)
        assert got[sq].n == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            value = getattr(got[sq], name)
            assert value in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 0)
