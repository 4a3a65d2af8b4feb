"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from logscope import jobs
from logscope.functions.clock import hour_of


def test_approx_distinct_hosts_within_five_percent(spark, sf001):
    approx = {r.hour_of_day: r.host_count for r in jobs.approx_distinct_hosts_by_hour(spark, sf001).collect()}
    exact = {
        r.h: r.n
        for r in jobs.logs(spark, sf001)
        .filter("label IS NOT NULL")
        .groupBy(hour_of("log_time").alias("h"))
        .agg(F.countDistinct("host").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for h, n in exact.items():
        assert abs(approx[h] - n) <= round(0.05 * n)


def _v(sorted_vals, i):
    return sorted_vals[min(max(i, 1), len(sorted_vals)) - 1]


def test_approx_noisy_nodes_rank_bounds(spark, sf001):
    stats = jobs.node_stats(spark, sf001).filter("total_logs > 300").collect()
    v = sorted(r.total_logs for r in stats)
    n = len(v)
    lo, hi = _v(v, math.floor(0.94 * n)), _v(v, math.ceil(0.96 * n))
    got = {r.location: r.total_logs for r in jobs.approx_noisy_nodes(spark, sf001).collect()}
    assert all(t > lo for t in got.values())
    assert {r.location for r in stats if r.total_logs > hi} <= set(got)


def test_approx_duration_quantiles_rank_bounds(spark, sf001):
    pairs = jobs.root_session_durations(spark, sf001).filter("duration_s IS NOT NULL").collect()
    by_host = {}
    for r in pairs:
        by_host.setdefault(r.host, []).append(r.duration_s)
    got = {r.host: r for r in jobs.approx_session_duration_quantiles(spark, sf001).collect()}
    assert got.keys() == by_host.keys()
    for host, ds in by_host.items():
        d, n, row = sorted(ds), len(ds), got[host]
        assert row.pairs == n
        assert _v(d, math.floor(0.49 * n)) <= row.p50_s <= _v(d, math.ceil(0.51 * n))
        assert _v(d, math.floor(0.94 * n)) <= row.p95_s <= _v(d, math.ceil(0.96 * n))
