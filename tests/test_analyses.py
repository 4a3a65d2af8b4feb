"""Hand-worked cases for the analyses: definitions, ties, boundaries and NULL rows.

The log rows here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from logscope import jobs
from logscope.functions.predicates import is_cron, is_cron_component, is_error, is_failure, on_day
from logscope.plans import failures, hourly, nodes, quality, roots
from tests.conftest import log_df, raw_df


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_cron_average_skips_empty_day_hours(spark):
    data = (
        [{"log_date": "2026.01.01", "log_time": "03:00:00", "component": "crond"}] * 2
        + [{"log_date": "2026.01.02", "log_time": "03:10:00", "component": "anacron"}] * 4
        + [{"log_date": "2026.01.03", "log_time": "03:10:00", "component": "CROND"}] * 5
    )
    out = rows(hourly.cron_avg_by_hour(log_df(spark, data)))
    assert out == [(3, 3.0)]


def test_cron_predicates(spark):
    df = log_df(
        spark,
        [
            {"component": "CROND", "content": "x"},
            {"component": "anacron", "content": "x"},
            {"component": "kernel", "content": "reloading crontab"},
        ],
    )
    assert df.filter(is_cron()).count() == 2
    assert [r.component for r in df.filter(is_cron_component()).collect()] == ["anacron"]


def test_failure_and_error_predicates(spark):
    df = log_df(spark, [{"content": c} for c in ["failed", "Failed", "ERROR warning", "ok", "WaRnInG", None]])
    assert df.filter(is_failure()).count() == 1
    assert df.filter(is_error()).count() == 4


def test_on_day_ignores_year(spark):
    df = log_df(
        spark,
        [
            {"log_date": "2005.01.12", "month_name": "Jan", "day_of_month": 12},
            {"log_date": "2006.01.12", "month_name": "Jan", "day_of_month": 12},
            {"log_date": "2006.02.12", "month_name": "Feb", "day_of_month": 12},
            {"log_date": "2006.01.12", "month_name": "jan", "day_of_month": 12},
        ],
    )
    assert df.filter(on_day("Jan", 12)).count() == 2


def _opens(hour, host, n):
    return [{"host": host, "log_time": f"{hour:02d}:00:00", "content": "session opened for user root by uid 0"}] * n


def test_top_root_hosts_keep_ties_and_fill_hours(spark):
    df = log_df(spark, _opens(5, "a", 2) + _opens(5, "b", 2) + _opens(5, "c", 1) + [{"log_time": "junk", "host": "z", "content": "session opened for user root"}])
    top = rows(roots.top_root_hosts_by_hour(df), "hour_of_day", "host")
    assert top == [(None, "z", 1), (5, "a", 2), (5, "b", 2)]
    dense = rows(roots.top_root_hosts_by_hour(df, dense=True), "hour_of_day", "host")
    assert len(dense) == 25
    assert (5, "a", 2) in dense and (5, "b", 2) in dense
    assert (0, "Aucun", 0) in dense and all(h is not None for h, _, _ in dense)
    tied = rows(roots.tied_hosts_by_hour(df))
    assert tied == [(5, "a\nb")]


def test_dense_hours_without_opens(spark):
    df = log_df(spark, [{"log_time": "01:00:00", "content": "hello"}])
    dense = rows(roots.top_root_hosts_by_hour(df, dense=True), "hour_of_day")
    assert dense == [(h, "Aucun", 0) for h in range(24)]


def test_hour_counts_and_average(spark):
    data = [{"log_date": "d1", "log_time": "01:00:00"}] * 2 + [{"log_date": "d2", "log_time": "01:30:00"}] * 4
    df = log_df(spark, data + [{"label": None}] * 3)
    assert rows(hourly.log_count_by_hour(df)) == [(1, 6)]
    assert rows(hourly.log_avg_by_hour(df)) == [(1, 3.0)]


def test_invalid_clocks_form_the_null_hour(spark):
    times = ["24:13:02", "1200", "--:--:--", "7:08:09", "07:60:00", "23:59:59", None]
    df = log_df(spark, [{"log_time": t} for t in times])
    assert rows(hourly.log_count_by_hour(df), F.col("hour_of_day").asc_nulls_first()) == [(None, 6), (23, 1)]


def test_top_failing_components_breaks_ties_by_name(spark):
    data = [{"component": f"c{i:02d}", "content": "x failed"} for i in range(12)] + [{"component": "", "content": "failed"}] * 2
    out = rows(failures.top_failing_components(log_df(spark, data)))
    assert out[0] == ("", 2)
    assert [c for c, _ in out[1:]] == [f"c{i:02d}" for i in range(9)]


def _node(location, total, errors=0, crons=0):
    out = []
    for i in range(total):
        out.append(
            {
                "location": location,
                "content": "disk error" if i < errors else "ok",
                "component": "anacron" if i < crons else "kernel",
            }
        )
    return out


def test_noisy_nodes_floor_and_quantile(spark):
    data = _node("n300", 300) + _node("n301", 301) + _node("n400", 400) + _node("n500", 500) + _node("n1000", 1000, 7, 3)
    df = log_df(spark, data)
    assert rows(nodes.noisy_nodes(df)) == [("n1000", 1000, 7, 3)]
    (thr,) = rows(nodes.noise_threshold(df))
    assert thr[0] == 4 and abs(thr[1] - 925.0) < 1e-9


def test_noisy_nodes_empty_cases(spark):
    assert nodes.noisy_nodes(log_df(spark, _node("a", 400) + _node("b", 400))).count() == 0
    assert nodes.noisy_nodes(log_df(spark, _node("a", 400))).count() == 0
    df = log_df(spark, _node("a", 400) + _node("b", 500) + [{"label": None}] * 1000)
    assert [r.location for r in nodes.noisy_nodes(df).collect()] == ["b"]


def test_node_stats_zero_counts(spark):
    df = log_df(spark, _node("quiet", 3))
    assert rows(nodes.node_stats(df)) == [("quiet", 3, 0, 0)]


def test_top_k_puts_null_keys_last(spark):
    data = [{"component": c, "content": "failed"} for c in [None, "b", "a"]]
    out = rows(failures.top_failing_components(log_df(spark, data), k=3))
    assert out == [("a", 1), ("b", 1), (None, 1)]


def test_hour_reports_are_sorted_by_hour(spark, sf001):

    for job in [jobs.cron_avg_by_hour, jobs.log_count_by_hour, jobs.log_avg_by_hour, jobs.tied_hosts_by_hour]:
        hours = [r[0] for r in job(spark, sf001).collect()]
        valid = [h for h in hours if h is not None]
        assert valid == sorted(valid) and hours[: len(valid)] == valid
    top = [(r.hour_of_day, r.host) for r in jobs.top_root_hosts_by_hour_dense(spark, sf001).collect()]
    assert top == sorted(top)


def test_alert_incidents_by_hand(spark):
    """The lines are made up for the test."""
    from logscope.plans import quality
    from tests.conftest import raw_df

    lines = ["FAN 100 d h1 x", "FAN 3700 d h2 x", "FAN 3700 d h2 x", "FAN 7301 d h1 x", "ECC 5 d", " FAN 200 d h9", "FAN soon d h1", "- 100 d h1"]
    got = sorted(tuple(r) for r in quality.alert_incidents(raw_df(spark, lines)).select("category", "start_epoch", "end_epoch", "line_count", "host_count").collect())
    assert got == [("ECC", 5, 5, 1, 0), ("FAN", 100, 3700, 3, 2), ("FAN", 7301, 7301, 1, 1)]


def test_alert_incidents_cross_days(spark):
    """Random made-up alert times against a plain walk through them."""
    import random

    rng = random.Random(1)
    times = sorted(rng.choices(range(0, 20 * 86_400, 600), k=500))
    incidents = []
    for t in times:
        if not incidents or t - incidents[-1][1] > 3600:
            incidents.append([t, t, 0])
        incidents[-1][1:] = [t, incidents[-1][2] + 1]
    found = quality.alert_incidents(raw_df(spark, [f"FAN {t} d h1 x" for t in times])).collect()
    assert sorted([r.start_epoch, r.end_epoch, r.line_count] for r in found) == incidents
    assert any(start // 86_400 < end // 86_400 for start, end, _ in incidents)


def test_reports_by_hand(spark):
    """Small reports with results worked out by hand; the rows are made up for the test."""
    from logscope.plans import access, failures, hourly, nodes, quality

    rows = [
        {"epoch": "1000000", "log_date": "2026.01.05", "host": "a", "log_time": "01:00:00", "location": "a/a", "component": "sshd", "content": "Failed x failed", "month_name": "Jan", "day_of_month": 5},
        {"epoch": "1000100", "log_date": "2026.01.05", "host": "a", "log_time": "01:30:00", "location": "a/relay1", "component": "sshd", "content": "fine", "month_name": "Jan", "day_of_month": 6},
        {"epoch": "2000000", "log_date": "2026.01.06", "host": "b", "log_time": "02:00:00", "location": "b/b", "component": "k", "content": "job failed", "month_name": "Jan", "day_of_month": 6},
        {"epoch": "9999999999999", "log_date": "2026.01.06", "host": "b", "log_time": "02:00:00", "location": "b/b", "component": "k", "content": "error", "month_name": "Jan", "day_of_month": 6},
    ]
    logs = log_df(spark, rows)
    got = lambda df, *cols: sorted(tuple(r) for r in df.select(*cols).collect())
    assert got(hourly.error_lines_by_hour(logs), "hour_of_day", "error_lines") == [(1, 1), (2, 2)]
    assert got(failures.failures_by_component_day(logs), "log_date", "component", "failure_count") == [("2026.01.05", "sshd", 1), ("2026.01.06", "k", 1)]
    assert got(failures.component_failure_hosts(logs), "component", "host_count") == [("k", 1), ("sshd", 1)]
    assert got(nodes.daily_log_volume(logs), "log_date", "line_count", "host_count") == [("2026.01.05", 2, 1), ("2026.01.06", 2, 1)]
    assert got(nodes.silent_nodes(logs), "location") == [("a/a",), ("a/relay1",)]
    assert got(quality.date_field_mismatches(logs), "log_date", "day_of_month", "line_count") == [("2026.01.05", 6, 1)]
    assert got(nodes.relay_traffic(logs), "relay", "line_count") == [("relay1", 1)]
    assert access.ssh_auth_by_user(logs).count() == 0


def test_alert_precursors_count_each_alert_once_and_stop_after_an_hour(spark):
    def error(time, host="n1", tag="sshd"):
        return f"- {time} 2026.01.12 {host} Jan 12 00:03:46 {host}/{host} {tag}: error: aborted"

    lines = [
        "HW_ECC 10000 2026.01.12 n1 text",
        "HW_ECC 10000 2026.01.12 n1 text",
        "HW_ECC 90000 2026.01.12 n1 text",
        "HW_ECC 10000",
        error(6400), error(6401), error(9999),  # before, the first of them by exactly an hour
        error(10000, tag="same"), error(6399, tag="early"), error(13600, tag="late"), error(13601, tag="later"),
        error(9999, host="n2", tag="elsewhere"),
    ]
    out = rows(quality.alert_precursors(raw_df(spark, lines)), "component")
    assert out == [("HW_ECC", "late", 3, 0, 2), ("HW_ECC", "sshd", 3, 2, 0)]


def test_a_null_host_that_leads_an_hour_stays_null(spark, tmp_dir):
    opened = {"log_date": "2026.01.12", "month_name": "Jan", "day_of_month": 12, "log_time": "05:00:01", "content": "session opened for user root by uid 0"}
    log_df(spark, [opened] * 3 + [opened | {"host": "a"}]).write.parquet(f"{tmp_dir}/node_logs.parquet")
    expected = {(h, None, 3) if h == 5 else (h, "Aucun", 0) for h in range(24)}
    for report in (jobs.top_root_hosts_by_hour_dense, jobs.top_root_hosts_on_day):
        assert {tuple(r) for r in report(spark, tmp_dir).collect()} == expected
    own = jobs.day_report(spark, tmp_dir, "Jan", 12).where("section = 'root_hosts'")
    assert {(r.hour_of_day, r.name, r.value) for r in own.collect()} == expected
