"""Properties: render-then-parse is the identity; results do not depend on session
time zone, ANSI mode or the number of shuffle partitions.

Generated log fields are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logscope import jobs
from logscope.sources.logs import parse_logs
from tests.compare import normalise, spark_rows
from tests.conftest import raw_df

TOKEN_CHARS = st.characters(
    whitelist_categories=("Lu", "Ll", "Nd", "Pd", "Po", "So"), blacklist_characters="[]"
)
token = st.text(TOKEN_CHARS, min_size=1, max_size=8)
space = st.text(st.sampled_from([" ", "\t", "　", "\xa0", " "]), min_size=1, max_size=3)
content_rest = st.text(st.characters(blacklist_characters="\n\r", blacklist_categories=("Cs",)), max_size=30)

record = st.fixed_dictionaries(
    {
        "epoch": st.integers(0, 2**40).map(str),
        "log_date": token,
        "host": token,
        "month_name": token,
        "day": st.one_of(st.integers(0, 40).map(str), st.integers(0, 40).map(lambda d: f"{d:02d}"), token),
        "log_time": token,
        "location": token,
        "component": st.text(TOKEN_CHARS, max_size=8),
        "pid": st.one_of(st.none(), st.integers(0, 2**31 - 1)),
        "content_head": token,
        "content_rest": content_rest,
        "seps": st.lists(space, min_size=9, max_size=9),
    }
)


def render(r: dict) -> str:
    tag = r["component"] + ("" if r["pid"] is None else f"[{r['pid']}]") + ":"
    fields = ["-", r["epoch"], r["log_date"], r["host"], r["month_name"], r["day"], r["log_time"], r["location"], tag]
    line = fields[0]
    for sep, f in zip(r["seps"][:8], fields[1:]):
        line += sep + f
    return line + r["seps"][8] + r["content_head"] + r["content_rest"]


def expected(r: dict) -> tuple:
    if r["component"] == "" and r["pid"] is None:
        # A bare ':' tag has no character before the colon: the line is rejected.
        return (None,) * 11
    day = r["day"]
    ascii_digits = day.isascii() and day.isdigit()
    return (
        "-", r["epoch"], r["log_date"], r["host"], r["month_name"],
        int(day) if ascii_digits and int(day) <= 2**31 - 1 else None,
        r["log_time"], r["location"], r["component"], r["pid"], r["content_head"] + r["content_rest"],
    )


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(record, min_size=30, max_size=30))
def test_render_then_parse_is_identity(spark, records):
    rows = parse_logs(raw_df(spark, [render(r) for r in records])).collect()
    assert [tuple(row) for row in rows] == [expected(r) for r in records]


QUERIES = [
    "cron_avg_by_hour",
    "node_first_last_seen",
    "clock_offsets_by_host",
    "root_session_durations",
    "parse_quality_summary",
    "date_field_mismatches",
    "stream_late_lines",
    "noisy_nodes",
]


def _results(spark, sf001):
    return {name: normalise(spark_rows(getattr(jobs, name)(spark, sf001))) for name in QUERIES}


def test_results_do_not_depend_on_session_settings(spark, sf001):
    baseline = _results(spark, sf001)
    keys = ["spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.shuffle.partitions"]
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        changed = _results(spark, sf001)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    for name in QUERIES:
        assert baseline[name] == changed[name], name
        assert isinstance(baseline[name], Counter) and baseline[name]
