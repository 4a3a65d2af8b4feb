"""Line grammar: accepted shapes, field extraction and rejected lines.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import pytest

from logscope.functions.parse import alert_category, is_labelled, token_at
from logscope.sources.logs import parse_logs
from tests.conftest import raw_df

P = "- 1705043289 2024.01.12 n1 Jan 12 07:08:09 n1/n1 "

CASES = [
    (P + "crond(pam_unix)[41]: session closed for user root", "crond(pam_unix)", 41, "session closed for user root"),
    (P + "kernel: link up", "kernel", None, "link up"),
    (P + "a[1]b[2]: x", "ab", 1, "x"),
    (P + "app[main]: x", "app[main]", None, "x"),
    (P + "app:sub: k: v", "app:sub", None, "k: v"),
    (P + "app:   two  words ", "app", None, "two  words "),
    (P + "[7]: x", "", 7, "x"),
    (P + "app:  ", "app", None, " "),
    (P + "app[4294967297]: x", "app", None, "x"),
    (P + "app:　x\t", "app", None, "x\t"),
    (P + "app[12][34]: x", "app", 12, "x"),
]


def _parse(spark, lines):
    return parse_logs(raw_df(spark, lines)).collect()


@pytest.mark.parametrize("line,component,pid,content", CASES)
def test_accepted_lines(spark, line, component, pid, content):
    (row,) = _parse(spark, [line])
    assert row.label == "-"
    assert (row.epoch, row.log_date, row.host, row.month_name) == ("1705043289", "2024.01.12", "n1", "Jan")
    assert (row.day_of_month, row.log_time, row.location) == (12, "07:08:09", "n1/n1")
    assert (row.component, row.pid, row.content) == (component, pid, content)


def test_day_tokens(spark):
    rows = _parse(
        spark,
        [
            "- 1 2024.01.12 n1 Jan xx 07:08:09 n1/n1 app: x",
            "- 1 2024.01.12 n1 Jan \t 09 07:08:09 n1/n1 app: x",
            "- 1 2024.01.12 n1 Jan 99999999999 07:08:09 n1/n1 app: x",
            "- 1 2024.01.12 n1 Jan +9 07:08:09 n1/n1 app: x",
        ],
    )
    assert [r.day_of_month for r in rows] == [None, 9, None, None]
    assert all(r.label == "-" for r in rows)


REJECTED = [
    P + "app: ",
    P + "app:x",
    P + "syslogd 1.4: restart",
    P + ": x",
    "ALERT 1705043289 2024.01.12 n1 Jan 12 07:08:09 n1/n1 app: x",
    " " + P + "app: x",
    "",
    "- 1705043289 2024.01.12 n1 J",
    "-\t1705043289",
]


def test_rejected_lines_are_all_null(spark):
    rows = _parse(spark, REJECTED)
    assert len(rows) == len(REJECTED)
    assert all(all(v is None for v in r) for r in rows)


def test_row_count_is_preserved(spark):
    lines = [c[0] for c in CASES] + REJECTED + [CASES[0][0]] * 3
    assert parse_logs(raw_df(spark, lines)).count() == len(lines)


def test_alert_category_and_labels(spark):
    # Made-up lines for the test.
    lines = ["HW_ECC 1 2 n7 rest", "hw_ecc 1 2 n7", "X1 a", "9AB x", "ABC", "- 1 2 n1", "", " HW_ECC 1 2 n7", "AB\tc d e"]
    df = raw_df(spark, lines).select(
        alert_category("value").alias("cat"), is_labelled("value").alias("lab"), token_at("value", 3).alias("host")
    )
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == ["HW_ECC", None, "X1", None, None, None, None, None, "AB"]
    assert [g[1] for g in got] == [True, True, True, True, True, False, True, False, True]
    assert got[0][2] == "n7" and got[2][2] is None and got[8][2] == "e"


def test_parse_quality_summary_counts(spark):
    from logscope.plans.quality import parse_quality_summary

    lines = [
        P + "kernel: link up",  # accepted, no pid
        "- 1 2024.01.12 n1 Jan xx 24:00:00 n1/n1 app[3]: x",  # accepted, no day, invalid clock
        "HW_ECC " + P[2:] + "kernel: x",  # alert
        "",  # empty line: rejected, carries no category
        " " + P + "kernel: x",  # leading white space: rejected, not labelled
        "- truncated",  # rejected, first token '-'
    ]
    (row,) = parse_quality_summary(raw_df(spark, lines)).collect()
    assert tuple(row) == (6, 2, 4, 1, 1, 1, 1)
