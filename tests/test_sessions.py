"""Root session pairing: all-pairs semantics, nearest-close pairing against brute force.

Session events here (hosts, pids, times) are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

OPEN = "session opened for user root by uid 0"
CLOSE = "session closed for user root"


def ev(kind, time, pid=1, host="h", date="2026.01.01"):
    return {
        "host": host,
        "pid": pid,
        "location": f"{host}/{host}",
        "log_date": date,
        "log_time": time,
        "content": OPEN if kind == "open" else CLOSE,
    }


def _secs(t):
    h, m, s = t.split(":")
    return int(h) * 3600 + int(m) * 60 + int(s)


def _valid(t):
    h, m, sec = t.split(":")
    return int(h) < 24 and int(m) < 60 and int(sec) < 60


def brute_nearest(events):
    """Brute force: each open in clock order takes the earliest untaken close at or after it."""
    out = []
    keys = {(e["host"], e["pid"], e["location"], e["log_date"]) for e in events}
    for key in keys:
        group = [e for e in events if (e["host"], e["pid"], e["location"], e["log_date"]) == key]
        opens = sorted((e for e in group if e["content"] == OPEN), key=lambda e: _secs(e["log_time"]))
        closes = sorted(_secs(e["log_time"]) for e in group if e["content"] == CLOSE and _valid(e["log_time"]))
        taken = [False] * len(closes)
        for o in opens:
            t = _secs(o["log_time"])
            match = None
            if key[1] is not None and _valid(o["log_time"]):
                for i, c in enumerate(closes):
                    if not taken[i] and c >= t:
                        taken[i], match = True, c
                        break
            out.append((key, t, match, None if match is None else match - t))
    return sorted(out, key=str)


def test_nearest_close_matches_brute_force_on_dataset(spark, sf001):
    from logscope import jobs

    logs = jobs.logs(spark, sf001)
    rows = (
        logs.filter("label IS NOT NULL")
        .filter("content LIKE '%session opened for user root%' OR content LIKE '%session closed for user root%'")
        .select("host", "pid", "location", "log_date", "log_time", "content")
        .collect()
    )
    events = []
    for r in rows:
        for kind, text in (("open", "session opened for user root"), ("close", CLOSE)):
            if text in r.content:
                events.append(
                    {"host": r.host, "pid": r.pid, "location": r.location, "log_date": r.log_date,
                     "log_time": r.log_time, "content": OPEN if kind == "open" else CLOSE}
                )
    got = jobs.root_sessions_nearest_close(spark, sf001).collect()

    actual = sorted(
        (((r.host, r.pid, r.location, r.log_date), r.login_time,
          None if r.logout_time is None else _secs(r.logout_time), r.duration_s) for r in got),
        key=str,
    )
    expected = sorted(
        ((key, next_time, match, dur) for key, next_time, match, dur in _brute_with_text(events)), key=str
    )
    assert actual == expected


def _valid_text(t):
    import re

    return re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", t) is not None


def _brute_with_text(events):
    """Brute-force pairing keeping the login text; invalid clocks never pair."""
    out = []
    keys = {(e["host"], e["pid"], e["location"], e["log_date"]) for e in events}
    for key in keys:
        group = [e for e in events if (e["host"], e["pid"], e["location"], e["log_date"]) == key]
        opens = [e for e in group if e["content"] == OPEN]
        valid_opens = sorted((e for e in opens if _valid_text(e["log_time"])), key=lambda e: _secs(e["log_time"]))
        closes = sorted(_secs(e["log_time"]) for e in group if e["content"] == CLOSE and _valid_text(e["log_time"]))
        taken = [False] * len(closes)
        for o in valid_opens:
            t = _secs(o["log_time"])
            match = None
            if key[1] is not None:
                for i, c in enumerate(closes):
                    if not taken[i] and c >= t:
                        taken[i], match = True, c
                        break
            out.append((key, o["log_time"], match, None if match is None else match - t))
        for o in opens:
            if not _valid_text(o["log_time"]):
                out.append((key, o["log_time"], None, None))
    return out
