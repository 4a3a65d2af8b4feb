"""Streaming jobs: results equal the batch answer, and a restart neither loses nor repeats."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from logscope.plans import failures, hourly
from logscope.sources.feed import parse_feed, read_feed
from logscope.streaming import queries as streaming
from logscope.streaming.sinks import read_latest
from logscope.streaming.sources import feed_stream


def _split_feed(spark, sf001):
    """The feed and its two halves by msg_id, to drive two runs."""
    feed = read_feed(spark, f"{sf001}/syslog_feed.parquet")
    mid = feed.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY msg_id)")).first()[0]
    first = feed.filter(F.col("msg_id") <= mid)
    second = feed.filter(F.col("msg_id") > mid)
    return feed, first, second, mid


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_running_counts_survive_restart(spark, sf001, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    feed, first, second, _ = _split_feed(spark, sf001)
    first.coalesce(1).write.parquet(f"{src}/part1")
    stream = feed_stream(spark, f"{src}/*")
    updates = streaming.log_count_by_hour_updates(stream)
    streaming.start_changelog(updates, ["hour_of_day"], out, ckpt).awaitTermination()
    mid_result = _counter(read_latest(spark, out, ["hour_of_day"], updates.schema))
    assert mid_result == _counter(hourly.hour_counts(parse_feed(first)))
    # Restart on the same checkpoint: the first file is not read again.
    second.coalesce(1).write.parquet(f"{src}/part2")
    streaming.start_changelog(streaming.log_count_by_hour_updates(feed_stream(spark, f"{src}/*")), ["hour_of_day"], out, ckpt).awaitTermination()
    streaming.start_changelog(streaming.log_count_by_hour_updates(feed_stream(spark, f"{src}/*")), ["hour_of_day"], out, ckpt).awaitTermination()
    final = _counter(read_latest(spark, out, ["hour_of_day"], updates.schema))
    assert final == _counter(hourly.hour_counts(parse_feed(feed)))


def test_converted_feed_has_each_message_once(spark, sf001, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    feed, first, second, _ = _split_feed(spark, sf001)
    first.coalesce(1).write.parquet(f"{src}/part1")
    rows = streaming.converted(feed_stream(spark, f"{src}/*"))
    streaming.start_files(rows, out, ckpt).awaitTermination()
    second.coalesce(1).write.parquet(f"{src}/part2")
    streaming.start_files(streaming.converted(feed_stream(spark, f"{src}/*")), out, ckpt).awaitTermination()
    streaming.start_files(streaming.converted(feed_stream(spark, f"{src}/*")), out, ckpt).awaitTermination()
    result = spark.read.schema(rows.schema).parquet(out)
    assert result.count() == feed.count()
    assert result.select("msg_id").distinct().count() == feed.count()
    assert _counter(result) == _counter(parse_feed(feed))


def test_failure_counts_in_small_batches(spark, sf001, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    feed = read_feed(spark, f"{sf001}/syslog_feed.parquet")
    feed.repartition(4, "shard").write.parquet(src)
    updates = streaming.failures_by_component_updates(feed_stream(spark, src, max_files_per_trigger=1))
    streaming.start_changelog(updates, ["component"], out, ckpt).awaitTermination()
    got = _counter(read_latest(spark, out, ["component"], updates.schema))
    assert got == _counter(failures.failure_count_by_component(parse_feed(feed)))
    assert spark.read.parquet(out).select("batch_id").distinct().count() >= 2


def test_late_lines_are_late(spark, sf001):
    feed = read_feed(spark, f"{sf001}/syslog_feed.parquet")
    late = streaming.late_lines(feed).collect()
    assert late
    for r in late:
        delay = (r.arrived_at - r.event_time).total_seconds()
        assert delay > 3600 and r.delay_s == int(delay // 1)


def test_a_damaged_epoch_does_not_stop_a_stream(spark):
    """The lines are made up for the test."""
    import datetime as dt

    from logscope.schema import FEED_SCHEMA

    lines = [f"- {e} 2026.01.05 n1 Jan 5 01:00:00 n1/n1 kernel: up" for e in ("1767571200", "1767571200000000")]
    feed = spark.createDataFrame([(i, 0, dt.datetime(2026, 1, 6), v) for i, v in enumerate(lines)], FEED_SCHEMA)
    assert [r.msg_id for r in streaming.late_lines(feed).collect()] == [0]


def test_event_time_windows_with_a_watermark(spark, sf001, tmp_dir):
    """With a watermark wider than any lateness in the feed, bounded windows agree with the batch answer."""
    out, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    stream = feed_stream(spark, sf001, pattern="syslog_feed.parquet")
    unbounded = streaming.event_time_count_updates(stream)
    bounded = streaming.event_time_count_updates(stream, watermark="400 days")
    streaming.start_changelog(bounded, ["window_start", "location"], out, ckpt).awaitTermination()
    got = _counter(read_latest(spark, out, ["window_start", "location"], bounded.schema))
    batch = _counter(streaming.event_time_count_updates(read_feed(spark, f"{sf001}/syslog_feed.parquet")))
    assert got == batch
    assert unbounded.schema == bounded.schema


def test_changelog_sink_is_idempotent_per_batch(spark, tmp_dir):
    """Replaying a batch replaces it; the latest batch wins per key; no batch gives no rows."""
    from logscope.streaming.sinks import changelog_sink

    path = f"{tmp_dir}/changelog"
    schema = "component string, failure_count long"
    assert read_latest(spark, path, ["component"], spark.createDataFrame([], schema).schema).count() == 0
    write = changelog_sink(path, ["component"])
    write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)  # replay after a failure
    write(spark.createDataFrame([("a", 5)], schema), 1)
    latest = read_latest(spark, path, ["component"], spark.createDataFrame([], schema).schema)
    assert sorted(tuple(r) for r in latest.collect()) == [("a", 5), ("b", 2)]


def test_old_batches_are_replaced_by_snapshots(spark, tmp_dir):
    """Counts stay right over replays and snapshots while the folders that are read stay few."""
    import os

    from logscope.streaming.sinks import changelog_sink

    path, schema = f"{tmp_dir}/changelog", "component string, failure_count long"
    write, latest = changelog_sink(path, ["component"], every=3), {}
    for batch in range(14):
        rows = {f"c{batch % 5}": batch, None: 100 + batch, f"only{batch}": 1}
        latest |= rows
        for _ in range(2 if batch in (5, 6) else 1):  # two batches are replayed
            write(spark.createDataFrame(list(rows.items()), schema), batch)
        found = read_latest(spark, path, ["component"], spark.createDataFrame([], schema).schema)
        assert {r.component: r.failure_count for r in found.collect()} == latest
    assert sorted(f for f in os.listdir(path) if f.startswith("batch_id")) == ["batch_id=10", "batch_id=11", "batch_id=12", "batch_id=13", "batch_id=9"]
