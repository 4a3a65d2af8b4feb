"""Runnable jobs over a dataset folder.

A dataset folder holds the tables as ``<name>.parquet``: ``syslog_lines`` (raw
text lines), ``node_logs`` (the converted log table) and ``syslog_feed`` (feed
messages). Each job takes ``(spark, dataset)`` and returns a lazy DataFrame;
jobs that must write (conversions, merges, streams) write under a fresh folder
in the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.predicates import on_day
from logscope.paths import new_work_dir, table_path
from logscope.plans import access, failures, hourly, learning, nodes, quality, roots, sessions, templates
from logscope.sources import log_store
from logscope.sources.feed import read_feed
from logscope.sources.logs import convert_logs as _convert, logs_in_date_range as _range
from logscope.schema import LOG_SCHEMA
from logscope.sources.logs import laid_out_by_date, read_logs
from logscope.sources.raw import read_lines, read_raw
from logscope.streaming import queries as streaming
from logscope.streaming.sinks import read_latest
from logscope.streaming.sources import feed_stream

#: The day that single-day reports cover unless another is chosen (12 January, any year).
DAY_MONTH, DAY = "Jan", 12


def logs(spark: SparkSession, dataset: str) -> DataFrame:
    return read_logs(spark, table_path(dataset, "node_logs"))


def lines(spark: SparkSession, dataset: str) -> DataFrame:
    return read_lines(spark, table_path(dataset, "syslog_lines"))


def feed(spark: SparkSession, dataset: str) -> DataFrame:
    return read_feed(spark, table_path(dataset, "syslog_feed"))


def _day_logs(spark: SparkSession, dataset: str, month: str, day: int) -> DataFrame:
    return logs(spark, dataset).filter(on_day(month, day))


# --- conversion and storage -------------------------------------------------


def _converted(spark: SparkSession, raw: DataFrame, path: str, by_date: bool = False) -> DataFrame:
    """The log table written at ``path`` from ``raw``; an empty one if there are no lines."""
    if _convert(raw, path, by_date=by_date):
        return read_logs(spark, path, validate=False)
    return spark.createDataFrame([], LOG_SCHEMA)


def convert_log_file(spark: SparkSession, text: str, output: str) -> DataFrame:
    """Convert the text log at ``text`` (a file or folder) into the log table at ``output``.

    Earlier output is replaced, but left as it is when the log has no lines.
    """
    return _converted(spark, read_raw(spark, text), output)


def convert_logs(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse ``syslog_lines`` into the log table, write it, and read it back."""
    out = new_work_dir(spark, "convert_logs")
    return _converted(spark, lines(spark, dataset), out)


def convert_logs_by_date(spark: SparkSession, dataset: str) -> DataFrame:
    """Same conversion, written in one folder per ``log_date``; read back in stored column order."""
    out = new_work_dir(spark, "convert_logs_by_date")
    return _converted(spark, lines(spark, dataset), out, by_date=True)


def logs_in_date_range(spark: SparkSession, dataset: str, start: str = "2026.01.10", end: str = "2026.01.12") -> DataFrame:
    """Rows of ``node_logs`` dated ``start``..``end``, from the folders of those dates alone."""
    return _range(spark, laid_out_by_date(spark, table_path(dataset, "node_logs")), start, end)


def nightly_log_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the feed into a new store of ``node_logs`` and return its daily node summary."""
    store = new_work_dir(spark, "log_store")
    log_store.create_store(logs(spark, dataset), store)
    log_store.load_feed(feed(spark, dataset), store)
    return log_store.read_summary(spark, store)


def read_log_table(spark: SparkSession, dataset: str) -> DataFrame:
    """The stored log table with its declared schema; fails on a missing or mistyped column."""
    return logs(spark, dataset)


def day_logs(spark: SparkSession, dataset: str, month: str = DAY_MONTH, day: int = DAY) -> DataFrame:
    """Rows stamped with one day, in any year: 12 January unless another is chosen."""
    return _day_logs(spark, dataset, month, day)


def day_report(spark: SparkSession, dataset: str, month: str = "Dec", day: int = 24) -> DataFrame:
    """All single-day reports of one day as one table: section, hour_of_day, name and value."""
    # The day's rows are read from the log once and serve all reports.
    own = _day_logs(spark, dataset, month, day).checkpoint()
    none = F.lit(None)

    def section(name: str, rows: DataFrame, hour, label, value: str) -> DataFrame:
        return rows.select(
            F.lit(name).alias("section"),
            hour.cast("int").alias("hour_of_day"),
            label.cast("string").alias("name"),
            F.col(value).cast("long").alias("value"),
        )

    hour = F.col("hour_of_day")
    parts = [
        section("root_hosts", roots.top_root_hosts_by_hour(own, dense=True), hour, F.col("host"), "session_count"),
        section("hours", hourly.log_count_by_hour(own), hour, none, "activity_count"),
        section("failures", failures.top_failing_components(own), none, F.col("component"), "failure_count"),
        section("noisy_nodes", nodes.noisy_nodes(own), none, F.col("location"), "total_logs"),
        section("sessions", sessions.root_session_durations(own), none, F.col("host"), "duration_s"),
    ]
    return reduce(DataFrame.union, parts)


# --- hourly -------------------------------------------------------------------


def cron_avg_by_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Mean cron lines per hour of day over the dates with cron lines in that hour."""
    return hourly.cron_avg_by_hour(logs(spark, dataset))


def cron_count_by_day_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Cron lines per date and hour of day."""
    return hourly.cron_count_by_day_hour(logs(spark, dataset))


def log_count_by_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Log lines per hour of day over all dates."""
    return hourly.log_count_by_hour(logs(spark, dataset))


def log_count_by_hour_on_day(spark: SparkSession, dataset: str, month: str = DAY_MONTH, day: int = DAY) -> DataFrame:
    """Log lines per hour of day on 12 January of any year."""
    return hourly.log_count_by_hour(_day_logs(spark, dataset, month, day))


def log_avg_by_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Mean log lines per hour of day over the dates with lines in that hour."""
    return hourly.log_avg_by_hour(logs(spark, dataset))


def log_count_by_day_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Log lines per date and hour of day."""
    return hourly.log_count_by_day_hour(logs(spark, dataset))


def error_lines_by_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Per hour of day: all lines, error lines and the error share."""
    return hourly.error_lines_by_hour(logs(spark, dataset))


def approx_distinct_hosts_by_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Approximate distinct hosts logging in each hour of day."""
    return hourly.approx_distinct_hosts_by_hour(logs(spark, dataset))


# --- root hosts ---------------------------------------------------------------


def top_root_hosts_by_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Hosts opening the most root sessions in each hour of day, ties kept."""
    return roots.top_root_hosts_by_hour(logs(spark, dataset))


def top_root_hosts_by_hour_dense(spark: SparkSession, dataset: str) -> DataFrame:
    """Top root-session hosts for every hour 0-23, empty hours filled."""
    return roots.top_root_hosts_by_hour(logs(spark, dataset), dense=True)


def top_root_hosts_on_day(spark: SparkSession, dataset: str, month: str = DAY_MONTH, day: int = DAY) -> DataFrame:
    """Top root-session hosts for every hour of 12 January, empty hours filled."""
    return roots.top_root_hosts_by_hour(_day_logs(spark, dataset, month, day), dense=True)


def tied_hosts_by_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Per hour with root opens, the leading hosts joined into one label."""
    return roots.tied_hosts_by_hour(logs(spark, dataset))


def root_opens_by_hour_host(spark: SparkSession, dataset: str) -> DataFrame:
    """Root session opens per hour of day and host."""
    return roots.root_opens_by_hour_host(logs(spark, dataset))


def top_root_hosts_by_day_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Per date and hour, the hosts opening the most root sessions, ties kept."""
    return roots.top_root_hosts_by_day_hour(logs(spark, dataset))


# --- failures -----------------------------------------------------------------


def top_failing_components(spark: SparkSession, dataset: str) -> DataFrame:
    """The ten components with the most 'failed' lines."""
    return failures.top_failing_components(logs(spark, dataset))


def top_failing_components_on_day(spark: SparkSession, dataset: str, month: str = DAY_MONTH, day: int = DAY) -> DataFrame:
    """The ten components with the most 'failed' lines on 12 January."""
    return failures.top_failing_components(_day_logs(spark, dataset, month, day))


def failure_count_by_component(spark: SparkSession, dataset: str) -> DataFrame:
    """'failed' lines per component."""
    return failures.failure_count_by_component(logs(spark, dataset))


def failures_by_component_day(spark: SparkSession, dataset: str) -> DataFrame:
    """'failed' lines per date and component."""
    return failures.failures_by_component_day(logs(spark, dataset))


def component_failure_hosts(spark: SparkSession, dataset: str) -> DataFrame:
    """Per failing component: failure lines and distinct hosts and nodes reporting them."""
    return failures.component_failure_hosts(logs(spark, dataset))


# --- nodes --------------------------------------------------------------------


def node_stats(spark: SparkSession, dataset: str) -> DataFrame:
    """Per node: total, error and cron job lines."""
    return nodes.node_stats(logs(spark, dataset))


def node_stats_by_day(spark: SparkSession, dataset: str) -> DataFrame:
    """Per date and node: total, error and cron job lines."""
    return nodes.node_stats_by_day(logs(spark, dataset))


def noise_threshold(spark: SparkSession, dataset: str) -> DataFrame:
    """Nodes above the 300-line floor and the 95th percentile of their line counts."""
    return nodes.noise_threshold(logs(spark, dataset))


def noisy_nodes(spark: SparkSession, dataset: str) -> DataFrame:
    """Nodes above the 95th percentile of volume among nodes with more than 300 lines."""
    return nodes.noisy_nodes(logs(spark, dataset))


def noisy_nodes_on_day(spark: SparkSession, dataset: str, month: str = DAY_MONTH, day: int = DAY) -> DataFrame:
    """Noisy nodes computed on the rows of 12 January only."""
    return nodes.noisy_nodes(_day_logs(spark, dataset, month, day))


def noisy_nodes_by_day(spark: SparkSession, dataset: str) -> DataFrame:
    """Noisy nodes computed separately for every date."""
    return nodes.noisy_nodes_by_day(logs(spark, dataset))


def approx_noisy_nodes(spark: SparkSession, dataset: str) -> DataFrame:
    """Noisy nodes against an approximate 95th-percentile threshold."""
    return nodes.approx_noisy_nodes(logs(spark, dataset))


def silent_nodes(spark: SparkSession, dataset: str) -> DataFrame:
    """Nodes whose last line is more than a day older than the newest line of any node (UTC epoch)."""
    return nodes.silent_nodes(logs(spark, dataset))


def relay_traffic(spark: SparkSession, dataset: str) -> DataFrame:
    """Per log relay: lines forwarded and distinct hosts forwarded for."""
    return nodes.relay_traffic(logs(spark, dataset))


def daily_log_volume(spark: SparkSession, dataset: str) -> DataFrame:
    """Per date: log lines and distinct hosts."""
    return nodes.daily_log_volume(logs(spark, dataset))


def node_first_last_seen(spark: SparkSession, dataset: str) -> DataFrame:
    """Per node: lines and the first and last time it logged."""
    return nodes.node_first_last_seen(logs(spark, dataset))


# --- sessions -----------------------------------------------------------------


def root_session_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Every root session open and close with its session keys and clock."""
    return sessions.root_session_events(logs(spark, dataset))


def root_session_durations(spark: SparkSession, dataset: str) -> DataFrame:
    """Root opens paired with every close of their session key, with durations."""
    return sessions.root_session_durations(logs(spark, dataset))


def root_session_durations_on_day(spark: SparkSession, dataset: str, month: str = DAY_MONTH, day: int = DAY) -> DataFrame:
    """Root session pairs and durations among the rows of 12 January."""
    return sessions.root_session_durations(_day_logs(spark, dataset, month, day))


def unclosed_root_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Root session opens with no close of the same session key."""
    return sessions.unclosed_root_sessions(logs(spark, dataset))


def long_root_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Root session pairs lasting more than an hour."""
    return sessions.long_root_sessions(logs(spark, dataset))


def root_sessions_by_host(spark: SparkSession, dataset: str) -> DataFrame:
    """Per host: root opens, opens never closed, longest paired duration."""
    return sessions.root_sessions_by_host(logs(spark, dataset))


def root_sessions_by_day(spark: SparkSession, dataset: str) -> DataFrame:
    """Per date and host: root opens, opens never closed, longest paired duration."""
    return sessions.root_sessions_by_day(logs(spark, dataset))


def root_sessions_nearest_close(spark: SparkSession, dataset: str) -> DataFrame:
    """Each root open paired with the next untaken close at or after it."""
    return sessions.root_sessions_nearest_close(logs(spark, dataset))


def approx_session_duration_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Per host: pairs and approximate median and 95th-percentile durations."""
    return sessions.approx_session_duration_quantiles(logs(spark, dataset))


def ssh_auth_by_user(spark: SparkSession, dataset: str) -> DataFrame:
    """Per SSH user: accepted logins, failed authentications, distinct sources and hosts."""
    return access.ssh_auth_by_user(logs(spark, dataset))


# --- quality ------------------------------------------------------------------


def rejected_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Raw lines the conversion cannot parse."""
    return quality.rejected_lines(lines(spark, dataset))


def parse_quality_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """One-row validation report of the raw log."""
    return quality.parse_quality_summary(lines(spark, dataset))


def alert_counts_by_category(spark: SparkSession, dataset: str) -> DataFrame:
    """Alert lines per category, with distinct hosts raising each."""
    return quality.alert_counts_by_category(lines(spark, dataset))


def alert_incidents(spark: SparkSession, dataset: str, gap_s: int = 3600) -> DataFrame:
    """Alerts of a category that follow each other within ``gap_s``, joined into incidents."""
    return quality.alert_incidents(lines(spark, dataset), gap_s)


def alert_precursors(spark: SparkSession, dataset: str, within_s: int = 3600) -> DataFrame:
    """Components whose error lines come within an hour before, or after, alerts on the same host."""
    return quality.alert_precursors(lines(spark, dataset), within_s)


def duplicate_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Raw lines occurring more than once, with their occurrences."""
    return quality.duplicate_lines(lines(spark, dataset))


def log_table_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Per column of the log table: rows, NULL rows and distinct values."""
    return quality.log_table_profile(logs(spark, dataset))


def date_field_mismatches(spark: SparkSession, dataset: str) -> DataFrame:
    """Rows whose collector date disagrees with the node's month and day."""
    return quality.date_field_mismatches(logs(spark, dataset))


def clock_offsets_by_host(spark: SparkSession, dataset: str) -> DataFrame:
    """Per host, each distinct offset between epoch and local date-time."""
    return quality.clock_offsets_by_host(logs(spark, dataset))


def feed_redeliveries(spark: SparkSession, dataset: str) -> DataFrame:
    """Feed lines delivered more than once, with first and last arrival."""
    return quality.feed_redeliveries(feed(spark, dataset))


# --- streaming over the feed ----------------------------------------------------


def _stream_session(spark: SparkSession) -> SparkSession:
    """A child session for streaming queries, sharing the cluster but not the settings.

    A stateful query keeps one state-store partition per shuffle partition,
    fixed at its first start, and runs one task per partition in every
    micro-batch. The child session sets that to the cluster's parallelism
    without touching the caller's session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    # Keys live on disk, not in the executors' heap.
    session.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return session


def _feed_stream(spark: SparkSession, dataset: str) -> DataFrame:
    return feed_stream(_stream_session(spark), table_path(dataset, "syslog_feed"))


def _run_changelog(spark: SparkSession, name: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    out = new_work_dir(spark, name)
    checkpoint = new_work_dir(spark, f"{name}-checkpoint")
    streaming.start_changelog(updates, keys, out, checkpoint).awaitTermination()
    return read_latest(spark, out, keys, updates.schema)


def _run_files(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    out = new_work_dir(spark, name)
    checkpoint = new_work_dir(spark, f"{name}-checkpoint")
    streaming.start_files(rows, out, checkpoint).awaitTermination()
    return spark.read.schema(rows.schema).parquet(out)


def stream_convert_logs(spark: SparkSession, dataset: str) -> DataFrame:
    """Convert the feed continuously into log rows keyed by msg_id (file sink, exactly once)."""
    return _run_files(spark, "stream_convert_logs", streaming.converted(_feed_stream(spark, dataset)))


def stream_log_count_by_hour(spark: SparkSession, dataset: str) -> DataFrame:
    """Running count of feed lines per hour of day."""
    updates = streaming.log_count_by_hour_updates(_feed_stream(spark, dataset))
    return _run_changelog(spark, "stream_log_count_by_hour", updates, ["hour_of_day"])


def stream_failures_by_component(spark: SparkSession, dataset: str) -> DataFrame:
    """Running count of 'failed' feed lines per component."""
    updates = streaming.failures_by_component_updates(_feed_stream(spark, dataset))
    return _run_changelog(spark, "stream_failures_by_component", updates, ["component"])


def stream_alert_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Running count of alert-tagged feed lines per category."""
    updates = streaming.alert_count_updates(_feed_stream(spark, dataset))
    return _run_changelog(spark, "stream_alert_counts", updates, ["category"])


def stream_event_time_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Feed lines per node in one-hour event-time windows, late lines included."""
    updates = streaming.event_time_count_updates(_feed_stream(spark, dataset))
    return _run_changelog(spark, "stream_event_time_counts", updates, ["window_start", "location"])


def stream_noisy_nodes(spark: SparkSession, dataset: str) -> DataFrame:
    """Running node statistics over the feed, then the noisy-node report over their latest values."""
    updates = streaming.node_stats_updates(_feed_stream(spark, dataset))
    stats = _run_changelog(spark, "stream_node_stats", updates, ["location"])
    return nodes.noisy_from_stats(stats)


def stream_late_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Feed messages that arrived more than an hour after the time they carry."""
    return _run_files(spark, "stream_late_lines", streaming.late_lines(_feed_stream(spark, dataset)))


def stream_root_session_durations(spark: SparkSession, dataset: str) -> DataFrame:
    """Root opens and closes counted continuously over the feed, paired from the latest counts."""
    out = new_work_dir(spark, "stream_session_times")
    checkpoint = new_work_dir(spark, "stream_session_times-checkpoint")
    updates = streaming.session_time_updates(_feed_stream(spark, dataset))
    streaming.start_changelog(updates, streaming.SESSION_TIME_KEY, out, checkpoint).awaitTermination()
    return streaming.session_durations_so_far(spark, out)


# --- templates ----------------------------------------------------------------


def message_templates(spark: SparkSession, dataset: str) -> DataFrame:
    """Lines and hosts per component and number-masked template."""
    return templates.message_templates(logs(spark, dataset))


def message_template_clusters(spark: SparkSession, dataset: str) -> DataFrame:
    """Templates mined by iteratively merging similar messages per component."""
    return templates.message_template_clusters(logs(spark, dataset))


# --- learned views --------------------------------------------------------------


def alert_line_classifier(spark: SparkSession, dataset: str) -> DataFrame:
    """Train the alert-line model on ``syslog_lines`` and score every feed message."""
    return learning.alert_line_classifier(lines(spark, dataset), feed(spark, dataset))


def node_activity_clusters(spark: SparkSession, dataset: str) -> DataFrame:
    """Nodes clustered by the shape of their 24-hour activity profile."""
    return learning.node_activity_clusters(logs(spark, dataset))


def node_hour_anomalies(spark: SparkSession, dataset: str) -> DataFrame:
    """Node-hours whose line count is far above the node's normal hourly volume."""
    return learning.node_hour_anomalies(logs(spark, dataset))
