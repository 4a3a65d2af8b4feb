"""Per-node volume, errors and cron jobs, and the noisy-node report.

A node is a ``location`` (``host/host`` or ``host/<relay>``). Node statistics
are one hash aggregate over the log table (three conditional counts in a single
pass), so the table is scanned once. The noisy-node threshold is an exact,
linearly interpolated percentile of per-node totals: it runs over one row per
node, not over log rows, so its size is bounded by the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.clock import epoch_seconds, local_timestamp
from logscope.functions.predicates import is_cron_component, is_error, is_valid_row
from logscope.operators.ranking import top_k
from logscope.operators.threshold import above_quantile, quantile_threshold
from logscope.plans.sql_fragments import SQL_IS_ERROR, SQL_ON_DAY

MIN_LOGS = 300
QUANTILE = 0.95


def _stats(logs: DataFrame, keys: list[str]) -> DataFrame:
    return (
        logs.filter(is_valid_row())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_logs"),
            F.count_if(is_error()).alias("error_count"),
            F.count_if(is_cron_component()).alias("cron_jobs"),
        )
    )


def node_stats(logs: DataFrame) -> DataFrame:
    """Per node: total lines, error lines and cron job lines (zeros, never NULL)."""
    return _stats(logs, ["location"])


def node_stats_by_day(logs: DataFrame) -> DataFrame:
    """Per (log_date, node): total, error and cron job line counts."""
    return _stats(logs, ["log_date", "location"])


def noise_threshold(logs: DataFrame, min_logs: int = MIN_LOGS, quantile: float = QUANTILE) -> DataFrame:
    """One row: nodes with more than ``min_logs`` lines, and the ``quantile`` of their totals."""
    kept = node_stats(logs).filter(F.col("total_logs") > min_logs)
    return quantile_threshold(kept, "total_logs", quantile).select(
        F.col("n").alias("qualifying_nodes"), F.col("threshold")
    )


def noisy_from_stats(
    stats: DataFrame,
    min_logs: int = MIN_LOGS,
    quantile: float = QUANTILE,
    limit: int | None = 10,
    accuracy: int | None = None,
) -> DataFrame:
    """Noisy nodes from per-node statistics (one row per location).

    Keeps nodes with more than ``min_logs`` lines, then those strictly above the
    ``quantile`` of the kept totals; returns the first ``limit`` by total
    descending then location (``None`` for all).
    """
    kept = stats.filter(F.col("total_logs") > min_logs)
    noisy = above_quantile(kept, "total_logs", quantile, accuracy=accuracy)
    if limit is None:
        return noisy
    return top_k(noisy, "total_logs", "location", limit)


def noisy_nodes(
    logs: DataFrame,
    min_logs: int = MIN_LOGS,
    quantile: float = QUANTILE,
    limit: int | None = 10,
    accuracy: int | None = None,
) -> DataFrame:
    """Nodes above the volume ``quantile`` among nodes with more than ``min_logs`` lines.

    Both comparisons are strict, so a single qualifying node or equal totals
    give an empty result. The first ``limit`` by total descending then location
    are returned (``None`` for all). ``accuracy`` switches to an approximate
    percentile for very many nodes. The per-node table is checkpointed, so the
    threshold does not read the log again.
    """
    return noisy_from_stats(node_stats(logs).checkpoint(), min_logs, quantile, limit, accuracy)


def approx_noisy_nodes(
    logs: DataFrame, min_logs: int = MIN_LOGS, quantile: float = QUANTILE, accuracy: int = 10000
) -> DataFrame:
    """Noisy nodes against an approximate percentile (rank error about 1/accuracy), all of them."""
    return noisy_nodes(logs, min_logs, quantile, limit=None, accuracy=accuracy)


def noisy_nodes_by_day(
    logs: DataFrame, min_logs: int = MIN_LOGS, quantile: float = QUANTILE, limit: int = 10
) -> DataFrame:
    """Noisy nodes computed separately for every log_date, first ``limit`` per date."""
    kept = node_stats_by_day(logs).filter(F.col("total_logs") > min_logs)
    noisy = above_quantile(kept, "total_logs", quantile, partition_by=["log_date"])
    w = Window.partitionBy("log_date").orderBy(F.col("total_logs").desc(), F.col("location").asc_nulls_last())
    return noisy.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= limit).drop("_n")


def daily_log_volume(logs: DataFrame) -> DataFrame:
    """Per log_date: lines and distinct hosts, to size date partitions and spot gaps."""
    return (
        logs.filter(is_valid_row())
        .groupBy("log_date")
        .agg(F.count(F.lit(1)).alias("line_count"), F.countDistinct("host").alias("host_count"))
    )


def node_first_last_seen(logs: DataFrame) -> DataFrame:
    """Per node: lines, and the first and last valid local date-time it logged."""
    ts = local_timestamp("log_date", "log_time")
    return (
        logs.filter(is_valid_row())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("line_count"), F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"))
    )


#: The last second of the year 9999; larger epochs are other units or damage.
LAST_PLAUSIBLE_EPOCH = 253_402_300_799


def silent_nodes(logs: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Nodes whose last line is more than ``min_hours`` older than the newest line of any node.

    Spots nodes that died or lost their log path. Times are the UTC instants
    of the epoch field (the local date and clock can disagree by a day around
    midnight); lines whose epoch is no plausible time are not judged. The newest
    instant comes from the per-node table, so the log is read once.
    """
    seen = (
        logs.filter(is_valid_row())
        .groupBy("location")
        .agg(F.max(F.when(epoch_seconds() <= LAST_PLAUSIBLE_EPOCH, epoch_seconds())).alias("_last"))
        .filter(F.col("_last").isNotNull())
        .checkpoint()
    )
    latest = seen.select(F.max("_last")).scalar()
    return (
        seen.select(
            "location",
            F.timestamp_seconds("_last").alias("last_seen"),
            ((latest - F.col("_last")) / 3600.0).alias("silent_hours"),
        )
        .filter(F.col("silent_hours") > min_hours)
    )


def relay_traffic(logs: DataFrame) -> DataFrame:
    """Per log relay: lines it forwarded and distinct hosts it forwarded for.

    A line is relayed when its location reads ``host/<relay>`` with a relay
    name other than the host itself. Useful to see which relays carry whose
    logs and to spot nodes that stopped logging directly.
    """
    parts = F.split(F.col("location"), "/", 2)
    host_part, relay = F.get(parts, 0), F.get(parts, 1)
    return (
        logs.filter(is_valid_row())
        .select("host", relay.alias("relay"), host_part.alias("_from"))
        .filter(F.col("relay").isNotNull() & (F.col("relay") != F.col("_from")))
        .groupBy("relay")
        .agg(F.count(F.lit(1)).alias("line_count"), F.countDistinct("host").alias("host_count"))
    )


# --- reference SQL (DuckDB), restating each analysis for tests -----------------



def _stats_sql(keys: str, where: str = "TRUE") -> str:
    return f"""
SELECT {keys}, count(*) AS total_logs,
       count(*) FILTER (WHERE {SQL_IS_ERROR}) AS error_count,
       count(*) FILTER (WHERE coalesce(component LIKE '%cron%', false)) AS cron_jobs
FROM node_logs WHERE label IS NOT NULL AND {where} GROUP BY ALL
"""


NODE_STATS_SQL = _stats_sql("location")
NODE_STATS_BY_DAY_SQL = _stats_sql("log_date, location")

NOISE_THRESHOLD_SQL = f"""
SELECT count(*) AS qualifying_nodes, quantile_cont(total_logs, 0.95)::DOUBLE AS threshold
FROM ({NODE_STATS_SQL}) WHERE total_logs > 300
"""


def _noisy_sql(where: str = "TRUE") -> str:
    return f"""
WITH kept AS (SELECT * FROM ({_stats_sql("location", where)}) WHERE total_logs > 300)
SELECT * FROM kept WHERE total_logs > (SELECT quantile_cont(total_logs, 0.95) FROM kept)
ORDER BY total_logs DESC, location COLLATE "C" LIMIT 10
"""


NOISY_NODES_SQL = _noisy_sql()
NOISY_NODES_ON_DAY_SQL = _noisy_sql(SQL_ON_DAY)

NOISY_NODES_BY_DAY_SQL = f"""
WITH kept AS (SELECT * FROM ({NODE_STATS_BY_DAY_SQL}) WHERE total_logs > 300),
above AS (
  SELECT * FROM kept
  QUALIFY total_logs > quantile_cont(total_logs, 0.95) OVER (PARTITION BY log_date)
)
SELECT * FROM above
QUALIFY row_number() OVER (PARTITION BY log_date ORDER BY total_logs DESC, location COLLATE "C") <= 10
"""

DAILY_LOG_VOLUME_SQL = """
SELECT log_date, count(*) AS line_count, count(DISTINCT host) AS host_count
FROM node_logs WHERE label IS NOT NULL GROUP BY log_date
"""

NODE_FIRST_LAST_SEEN_SQL = """
WITH t AS (
  SELECT location,
         CASE WHEN regexp_matches(log_date, '^[0-9]{4}\\.[0-9]{2}\\.[0-9]{2}$')
                   AND regexp_matches(log_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
              THEN TRY_STRPTIME(log_date || ' ' || log_time, '%Y.%m.%d %H:%M:%S') END AS ts
  FROM node_logs WHERE label IS NOT NULL
)
SELECT location, count(*) AS line_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM t GROUP BY location
"""

RELAY_TRAFFIC_SQL = """
WITH t AS (
  SELECT host, split_part(location, '/', 1) AS src,
         CASE WHEN strpos(location, '/') > 0 THEN substr(location, strpos(location, '/') + 1) END AS relay
  FROM node_logs WHERE label IS NOT NULL
)
SELECT relay, count(*) AS line_count, count(DISTINCT host) AS host_count
FROM t WHERE relay IS NOT NULL AND relay <> src GROUP BY relay
"""

SILENT_NODES_SQL = """
WITH seen AS (
  SELECT location, max(CASE WHEN regexp_matches(epoch, '^[0-9]+$') THEN TRY_CAST(epoch AS BIGINT) END) AS e
  FROM node_logs WHERE label IS NOT NULL GROUP BY location
), valid AS (SELECT * FROM seen WHERE e IS NOT NULL)
SELECT location, to_timestamp(e) AS last_seen, ((SELECT max(e) FROM valid) - e) / 3600.0 AS silent_hours
FROM valid WHERE ((SELECT max(e) FROM valid) - e) / 3600.0 > 24.0
"""
