"""Remote access: who logs in over SSH, from where, and how often it fails.

Accepted logins read ``Accepted <method> for <user> from <address>`` and
failures ``... authentication failed for <user> from <address>``. Counting
per user with distinct sources and hosts shows brute-force attempts (many
failures from many sources) and accounts used from unusual places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.predicates import is_valid_row

ACCEPTED_PATTERN = r"^Accepted [^ ]+ for ([^ ]+) from ([^ ]+)"
FAILED_PATTERN = r"authentication failed for ([^ ]+) from ([^ ]+)"


def ssh_auth_by_user(logs: DataFrame) -> DataFrame:
    """Per user: accepted logins, failed authentications, distinct source addresses and hosts.

    Only lines of either shape are read (both patterns are tested once per
    line); the distinct counts are planned as one aggregate over the matching
    lines, de-duplicated map-side before the shuffle.
    """
    accepted_user = F.regexp_extract("content", ACCEPTED_PATTERN, 1)
    failed_user = F.regexp_extract("content", FAILED_PATTERN, 1)
    events = (
        logs.filter(is_valid_row())
        .select(
            "host",
            F.when(accepted_user != "", F.lit(True)).when(failed_user != "", F.lit(False)).alias("accepted"),
            F.when(accepted_user != "", accepted_user).otherwise(failed_user).alias("user"),
            F.when(accepted_user != "", F.regexp_extract("content", ACCEPTED_PATTERN, 2))
            .otherwise(F.regexp_extract("content", FAILED_PATTERN, 2))
            .alias("source"),
        )
        .filter(F.col("accepted").isNotNull())
    )
    return events.groupBy("user").agg(
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("failed"),
        F.countDistinct("source").alias("source_count"),
        F.countDistinct("host").alias("host_count"),
    )


# --- reference SQL (DuckDB), restating the report for tests ---------------------

SSH_AUTH_BY_USER_SQL = r"""
WITH t AS (
  SELECT host,
         regexp_extract(content, '^Accepted [^ ]+ for ([^ ]+) from ([^ ]+)', 1) AS au,
         regexp_extract(content, '^Accepted [^ ]+ for ([^ ]+) from ([^ ]+)', 2) AS asrc,
         regexp_extract(content, 'authentication failed for ([^ ]+) from ([^ ]+)', 1) AS fu,
         regexp_extract(content, 'authentication failed for ([^ ]+) from ([^ ]+)', 2) AS fsrc
  FROM node_logs WHERE label IS NOT NULL AND content IS NOT NULL
), e AS (
  SELECT host, CASE WHEN au <> '' THEN true ELSE false END AS ok,
         CASE WHEN au <> '' THEN au ELSE fu END AS "user",
         CASE WHEN au <> '' THEN asrc ELSE fsrc END AS source
  FROM t WHERE au <> '' OR fu <> ''
)
SELECT "user", count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS failed,
       count(DISTINCT source) AS source_count, count(DISTINCT host) AS host_count
FROM e GROUP BY "user"
"""
