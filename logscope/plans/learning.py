"""Learned views of the logs: alert-line classification, node behaviour clusters,
and node-hour volume anomalies. All training and scoring runs in Spark ML or
as DataFrame aggregates; models are small (a weight vector, a few centres).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.clock import hour_of, is_valid_date
from logscope.functions.parse import SPACE, TOKEN, alert_category
from logscope.functions.predicates import is_valid_row

# --- alert lines ------------------------------------------------------------------

#: Lines that the alert model is trained on, about, at most.
TRAINING_LINES = 2_000_000


def line_text_without_label(value: str = "value"):
    """The line with its first token (the label) and following white space removed,
    digits masked so numbers do not become features."""
    rest = F.regexp_replace(F.col(value), rf"(?U)^{TOKEN}*{SPACE}*", "")
    return F.regexp_replace(rest, "[0-9]+", "0")


def alert_label(value: str = "value"):
    """1.0 for alert lines (an upper-case category as first token), else 0.0."""
    return F.when(alert_category(value).isNotNull(), 1.0).otherwise(0.0)


def alert_pipeline(features: int = 1 << 12, reg: float = 1e-4, max_iter: int = 15) -> Pipeline:
    """Word and word-pair counts hashed into a fixed-size vector, then logistic regression.

    Class weights balance the rare alert lines against the rest.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^A-Za-z0-9_]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="tf_words", numFeatures=features),
            HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=features),
            VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", weightCol="weight", regParam=reg, maxIter=max_iter
            ),
        ]
    )


def train_alert_classifier(lines: DataFrame, **params):
    """Fit the alert-line model on raw lines labelled by their first token.

    The label token itself is removed from the text the model sees. Training uses
    about ``TRAINING_LINES`` lines at most, drawn by their hash.
    """
    share = min(1.0, TRAINING_LINES / max(1, lines.count()))
    drawn = lines.filter(F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < share * 1_000_000)
    data = drawn.select(line_text_without_label().alias("text"), alert_label().alias("label"))
    positives = data.agg(F.avg("label")).first()[0] or 0.0
    pos_w = 0.5 / positives if positives else 1.0
    neg_w = 0.5 / (1.0 - positives) if positives < 1.0 else 1.0
    weighted = data.withColumn("weight", F.when(F.col("label") == 1.0, pos_w).otherwise(neg_w))
    return alert_pipeline(**params).fit(weighted)


def score_alerts(model, feed: DataFrame) -> DataFrame:
    """Per feed message: msg_id, alert probability ``score`` and ``is_alert`` (score >= 0.5).

    Scores are rounded to six decimals: distributed training sums partial
    gradients in task-completion order, which can move a probability in its
    last bits between runs; rounding keeps repeated runs identical.
    """
    scored = model.transform(feed.select("msg_id", line_text_without_label().alias("text")))
    score = F.round(vector_to_array("probability")[1], 6)
    return scored.select(
        "msg_id", score.alias("score"), F.when(score >= 0.5, 1).otherwise(0).cast("int").alias("is_alert")
    )


def alert_line_classifier(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Train on raw lines, score every feed message."""
    return score_alerts(train_alert_classifier(lines), feed)


# --- node behaviour clusters --------------------------------------------------------

HOURS = list(range(24))


def hourly_profiles(logs: DataFrame) -> DataFrame:
    """Per node: total lines and the share of its lines in each hour 0-23 (``h0``..``h23``)."""
    counts = (
        logs.filter(is_valid_row())
        .select("location", hour_of("log_time").alias("hour_of_day"))
        .filter(F.col("hour_of_day").isNotNull())
        .groupBy("location")
        .pivot("hour_of_day", HOURS)
        .agg(F.count(F.lit(1)))
        .fillna(0)
    )
    total = sum(F.col(str(h)) for h in HOURS)
    return counts.select(
        "location",
        total.cast("long").alias("line_count"),
        *[(F.col(str(h)) / total).alias(f"h{h}") for h in HOURS],
    )


#: Node profiles that one task holds, about.
PROFILES_PER_TASK = 50_000


def node_activity_clusters(logs: DataFrame, k: int = 4, seed: int = 7, outlier_z: float = 3.0) -> DataFrame:
    """Cluster nodes by the shape of their 24-hour profile (k-means on hourly shares).

    Output per node: cluster, lines, distance to its cluster centre, and
    ``is_outlier`` when that distance is more than ``outlier_z`` standard
    deviations above its cluster's mean distance. Input to k-means is one row
    per node, so the model trains on a table bounded by the number of nodes.
    """
    # In a fixed order and stored, as k-means draws its first centres by partition and row.
    profiles = hourly_profiles(logs).checkpoint()
    parts = 1 + profiles.count() // PROFILES_PER_TASK
    profiles = profiles.repartition(parts, "location").sortWithinPartitions("location").checkpoint()
    assembled = VectorAssembler(inputCols=[f"h{h}" for h in HOURS], outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    clustered = model.transform(assembled)
    point = F.array(*[F.col(f"h{h}") for h in HOURS])
    centre = F.get(centres, F.col("cluster"))
    sq = F.aggregate(
        F.zip_with(point, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    with_dist = clustered.select("location", F.col("cluster").cast("int"), "line_count", F.sqrt(sq).alias("distance"))
    spread = with_dist.groupBy("cluster").agg(
        F.avg("distance").alias("_mean"), F.coalesce(F.stddev_samp("distance"), F.lit(0.0)).alias("_sd")
    )
    return (
        with_dist.join(spread, "cluster")
        .withColumn("is_outlier", F.col("distance") > F.col("_mean") + F.lit(outlier_z) * F.col("_sd"))
        .select("location", "cluster", "line_count", "distance", "is_outlier")
    )


# --- node-hour anomalies ------------------------------------------------------------


def node_hour_anomalies(logs: DataFrame, z: float = 3.0, min_hours: int = 24) -> DataFrame:
    """Node-hours whose line count is far above the node's normal hourly volume.

    A node's normal volume is the mean and standard deviation of its lines per
    (date, hour) over the date-hours in which it logged; a node-hour is flagged
    when its count exceeds mean + ``z`` standard deviations. Nodes with fewer
    than ``min_hours`` logged hours are held against the volume of all nodes.
    Counts are per (node, date, hour); the baseline is a window per node over
    those counts (one row per logged hour of the node), so the log table is
    read once and no raw rows meet in one task.
    """
    hourly = (
        logs.filter(is_valid_row() & is_valid_date("log_date"))
        .select("location", "log_date", hour_of("log_time").alias("hour_of_day"))
        .filter(F.col("hour_of_day").isNotNull())
        .groupBy("location", "log_date", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .checkpoint()
    )
    pooled = hourly.agg(F.avg("line_count").alias("mean"), F.stddev_samp("line_count").alias("sd")).first()
    node = Window.partitionBy("location")
    known = F.count(F.lit(1)).over(node) >= min_hours
    scored = (
        hourly.withColumn("expected", F.when(known, F.avg("line_count").over(node)).otherwise(F.lit(pooled["mean"])))
        .withColumn("_sd", F.when(known, F.stddev_samp("line_count").over(node)).otherwise(F.lit(pooled["sd"])))
        .withColumn("z_score", F.when(F.col("_sd") > 0, (F.col("line_count") - F.col("expected")) / F.col("_sd")))
    )
    return scored.filter(F.col("z_score") > z).select(
        "location", "log_date", "hour_of_day", "line_count", "expected", "z_score"
    )
