"""Learned views: held-out quality of the alert classifier, cluster and anomaly sanity."""

from __future__ import annotations

from pyspark.sql import functions as F

from logscope import jobs
from logscope.functions.parse import alert_category
from logscope.plans import learning
from tests.conftest import log_df


def test_alert_classifier_quality_on_the_feed(spark, sf001):
    scored = jobs.alert_line_classifier(spark, sf001)
    truth = jobs.feed(spark, sf001).select("msg_id", alert_category("value").isNotNull().cast("int").alias("y"))
    m = scored.join(truth, "msg_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("is_alert") == F.col("y")).cast("double")).alias("accuracy"),
        (F.sum(F.col("is_alert") * F.col("y")) / F.sum("y")).alias("recall"),
        (F.sum(F.col("is_alert") * F.col("y")) / F.sum("is_alert")).alias("precision"),
        F.min("score").alias("lo"),
        F.max("score").alias("hi"),
    ).first()
    assert m.n == jobs.feed(spark, sf001).count() == scored.count()
    assert m.accuracy >= 0.98 and m.recall >= 0.90 and m.precision >= 0.90
    assert 0.0 <= m.lo <= m.hi <= 1.0


def test_classifier_does_not_see_the_label_token(spark):
    # Made-up lines for the test: identical text after different first tokens.
    df = spark.createDataFrame([("HW_ECC a b c",), ("- a b c",)], "value string")
    texts = [r.t for r in df.select(learning.line_text_without_label().alias("t")).collect()]
    assert texts[0] == texts[1] == "a b c"


def test_node_clusters_cover_every_node(spark, sf001):
    clusters = jobs.node_activity_clusters(spark, sf001)
    nodes = jobs.logs(spark, sf001).filter("label IS NOT NULL").select("location").distinct().count()
    rows = clusters.collect()
    # Nodes whose lines all have invalid clocks have no profile.
    assert 0 < len(rows) <= nodes
    assert len({r.location for r in rows}) == len(rows)
    assert all(0 <= r.cluster < 4 and r.distance >= 0 for r in rows)


def test_node_hour_anomalies_flag_a_burst(spark):
    base = [
        {"location": "n/n", "log_date": f"2026.01.{d:02d}", "log_time": f"{h:02d}:00:00"}
        for d in range(1, 11)
        for h in range(0, 24, 3)
    ]
    burst = [{"location": "n/n", "log_date": "2026.01.05", "log_time": "04:00:00"}] * 40
    out = learning.node_hour_anomalies(log_df(spark, base + burst)).collect()
    assert [(r.log_date, r.hour_of_day, r.line_count) for r in out] == [("2026.01.05", 4, 40)]


def test_node_hour_anomalies_match_a_pandas_recomputation(spark, sf001):
    from logscope.functions.clock import hour_of, is_valid_date

    hourly = (
        jobs.logs(spark, sf001)
        .filter(F.col("label").isNotNull() & is_valid_date("log_date"))
        .select("location", "log_date", hour_of("log_time").alias("h"))
        .filter("h IS NOT NULL")
        .groupBy("location", "log_date", "h")
        .count()
        .toPandas()
    )
    stats = hourly.groupby("location")["count"].agg(["size", "mean", "std"])
    joined = hourly.join(stats, on="location")
    # Nodes with few hours are held against all nodes.
    few = joined["size"] < 24
    joined.loc[few, "mean"], joined.loc[few, "std"] = hourly["count"].mean(), hourly["count"].std()
    joined = joined[joined["std"] > 0]
    flagged = joined[(joined["count"] - joined["mean"]) / joined["std"] > 3.0]
    expected = sorted(zip(flagged["location"], flagged["log_date"], flagged["h"], flagged["count"]))
    got = sorted(
        (r.location, r.log_date, r.hour_of_day, r.line_count) for r in jobs.node_hour_anomalies(spark, sf001).collect()
    )
    assert got == expected and got


def test_alert_classifier_is_repeatable(spark, data_dir):
    first = {r.msg_id: (r.score, r.is_alert) for r in jobs.alert_line_classifier(spark, f"{data_dir}/sf0.001").collect()}
    second = {r.msg_id: (r.score, r.is_alert) for r in jobs.alert_line_classifier(spark, f"{data_dir}/sf0.001").collect()}
    assert first == second
