"""Structured Streaming over the message feed.

The feed is read as an unbounded stream of (msg_id, shard, arrived_at, value)
rows. Running aggregates keep their state in Spark's state store and publish
each micro-batch's updated keys to an idempotent changelog table; readers take
the latest row per key. File outputs use Spark's exactly-once file sink.
Every query checkpoints its progress, so a stop and restart resumes without
losing or repeating messages.
"""
