"""Quality rules for texts and for the hosts they come from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.store import stored

#: A host is rejected when more than this share of its texts is expected to fail.
REJECTED_RATE = 0.5
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """``MEASURES`` of a UTF-8 text; words are separated by ASCII white space.

    Code points in words, symbol characters, lines with a word that repeat an
    earlier line, and words in three-word windows that occur more than once.
    """
    text = text or b""
    words = text.split()
    joined = np.frombuffer(b"".join(words), np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    repeated = 0
    if len(words) > 3:
        codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ codes[2:]
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            hit = np.zeros(len(words), bool)
            starts = np.concatenate([order[1:][same], order[:-1][same]])
            for i in range(3):
                hit[starts + i] = True
            repeated = int(hit.sum())
    return (
        len(words),
        int(np.count_nonzero((joined & 0xC0) != 0x80)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, host, *MEASURES)`` per row of ``docs``; a source that is no URL is its own host."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(t.as_py()) for t in batch.column(2)], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, found.T.copy())], ["id", "host", *MEASURES])

    source = F.col(source_col).cast("string")
    host = F.lower(F.regexp_extract(source, r"^(?:[^/?#]*://)?([^/?#]*)", 1))
    rows = docs.select(F.col(id_col).alias("id"), host.alias("host"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def text_fails() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def breaks_rule() -> Column:
    """What counts against a host: a failed text, odd word lengths, many symbols or repeated lines."""
    n = F.col("n_words")
    odd_length = ~F.col("word_chars").between(2 * n, 12 * n)
    return text_fails() | odd_length | (10 * F.col("n_symbols") > 3 * n) | (10 * F.col("n_dup_lines") > n)


def host_rates(texts: DataFrame) -> DataFrame:
    """Per host its texts, how many break a rule, and the shrunk ``rate``.

    The rates of all hosts give a beta prior by their mean and variance, beyond what
    chance explains. A host with few texts stays near the mean.
    """
    hosts = stored(
        texts.where("host <> ''").groupBy("host").agg(F.count("*").alias("n"), F.count_if("broken").alias("failed")), "hosts"
    )
    seen = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("n").alias("texts"),
        F.sum("failed").alias("failed"),
        F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares"),
    ).first()
    mean, strength = 0.0, 1.0
    if seen["texts"]:
        mean = seen["failed"] / seen["texts"]
        chance = mean * (1 - mean)
        # The variance between hosts, weighted by texts, less the part that sampling alone gives.
        between = (seen["squares"] - seen["texts"] * mean**2 - seen["hosts"] * chance) / seen["texts"]
        strength = max(1.0, chance / between - 1) if between > 0 else float(seen["texts"])
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.withColumn("rate", rate)


def judge_by_host(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", limit: float = REJECTED_RATE
) -> DataFrame:
    """Per row of ``docs`` its measures, ``base_failed``, its host's ``host_rate`` and ``kept``.

    A text is kept if it passes its own rules and its host's rate is at most
    ``limit``. A text without a source has no host and is judged alone. NULL and
    empty texts have no words, and fail.
    """
    texts = measured(docs, id_col, text_col, source_col).withColumn("base_failed", text_fails())
    texts = stored(texts.withColumn("broken", breaks_rule()), "text-measures")
    rates = stored(host_rates(texts).select("host", F.col("rate").alias("host_rate")), "host-rates")
    return texts.join(rates, "host", "left").select(
        F.col("id").alias(id_col),
        *MEASURES,
        "base_failed",
        "host_rate",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= limit)).alias("kept"),
    )
