"""The text-corpus operators applied to a dataset folder.

Each function takes ``(spark, dataset)`` and covers the whole of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import decontaminate, host_rules, language, licences, ngram_score, packing, phrases, pii, simhash, token_rows, url_filter, warc
from logscope.llm.store import new_folder
from logscope.paths import table_path

#: Addresses to take and to leave; the longest rule that fits a page decides.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: Tokens per training sequence.
SEQUENCE = 2048


def _table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(dataset, name))


def word_tokenizer() -> str:
    """The word-piece tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Allow or block every page by the URL rules, aliases included."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    judged = url_filter.judge_urls(_table(spark, dataset, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def packed_token_rows(spark: SparkSession, dataset: str) -> DataFrame:
    """All documents as packed rows of token ids with segment ends and positions."""
    return token_rows.packed_rows(_table(spark, dataset, "documents"), word_tokenizer(), SEQUENCE)


def licence_statements(spark: SparkSession, dataset: str) -> DataFrame:
    """The licences that each document states."""
    return licences.scan_licences(_table(spark, dataset, "documents"))


def language_model_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """How well each document fits the n-grams of all others."""
    return ngram_score.score_documents(_table(spark, dataset, "documents"))


def benchmark_contamination(spark: SparkSession, dataset: str) -> DataFrame:
    """The benchmark passages in each document, with a digest of the items' names."""
    found = decontaminate.benchmark_overlap(_table(spark, dataset, "documents"), _table(spark, dataset, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    near = F.array_join("near_items", ",").alias("near_items")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated", near)


def host_verdicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Keep or drop each document by its own quality and that of its source."""
    return host_rules.judge_by_host(_table(spark, dataset, "documents"))


def personal_data(spark: SparkSession, dataset: str) -> DataFrame:
    """Counts and places of personal data in each document."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = pii.find_personal_data(_table(spark, dataset, "documents"))
    sure = F.filter("spans", lambda s: s["valid"])
    counts = [number(kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, dataset, "documents"), shingle=3, distance=3)


def packed_sequences(spark: SparkSession, dataset: str) -> DataFrame:
    """Where each document goes when all are packed into full training sequences."""
    return packing.pack_documents(_table(spark, dataset, "documents"), word_tokenizer(), SEQUENCE).drop("ids")


def languages(spark: SparkSession, dataset: str) -> DataFrame:
    """Each document's language, from a model that never saw the held-out quarter."""
    docs = _table(spark, dataset, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out), F.col("doc_id"))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """All pages written to web archives and read back, equal ones as revisits."""
    folder = new_folder(spark, "archives")
    pages = _table(spark, dataset, "pages")
    warc.write_archives(pages, folder)
    found = warc.read_archives(spark, folder, pages.schema["page_id"].dataType.simpleString())
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def collocations(spark: SparkSession, dataset: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(_table(spark, dataset, "documents"))
