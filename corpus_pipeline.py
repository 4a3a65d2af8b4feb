"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import decontaminate, language, packing, pii, queries, simhash
from logscope.llm.store import stored, temporary
from logscope.paths import table_path

#: A text that scores less resembles none of the learned languages.
LEAST_SCORE = 0.1


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in a language that the labelled ones teach.

    NULL texts and those without a letter have no language and go.
    """
    model = language.fit_language_model(docs, F.col("doc_id"))
    # Own columns with the names of the results are set aside meanwhile.
    aside = {name: f"__own_{name}" for name in ("lang_pred", "score") if name in docs.columns}
    found = language.identify_language(docs.withColumnsRenamed(aside), model)
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).drop("lang_pred", "score")
    return known.withColumnsRenamed({own: name for name, own in aside.items()}).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, one with an id if there is one."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which benchmark passages are a notable part.

    Each row is judged by its own text, whether its id is repeated or missing.
    """
    row = F.xxhash64("doc_id", "text")
    rows = docs.select(row.alias("row"), "text")
    found = decontaminate.benchmark_overlap(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), id_col="row")
    dropped = stored(found.where("contaminated").select(F.col("row").alias("__row")).distinct(), "contaminated")
    return docs.withColumn("__row", row).join(dropped, "__row", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders, and count the characters anew; all rows stay."""
    redacted = pii.redact_personal_data(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, with their place in the training sequences; repeated rows are packed each."""
    return packing.pack_documents(docs, queries.word_tokenizer(), queries.SEQUENCE)


#: Each stage gets all that the one before kept, and what it decides takes effect.
STAGES = [
    ("language", known_language),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before wrote.

    What a stage stores on its way is removed when its result is written.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with temporary():
            docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}", outer=True)
    return docs
