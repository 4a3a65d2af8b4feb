"""All stages of the corpus pipeline on documents with missing and repeated ids. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

PASSAGE = "seven grey herons counted slow trains beside the frozen canal while nobody else looked up at all"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, score string, row int, word string, doc int"


def sentence(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices([f"{a}{b}" for a in ("over", "under", "thing", "water", "stone") for b in ("ing", "ly", "er", "s", "")], k=words))


@pytest.fixture()
def dataset(spark, tmp_dir):
    first, other = sentence(1), sentence(2)
    texts = [
        (1, first),
        (2, first),  # a copy
        (3, other),
        (3, sentence(3)),  # shares its id
        (3, first),  # shares its id and is a copy
        (4, f"{PASSAGE} {sentence(4, 20)}"),
        (None, f"{PASSAGE} {sentence(5, 20)}"),
        (4, sentence(6)),  # shares its id with a contaminated document
        (5, sentence(7) + " mail jo.doe@mail.example.org now"),
        (6, None),
        (7, ""),
        (8, "1234 ..."),
        (None, sentence(8)),
        (9, sentence(9)),
        (9, sentence(9)),  # repeats it
    ]
    texts += [(100 + i, sentence(100 + i)) for i in range(30)]
    rows = [(i, t, "en", "s", len(t or ""), "own", 7, "w", 1) for i, t in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


def test_each_stage_judges_rows(spark, dataset):
    docs = spark.read.parquet(f"{dataset}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, dataset).checkpoint()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept[name] = {(r.doc_id, r.text) for r in docs.collect()}
        assert {r.score for r in docs.collect()} == {"own"}
    first = sentence(1)
    assert {text for _, text in kept["language"]}.isdisjoint({None, "", "1234 ..."})
    assert {i for i, text in kept["near duplicates"] if text == first} == {1}
    assert {(3, sentence(2)), (3, sentence(3)), (9, sentence(9)), (None, sentence(8))} <= kept["near duplicates"]
    clean = kept["near duplicates"] - kept["benchmark decontamination"]
    assert {i for i, _ in clean} == {4, None} and all(PASSAGE in text for _, text in clean)
    assert (5, sentence(7) + " mail <EMAIL> now") in kept["personal data"]
    assert docs.where("doc_id = 9").count() == 1


def test_the_whole_pipeline(spark, dataset):
    packed = pipeline.run(spark, dataset).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) == 30 + 7
    assert sum(r.doc_id == 3 for r in packed) == 2
    assert all(len(r.ids) == 2 * r.length for r in packed)


def test_an_empty_table(spark, dataset, tmp_path_factory):
    empty = str(tmp_path_factory.mktemp("empty"))
    spark.read.parquet(f"{dataset}/documents.parquet").where("false").write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{dataset}/benchmark.parquet").write.parquet(f"{empty}/benchmark.parquet")
    assert pipeline.run(spark, empty).count() == 0
