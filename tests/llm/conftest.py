"""Documents that every text operator must cope with. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t \n"),
    (4, "one"),
    (5, "ÉTÉ \x1c \x85 Don't ½ 日本語 🎈 ΟΔΟΣ <|endoftext|>x"),
    (6, "the quick brown fox jumps over the lazy dog " * 4000),
    (7, "same words here again"),
    (8, "same words here again"),
    (8, "same words here again"),
    (None, "a text without an id"),
]


@pytest.fixture()
def odd_docs(spark):
    """NULLs, empty and very long texts, ties, a repeated row, and columns named like results."""
    rows = [(i, t, "en", "src" if i else None, 0, "own") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
