"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logscope.llm import ngram_score, occurrences, phrases, store


def plain_collocations(rows, least, longest, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            own = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(own)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    result = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and a >= found[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        ranked = enumerate(sorted(scored)[:top], 1)
        result += [(lang, rank, p.decode(), -a, l, r, words[lang], -score) for rank, (score, a, p, l, r) in ranked]
    return sorted(result)


@pytest.mark.parametrize("block_words", [50, 2_000_000])
def test_equals_a_plain_count(spark, monkeypatch, block_words):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
    rng = random.Random(3)
    words = ["a", "A", "b", "É", "é", "日本", "x\x1cy", "c.", "d\n", "e,f", "\t", "of", "the"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, k=rng.randint(0, 60)))) for _ in range(120)]
    rows += [("en", "to be or not to be or not")] * 9 + [("en", None), (None, ""), ("fr", "..."), ("en", "a a a a a " * 500)]
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "lang string, text string, phrase string, block int").repartition(3)
    found = phrases.collocations(docs, least=6, top=40)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 6, 5, 40)


def test_no_documents_and_odd_ones(spark, odd_docs, no_docs):
    assert phrases.collocations(no_docs).count() == 0
    found = {r.phrase: (r.a, r.l, r.r) for r in phrases.collocations(odd_docs).collect()}
    # Every other phrase of the repeated sentence lies within a longer one as often.
    assert found["the quick brown fox jumps"] == (4000, 8000, 4000) and "quick brown" not in found


def test_shares_hold_every_phrase_once(spark):
    numbers = np.random.default_rng(5).integers(0, 30, 400)
    rows = [(block, [1000 + i for i in range(29)], bytearray(occurrences.packed(np.roll(numbers, block)))) for block in range(3)]
    relation = spark.createDataFrame(rows, "block long, grams array<long>, rows binary")
    shares = [{tuple(r) for r in occurrences.longer_phrases(relation, share, 4).collect()} for share in range(4)]
    every = [tuple(r) for r in occurrences.longer_phrases(relation).collect()]
    assert all(shares) and sum(map(len, shares)) == len(every) and set.union(*shares) == set(every)
    phrases_of = [{r[1:3] for r in share} for share in shares]  # A phrase is in the same share in all blocks.
    assert sum(map(len, phrases_of)) == len(set.union(*phrases_of))


@pytest.mark.parametrize(
    "module, run, words, relation",
    [(phrases, phrases.collocations, "words", "occurrences-2"), (ngram_score, ngram_score.score_documents, "lm-words", "lm-named")],
)
def test_word_lists_go_before_the_next_relation(spark, monkeypatch, module, run, words, relation):
    there = {}

    def watched(df, label, outer=False):
        there[label] = {folder[0] for folders in store._written for folder in folders}
        return store.stored(df, label, outer)

    monkeypatch.setattr(module, "stored", watched)
    docs = spark.createDataFrame([(1, "en", "some words again"), (2, "en", "some words again")], "doc_id long, lang string, text string")
    assert run(docs).count() in (0, 2)
    assert words in there and words not in there[relation]


def test_shares_hold_every_run_of_words_once():
    rng = np.random.default_rng(7)
    rows, grams = rng.integers(0, 30, 400), np.where(np.arange(1, 30) % 7, np.arange(1, 30) * 1000, 0)
    names = np.append(0, grams)[rows]
    runs, places = {}, []
    for share in range(ngram_score.SHARES):
        at, code = ngram_score.word_runs(rows, grams, 3, share)
        places += at.tolist()
        for place, number in zip(at.tolist(), code.tolist()):
            run = names[place : place + 3].tolist()
            runs.setdefault((share, number), set()).add(tuple(run if all(run) else run[:2]))
    assert sorted(places) == np.flatnonzero((names[:-1] > 0) & (names[1:] > 0)).tolist()
    assert all(len(own) == 1 for own in runs.values()) and len(runs) == len(set.union(*runs.values()))
