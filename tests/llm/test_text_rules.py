"""Decontamination, personal data, host rules, licences, n-gram scores, languages and URLs.

Each is held against a plain version or results worked out by hand. Names, numbers,
addresses and texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from logscope.llm import decontaminate, host_rules, language, licences, ngram_score, pii, url_filter
from tests.llm.conftest import ODD_TEXTS


def test_overlap_is_that_of_a_plain_search(spark, odd_docs, no_docs):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    texts = [(20, f"x x {item.upper()} tail"), (21, " ".join(item.split()[:12])), (22, "the lazy dog, the quick"), (23, item[6:] + " " + item)]
    texts += [(24, " ".join(item.split()[-12:])), (25, "alpha beta gamma " * 3)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    items = [(1, item), (2, "lazy dog"), (2, "lazy dog"), (3, None), (4, "..."), (10, "lazy dog the"), (5, "absent word")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for s in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[s : s + 13])].add(str(i))
    want = Counter()
    for d, t in ODD_TEXTS + texts:
        w, hit, names = words(t), set(), set()
        for window, ids in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s : s + len(window)]) == window:
                    hit |= set(range(s, s + len(window)))
                    names |= ids
        want[(d, len(w), len(hit), len(names), tuple(sorted(names)), bool(hit) and 20 * len(hit) >= len(w))] += 1
    found = decontaminate.benchmark_overlap(docs, bench).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, tuple(r["items"]), r.contaminated) for r in found) == want
    assert not decontaminate.benchmark_overlap(no_docs, bench).collect()
    assert decontaminate.benchmark_overlap(docs, bench.where("false")).where("n_hit > 0").isEmpty()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")), "phone": 9 <= len(digits) <= 15}[kind]


def test_exact_spans_are_those_of_a_plain_search(spark, odd_docs, no_docs):
    texts = [
        (30, "é🎈 a@b.c_d@e.f x@y a@b.c.d..e 1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.255"),
        (31, "4111 1111 1111 1111, 4111-1111-1111-1112 and +1 (459) 555-9246. +1((((( 5"),
        (32, "x" * 5000 + "@" + "a." * 3000 + "b " + "1 " * 3000),
        (33, "Two numbers, +1 459 555 9246 and then +1 459 555 9247, in a repeated row"),
        (33, "Two numbers, +1 459 555 9246 and then +1 459 555 9247, in a repeated row"),
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans if s.valid] for r in pii.find_personal_data(docs).collect()}
    for doc, text in ODD_TEXTS + texts:
        want = [(m.start(), i, m.end(), k) for i, k in enumerate(PATTERNS) for m in re.finditer(PATTERNS[k], text or "") if _holds(k, m[0])]
        assert found[doc] == [(a, b, k) for a, _, b, k in sorted(want)]
    clean = {r.doc_id: r.text for r in pii.redact_personal_data(docs).collect()}
    assert clean[33] == "Two numbers, <PHONE> and then <PHONE>, in a repeated row"
    assert clean[31] == "<CARD>, 4111-1111-1111-1112 and <PHONE>. +1((((( 5" and clean[1] is None and clean[6] == ODD_TEXTS[5][1]
    assert not pii.find_personal_data(no_docs).collect()
    assert pii.redact_personal_data(odd_docs).columns == odd_docs.columns


def test_disguised_personal_data_is_added_and_redacted(spark):
    """All names and numbers are made up for the test."""
    texts, names = [], ["ann", "bo", "cleo", "dee.dee", "eve77"]
    for i in range(300):
        number = f"{200 + i} 555 {1000 + 29 * i}"
        texts.append(f"Please call +1 {number} or write to {names[i % 5]}.{names[i % 3]}@{names[i % 4]}.example.org from host 10.{i % 250}.7.{i % 99} today")
        texts.append(f"On 2024-{i % 12 + 1:02}-{i % 28 + 1:02} 1{i % 10} we counted {i * 7919} items at {i % 24}:15, meet me (at) noon")
    disguised = ["Please call 1 459 555 9246 today", "or write to jo.doe [at] mail.example.org, today", "from host 10,20,7,31 today"]
    docs = spark.createDataFrame(list(enumerate(disguised + texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact_personal_data(docs).collect()}
    assert [clean[i] for i in range(3)] == ["Please call <PHONE> today", "or write to <EMAIL>, today", "from host <IP> today"]
    assert all(clean[i + 3] == t for i, t in enumerate(texts) if i % 2)


def test_measures_and_host_verdicts(spark, odd_docs, no_docs):
    text = "a b c a b c\nx #1\n\nx #1\né <é>".encode()
    assert host_rules.measure(text) == (12, 16, 4, 1, 6)
    assert host_rules.measure(None) == (0, 0, 0, 0, 0)
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 2 else "bad", "https://Good.org/x" if i % 2 else "http://bad.org/y") for i in range(200)]
    rows += [(500, good, "http://bad.org"), (501, good, "new.org"), (502, good, None)]
    found = {r.doc_id: r for r in host_rules.judge_by_host(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[1].kept and found[501].kept and found[502].kept and found[502].host_rate is None
    assert not found[500].base_failed and not found[500].kept and found[500].host_rate > 0.9
    assert host_rules.judge_by_host(odd_docs).count() == len(ODD_TEXTS) and not host_rules.judge_by_host(no_docs).collect()


def test_licences_are_found_by_likeness(spark, odd_docs, no_docs):
    texts = [
        (1, "Some text.\nReleased under the MIT license\nmore"),
        (2, "licensed under CC BY 4.0"),
        (3, "This work is licensed under the GNU General Public License, version 3."),
        (4, "\n".join(licences.TEMPLATES["Apache-2.0"][1].split("; "))),
        (5, "We talked about a license."),
    ]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [found[i].licence for i in range(1, 6)] == ["MIT", "CC-BY-4.0", "GPL-3.0", "Apache-2.0", None]
    assert found[1].dice == 1.0 and found[5].licences == []
    index = licences.TemplateIndex(licences.TEMPLATES, 0.8)
    for _, _, own in index.entries:  # pruning by size loses no template
        words = " ".join(["extra", *(f"{a} {b}" for a, b in sorted(own)[: len(own) - 1])])
        pairs = licences.bigrams(words)
        every = [2 * len(pairs & o) / (len(pairs) + n) for n, _, o in index.entries]
        assert (index.best(words) or (0,))[0] == max([x for x in every if x >= 0.8], default=0)
    assert licences.scan_licences(odd_docs).where("licence is null").count() == len(ODD_TEXTS)
    assert not licences.scan_licences(no_docs).collect()


def test_usual_notices_get_their_own_names():
    index = licences.TemplateIndex(licences.TEMPLATES, 0.8)
    gnu = "free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    around = "Some words come first. {} Other words follow, and then there is more to read."
    texts = {
        "This project is released under the MIT License.": "MIT",
        "This program is " + gnu.format("General Public License", "2"): "GPL-2.0",
        "This program is " + gnu.format("Affero General Public License", "3"): "AGPL-3.0",
        "This library is " + gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        licences.BSD_START + licences.BSD_END: "BSD-2-Clause",
        licences.BSD_START + licences.BSD_THIRD + licences.BSD_END: "BSD-3-Clause",
        licences.TEMPLATES["GPL-2.0"][-1]: "GPL-2.0",
        licences.TEMPLATES["LGPL-3.0"][-1]: "LGPL-3.0",
    }
    for text, name in texts.items():
        assert {n for _, n in index.statements(text)} == {n for _, n in index.statements(around.format(text))} == {name}


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_are_those_of_plain_counts(spark, odd_docs, no_docs, monkeypatch, order):
    monkeypatch.setattr(ngram_score, "BLOCK_WORDS", 40)
    rng = random.Random(order)
    texts = ODD_TEXTS + [(100 + i, " ".join(rng.choices("a B b c same words".split(), k=rng.randint(0, 30)))) for i in range(60)]
    words = [(t or "").encode().lower().split() for _, t in texts]
    grams = [Counter(tuple(w[i : i + k]) for k in range(1, order + 1) for i in range(len(w) - k + 1)) for w in words]
    total, size = sum(grams, Counter()), sum(map(len, words))
    want = Counter()
    for (doc, _), w, own in zip(texts, words, grams):
        score = 0.0
        for i in range(len(w)):
            backed = 1.0
            for k in range(min(order, i + 1), 0, -1):
                gram = tuple(w[i - k + 1 : i + 1])
                seen = total[gram] - own[gram]
                if k == 1:
                    score += math.log(backed * max(0.5, seen) / max(1, size - len(w)))
                elif seen:
                    score += math.log(backed * seen / (total[gram[:-1]] - own[gram[:-1]]))
                    break
                backed *= 0.4
        want[(doc, len(w), round(score, 3))] += 1
    extra = spark.createDataFrame(texts[len(ODD_TEXTS) :], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text", "score").unionByName(extra, allowMissingColumns=True)
    found = ngram_score.score_documents(docs, order).collect()
    assert Counter((r.doc_id, r.n_words, round(r.log_score, 3)) for r in found) == want
    assert all(r.mean_log_score is None if not r.n_words else r.mean_log_score == r.log_score / r.n_words for r in found)
    assert not ngram_score.score_documents(no_docs, order).collect()


def test_languages_of_held_out_texts(spark, data_dir, odd_docs, no_docs):
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language_model(docs.where(~held_out), F.col("doc_id"), texts=400)
    found = language.identify_language(docs.where(held_out), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = {r.doc_id: r for r in language.identify_language(odd_docs, model).collect()}
    assert odd[1].lang_pred == odd[2].lang_pred == "und" and odd[1].score == 0 and odd[6].lang_pred in model.languages
    assert language.fit_language_model(no_docs, F.col("doc_id")) is None
    assert {r.lang_pred for r in language.identify_language(odd_docs, None).collect()} == {"und"}


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    canonical = '<html><LINK href="{}" rel=canonical></html>'
    pages = [
        (1, "http://bad.com/x", None),
        (2, "https://copy.org/a?utm_source=z#top", canonical.format("http://bad.com/x")),
        (3, "http://www.copy.org/a/", None),
        (4, "https://fine.org/b", canonical.format("http://bad.com/x")),
        (5, "http://other.org/c", '<meta http-equiv="refresh" content="0; url=https://mixed.org/1">'),
        (6, "https://mixed.org/1", canonical.format("https://bad.com/2")),
        (7, "https://mixed.org/1", canonical.format("https://fine.org/d")),
        (8, None, "x"),
        (9, "no scheme", None),
        (10, "HTTP://Sub.BAD.com/ok/1", ""),
        (10, "HTTP://Sub.BAD.com/ok/1", ""),
    ]
    rules = [("bad.com/", "block"), ("fine.org/", "allow"), ("bad.com/ok/", "allow"), (None, "block")]
    table = spark.createDataFrame([(*p, "own") for p in pages], "page_id long, url string, html string, rule string")
    found = url_filter.judge_urls(table, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    want = {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "allow", 10: "allow"}
    assert len(found) == len(pages) and {r.page_id: r.verdict for r in found} == want
    # Without the allowed page in the group, the block reaches every alias.
    fewer = table.where("page_id not in (4, 7)")
    spread = {r.page_id: r for r in url_filter.judge_urls(fewer, spark.createDataFrame(rules, "rule string, verdict string")).collect()}
    assert [spread[i].verdict for i in (1, 2, 3, 5, 6)] == ["block"] * 5 and spread[2].rule is None
    assert (spread[10].host, spread[10].path, spread[10].rule) == ("sub.bad.com", "/ok/1", "bad.com/ok/")
    assert not url_filter.judge_urls(table.where("false"), spark.createDataFrame(rules, "rule string, verdict string")).collect()


def test_links_without_scheme_host_or_folder(spark):
    named = {"//bad.com/x": "block", "/y": "block", "z": "block", "./z": "block", "mailto:a@bad.com": "allow", "#top": "allow"}
    pages = [(i, f"http://site{i}.org/a/b", f'<link rel="canonical" href="{link}">', "own") for i, link in enumerate(named)]
    rules = [("bad.com/", "block"), ("site1.org/y", "block"), ("site2.org/a/z", "block"), ("site3.org/a/z", "block"), ("site5.org/top", "block")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, blocked string")
    found = url_filter.judge_urls(table, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert [r.verdict for r in sorted(found)] == list(named.values()) and {r.blocked for r in found} == {"own"}
