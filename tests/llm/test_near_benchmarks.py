"""Changed copies of benchmark passages. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from logscope.llm import decontaminate as d


def plain_near_items(docs, items):
    """The same rule by trying every document, item and range of shifts."""
    places = {doc: {} for doc, _ in docs}
    counts = Counter(word for _, text in docs for word in text.split())
    for doc, text in docs:
        for at, word in enumerate(text.split()):
            places[doc].setdefault(word, []).append(at)
    near = {doc: set() for doc, _ in docs}
    for item, text in items:
        rarest = sorted((counts[w], at, w) for at, w in enumerate(text.split()) if counts[w])[: d.NEAR_WORDS]
        for doc, own in places.items():
            ranges = {}
            for _, at, word in rarest:
                for position in own.get(word, []):
                    reach = (position - at) // d.NEAR_SLACK
                    for r in (reach, reach - 1):
                        ranges.setdefault(r, set()).add(at)
            if any(len(found) >= d.NEAR_FOUND for found in ranges.values()):
                near[doc].add(str(item))
    return near


def changed(words, rng):
    """One word in ten replaced, left out or added."""
    result = []
    for at, word in enumerate(words):
        new = f"new{rng.randint(0, 99)}"
        result += rng.choice([[new], [], [word, new]]) if at % 10 == 5 else [word]
    return result


def test_changed_passages_are_near(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = {i: rng.choices(words, k=rng.randint(15, 60)) for i in range(30)}
    docs = []
    for doc in range(120):
        own = rng.choices(words, k=rng.randint(0, 80))
        if doc < 60:
            at = rng.randint(0, len(own))
            own[at:at] = changed(texts[doc % 30], rng)
        docs.append((doc, " ".join(own)))
    items = [(i, " ".join(t)) for i, t in texts.items()] + [(99, "w1 w2 w3"), (98, None)]
    found = d.benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    near = {r.doc_id: set(r.near_items) for r in found}
    assert near == plain_near_items(docs, items[:-1])
    assert sum(str(doc % 30) in near[doc] for doc in range(60)) >= 57
    assert sum(map(len, near.values())) <= 62  # and next to nothing else
