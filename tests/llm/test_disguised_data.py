"""How much disguised personal data the model finds. All names, numbers and texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from logscope.llm import pii

WORDS = "the report lists every step of that long trip and what each of them paid for it before noon".split()


def _figures(rng: random.Random, *sizes: int) -> list[str]:
    return ["".join(rng.choices("0123456789", k=size)) for size in sizes]


def _card(rng: random.Random) -> str:
    while True:
        digits = "4" + _figures(rng, 15)[0]
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        if sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0:
            return digits


def _address(rng: random.Random) -> list[str]:
    return [str(rng.randint(20, 250)) for _ in range(4)]


PLAIN = {
    "email": lambda rng: f"{rng.choice(WORDS)}.{rng.randint(1, 99)}@mail.example.com",
    "ip": lambda rng: ".".join(_address(rng)),
    "card": _card,
    "phone": lambda rng: "+1 ({}) {}-{}".format(*_figures(rng, 3, 3, 4)),
}
DISGUISED = {
    "email": lambda rng: f"{rng.choice(['k_meier', 'Info', 'jo'])}{rng.choice(['(at)', ' [at] '])}post.example.org",
    "ip": lambda rng: rng.choice(":,").join(_address(rng)),
    "card": lambda rng: re.sub("(....)(?=.)", r"\1.", _card(rng)),
    "phone": lambda rng: rng.choice(["1 ({}) {}-{}", "({}) {}-{}", "{}.{}.{}"]).format(*_figures(rng, 3, 3, 4)),
}
HARMLESS = {
    "date": lambda rng: "2024-0{}-1{} 1{}:30".format(*_figures(rng, 1, 1, 1)),
    "amount": lambda rng: "{}.{}.{}".format(*_figures(rng, 3, 3, 3)),
    "order": lambda rng: "3{}".format(*_figures(rng, 9)),
    "list": lambda rng: "{},{},{},{}".format(*_figures(rng, 1, 1, 1, 1)),
    "meeting": lambda rng: "meet (at) noon",
}


def test_disguises_are_found_and_look_alikes_stay(spark):
    rng = random.Random(11)
    docs, places = [], {}
    kinds = [(PLAIN, k) for k in PLAIN for _ in range(60)]
    kinds += [(DISGUISED, k) for k in DISGUISED for _ in range(40)] + [(HARMLESS, k) for k in HARMLESS for _ in range(20)]
    for doc, (forms, kind) in enumerate(kinds):
        before, after = (" ".join(rng.choices(WORDS, k=rng.randint(3, 40))) for _ in range(2))
        value = forms[kind](rng)
        docs.append((doc, f"{before} {value} {after}"))
        places[doc] = (forms is HARMLESS, kind, len(before) + 1, len(before) + 1 + len(value))
    found = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    caught, planted = Counter(), Counter()
    for doc, (harmless, kind, start, end) in places.items():
        planted[kind] += 1
        caught[kind] += any(s.start < end and s.end > start for s in found[doc])
        assert all(s.start < end and s.end > start for s in found[doc])
    assert all(caught[kind] >= 0.9 * planted[kind] for kind in DISGUISED), caught
    assert not any(caught[kind] for kind in HARMLESS), caught


def test_a_rare_kind_is_learned_among_many_others(spark):
    """A few dozen addresses among 12,000 mails still teach what a disguised address looks like."""
    rng = random.Random(5)
    lines = [f"host {'.'.join(_address(rng))} is {rng.choice(WORDS)} again" for _ in range(60)]
    spans = pii.proposed_spans(spark.createDataFrame(list(enumerate(lines)), "doc long, text string")).where("valid and kind = 'ip'")
    place = F.pmod(F.xxhash64("match", "before", "after"), F.lit(1_000_000))
    # Those with the lowest hashes are left out, as a draw by hash would take them first.
    rare = [lines[r.doc] for r in spans.where(place > 130_000).select("doc").collect()]
    mails = [f"please write to {rng.choice(WORDS)}{i}@mail.example.com {rng.choice(WORDS)}" for i in range(12_000)]
    hidden = [f"host {':'.join(_address(rng))} is {rng.choice(WORDS)} again" for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(hidden + rare + mails)), "doc_id long, text string")
    found = pii.find_personal_data(docs).where("doc_id < 20 and exists(spans, s -> s.kind = 'ip')")
    assert found.count() >= 18
