"""SimHash groups, components, token encoding and both kinds of packing, against plain versions."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from logscope.llm import components, encode, packing, simhash, token_rows
from tests.llm.conftest import ODD_TEXTS


def _roots(n: int, edges) -> list[int]:
    parent = list(range(n))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in edges:
        parent[max(find(a), find(b))] = min(find(a), find(b))
    return [find(i) for i in range(n)]


def test_components_of_chains_hubs_and_noise(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 120)] + [(7, 7), (3, 2), (3, 2)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    found = components.connected_components(spark.createDataFrame([*edges, (None, 1)], "src long, dst long")).collect()
    want = _roots(400, edges)
    assert {r.node: r.component for r in found} == {i: want[i] for a, b in edges if a != b for i in (a, b)}
    assert not components.connected_components(spark.createDataFrame([], "src long, dst long")).collect()


def test_fingerprint_counts_bits_of_all_shingles():
    words = [f"w{i % 40}" for i in range(700)]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(698)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" \n".join(words).upper().encode(), 3) == want
    assert simhash.fingerprint(b"A b", 3) == xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \t", 3) == 0


def test_fingerprints_within_the_distance_are_connected(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(300):
        near = rng.choice(values)
        for b in rng.sample(range(64), rng.randint(1, 5)):
            near ^= 1 << b
        values.append(near)
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for distance in (2, 3):
        close = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= distance]
        table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
        at = {v: i for i, v in enumerate(signed)}
        found = [(at[r.src], at[r.dst]) for r in simhash.linked_fingerprints(table, distance).collect()]
        assert _roots(len(values), found) == _roots(len(values), close)


def test_odd_documents_are_grouped(spark, odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == len(ODD_TEXTS)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[7] == groups[8] == 7
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "5", "6", "7", "None"]
    assert not simhash.near_duplicates(no_docs).collect()


def test_word_ids_are_the_tokenizers_own(tokenizer):
    own, texts = encode.WordEncoder(tokenizer), [t for _, t in ODD_TEXTS] + ["É a ́ İ ﬁ \x00\x1f x\x1cy", "it's 12³ we'll"]
    want = [Tokenizer.from_file(tokenizer).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(texts)] == want


def test_case_and_closing_signs_make_no_new_words(tokenizer):
    own, full = encode.WordEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    text = "Words, words. WORDS! words"
    assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == full.encode(text, add_special_tokens=False).ids
    assert own.known.keys() == {"words", ",", ".", "!"}
    # Signs that follow another sign belong to its piece, special tokens only count in their own case.
    for text in ("a... b '. _. 1. ½, x!? \x1c. \n. y.\nz", "<|endoftext|>. A. <|ENDOFTEXT|>.", "<|ENDOFTEXT|> 's. a'so. we'll, it's; O'T"):
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == full.encode(text, add_special_tokens=False).ids


def test_plans_fill_sequences_without_gaps():
    rng = random.Random(1)
    for capacity in (5, 30, 2048):
        lengths = [min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(2000)]
        sequences = defaultdict(list)
        for run in packing.plan_sequences(Counter(lengths), capacity):
            for i in range(run.count):
                sequences[run.sequence + i // run.each].append((run.offset + i % run.each * run.length, run.length))
        for pieces in sequences.values():
            pieces.sort()
            assert [at for at, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)]).tolist()[:-1]
            assert sum(n for _, n in pieces) <= capacity
        assert Counter(n for pieces in sequences.values() for _, n in pieces) == Counter(lengths)
        assert len(sequences) <= 1.02 * sum(lengths) / capacity + 1


def test_odd_documents_are_packed_whole(spark, odd_docs, no_docs, tokenizer):
    full = Tokenizer.from_file(tokenizer)
    want = Counter((i, *(full.encode(t or "", add_special_tokens=False).ids + [0])) for i, t in ODD_TEXTS)
    placed = packing.pack_documents(odd_docs, tokenizer, 64).collect()
    for doc in want:
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in placed if r.doc_id == doc[0]})
        ids = doc[1:]
        assert pieces == [
            (k, c, len(ids[c : c + 64]), zlib.crc32(np.array(ids[c : c + 64], "<u4").tobytes()))
            for k, c in enumerate(range(0, len(ids), 64))
        ]
        tokens = {r.piece: np.frombuffer(r.ids, "<u2").tolist() for r in placed if r.doc_id == doc[0]}
        assert [i for piece in sorted(tokens) for i in tokens[piece]] == list(ids)
    assert len({(r.sequence_id, r.offset) for r in placed}) == len(placed)
    rows = token_rows.packed_rows(odd_docs, tokenizer, 64).collect()
    parts = defaultdict(list)
    for r in rows:
        ids, places = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u1")
        assert len(ids) == len(places) == r.segment_ends[-1] <= 64
        for doc, start, a, b in zip(r.doc_ids, r.piece_starts, r.segment_ends, r.segment_ends[1:]):
            parts[doc].append((start, ids[a:b].tolist()))
            assert places[a:b].tolist() == list(range(b - a))
    repeated = parts.pop(8)
    assert sorted(repeated)[::2] == sorted(repeated)[1::2]
    assert all((doc, *(x for _, p in sorted(pieces) for x in p)) in want for doc, pieces in parts.items())
    assert not packing.pack_documents(no_docs, tokenizer).collect() and not token_rows.packed_rows(no_docs, tokenizer).collect()
