"""Near-duplicate detection with SimHash fingerprints.

Fingerprints that differ in few bits are found by meeting in the middle: each
fingerprint emits the variants within half the allowed distance, and two linked
fingerprints share at least one variant.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logscope.llm.components import connected_components
from logscope.llm.store import stored

#: Seed of the shingle hash.
SEED = 42
#: Variants that one task sorts at a time.
BUCKET_VARIANTS = 1_000_000
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the ``shingle``-word shingles of a UTF-8 text, repeats included.

    Words are separated by ASCII white space, A-Z is lower-cased. A shorter text
    is one shingle; a text without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
    return majority_bits(hashes)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``.

    Bit ``b`` of all eight bytes is counted at once, in blocks of 255 so that no
    byte lane overflows.
    """
    result = 0
    edges = np.arange(0, len(hashes), 255)
    for b in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(b)) & LANES, edges)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            result |= 1 << (8 * int(byte) + b)
    return result


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` per row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long")


def variant_masks(distance: int) -> tuple[np.ndarray, int]:
    """Bit masks to flip, and how many of them every fingerprint uses.

    All fingerprints flip up to ``distance // 2`` bits. For an odd distance, those
    with an odd number of set bits also flip one bit more, within one 32-bit half:
    two fingerprints at an odd distance differ in parity, and of an odd number of
    differing bits more than half lie in one half of the word.
    """
    reach = distance // 2
    near = [sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(64), n)]
    far = []
    if distance % 2:
        far = [sum(1 << b for b in bits) for half in (0, 32) for bits in combinations(range(half, half + 32), reach + 1)]
    return np.array(near + far, np.uint64), len(near)


def linked_fingerprints(values: DataFrame, distance: int) -> DataFrame:
    """Edges ``(src, dst)`` that connect all distinct ``values(fingerprint)`` within ``distance`` bits.

    The edges give the same components as all linked pairs: those that share a
    variant are tied to one of them rather than to each other.
    """
    masks, near = variant_masks(distance)
    buckets = 1 + values.count() * (near + len(masks)) // 2 // BUCKET_VARIANTS
    # Few bytes of fingerprints make many variants, so a task gets no more than it would sort.
    values = values.select("fingerprint").repartition(buckets, "fingerprint")
    block = max(1, BUCKET_VARIANTS // len(masks))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            everything = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(everything), block):
                own = everything[at : at + block]
                odd = own[np.bitwise_count(own) % 2 == 1]
                variants = np.concatenate([(own[:, None] ^ masks[:near]).ravel(), (odd[:, None] ^ masks[near:]).ravel()])
                flips = np.concatenate([np.tile(np.arange(near), len(own)), np.tile(np.arange(near, len(masks)), len(odd))])
                spread = (variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                bucket = (spread % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                variants, flips = variants[order], flips[order].astype(np.uint32 if len(masks) > 65536 else np.uint16)
                used = [i for i in range(buckets) if ends[i] < ends[i + 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used, pa.int32()),
                        pa.array([variants[ends[i] : ends[i + 1]].tobytes() for i in used], pa.binary()),
                        pa.array([flips[ends[i] : ends[i + 1]].tobytes() for i in used], pa.binary()),
                    ],
                    ["bucket", "variants", "flips"],
                )

    def meet(table: pa.Table) -> pa.Table:
        variants = np.frombuffer(b"".join(table["variants"].to_pylist()), np.uint64)
        flips = np.frombuffer(b"".join(table["flips"].to_pylist()), np.uint32 if len(masks) > 65536 else np.uint16)
        order = np.argsort(variants)
        variants, flips = variants[order], flips[order]
        same = variants[1:] == variants[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False)
        variants, flips = variants[shared], flips[shared]
        src = dst = np.empty(0, np.uint64)
        if len(variants):
            own = variants ^ masks[flips]
            starts = np.flatnonzero(np.insert(variants[1:] != variants[:-1], 0, True))
            # Only a fingerprint that flipped the smaller number of bits is within the distance of all others here.
            hubs = np.where(flips < near, np.arange(len(flips)), len(flips))
            hub = np.repeat(np.minimum.reduceat(hubs, starts), np.diff(np.append(starts, len(flips))))
            own, hub = own[hub < len(flips)], own[hub[hub < len(flips)]]
            close = (own != hub) & (np.bitwise_count(own ^ hub) <= distance)
            pairs = np.unique(np.stack([own[close], hub[close]], axis=1), axis=0)
            src, dst = pairs[:, 0].copy(), pairs[:, 1].copy()
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    variants = values.mapInArrow(emit, "bucket int, variants binary, flips binary")
    return variants.groupBy("bucket").applyInArrow(meet, "src long, dst long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Two texts are linked when their fingerprints differ in at most ``distance``
    bits; the component is everything reachable over links, named by its smallest
    id. Repeated rows stay repeated. NULL and empty texts have fingerprint zero,
    linked like any other. A row without an id gets the component of its
    fingerprint, or NULL if no row of the component has an id.
    """
    each = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    values = stored(each.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-values")
    groups = connected_components(linked_fingerprints(values, distance))
    placed = values.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    names = placed.groupBy(F.col("root").alias("named")).agg(F.min("first_id").alias("component_id"))
    labels = placed.join(names, F.col("root") == F.col("named")).select(
        F.col("fingerprint").alias("value"), "component_id"
    )
    return each.join(labels, F.col("fingerprint") == F.col("value"), "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by id and text together. Of those that repeat both one stays;
    rows without an id stay only where their group has none with one.
    """
    text_hash = F.xxhash64(id_col, text_col)
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), text_hash.alias("row"))
    groups = near_duplicates(docs.select(row.alias("row"), F.col(text_col).alias("text")), shingle, distance, "row", "text")
    groups = stored(groups.select(F.col("row.row").alias("__row"), (F.col("row") == F.col("component_id")).alias("first")), "near-duplicates")
    others = groups.where("not first").select("__row").distinct()
    repeated = groups.where("first").groupBy("__row").count().where("count > 1").select("__row")
    # Copies grow with the documents, so both sides are shuffled whatever their size today.
    others, repeated = stored(others, "copies").hint("merge"), stored(repeated, "repeated-rows")
    left = docs.withColumn("__row", text_hash).join(others, "__row", "left_anti")
    once = left.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
    return left.join(repeated, "__row", "left_anti").union(once).select(*docs.columns)
