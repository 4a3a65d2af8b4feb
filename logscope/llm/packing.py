"""Packing documents into training sequences of fixed length.

Only the table of document lengths, at most one row per length, is packed on
the driver; the result is a short list of runs of equal sequences. Documents
then find their places in parallel by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.encode import few_texts, id_type, word_encoder
from logscope.llm.store import stored

#: Pieces of one length that are ranked together, about.
RANKED_PIECES = 500


@dataclass(frozen=True)
class Run:
    """``count`` pieces of one length, ``each`` of them side by side per sequence, from ``sequence`` on."""

    length: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Place ``counts`` (length: number of pieces) in as few sequences as large-item matching finds.

    Of pieces longer than a third of the capacity at most two share a sequence:
    from the longest down, each is matched with the longest that still fits.
    Shorter pieces, longest first, go to the sequence with the least room that
    holds them. Ties need no rule, as pieces of equal length are interchangeable.
    """
    left = {length: n for length, n in counts.items() if n}
    runs: list[Run] = []
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
    free: list[int] = []
    used = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not rooms[room]:
                insort(free, room)
            rooms[room].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        others = bisect_left(large, capacity - length + 1)
        partner = large[others - 1] if others else None
        if partner == length and left[length] == 1:
            partner = large[others - 2] if others > 1 else None
        if partner is None:
            n = left[length]
            runs.append(Run(length, n, 1, used, 0))
            leave(capacity - length, used, n)
        elif partner == length:
            n = left[length] // 2
            runs.append(Run(length, 2 * n, 2, used, 0))
            leave(capacity - 2 * length, used, n)
        else:
            n = min(left[length], left[partner])
            runs += [Run(length, n, 1, used, 0), Run(partner, n, 1, used, length)]
            leave(capacity - length - partner, used, n)
        used += n
        for taken in {length, partner} - {None}:
            left[taken] -= 2 * n if partner == length else n
            if not left[taken]:
                large.remove(taken)

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(free, length)
            if at == len(free):
                n = -(-left[length] // (capacity // length))
                leave(capacity, used, n)
                used += n
                continue
            room = free[at]
            first, n = rooms[room].pop()
            if not rooms[room]:
                free.pop(at)
            each = min(room // length, left[length])
            full = min(n, left[length] // each)
            runs.append(Run(length, full * each, each, first, capacity - room))
            leave(room - each * length, first, full)
            leave(room, first + full, n - full)
            left[length] -= full * each
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids plus a closing id 0, cut only where it exceeds ``capacity``.

    Returns per piece the id, ``piece``, ``start`` (tokens before it), ``length``,
    ``ids_crc32`` of its little-endian unsigned 32-bit ids, and the ``ids`` themselves
    (little-endian unsigned integers as ``id_type`` gives for the vocabulary).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        ids_as = id_type(encoder.size)
        for batch in few_texts(batches):
            rows: list[tuple] = []
            for at, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids += bytes(4)
                cuts = range(0, len(ids), 4 * capacity)
                parts = [ids[c : c + 4 * capacity] for c in cuts] if len(cuts) > 1 else [ids]
                rows += [(at, k, k * capacity, len(p) // 4, zlib.crc32(p), np.frombuffer(p, "<u4").astype(ids_as).tobytes()) for k, p in enumerate(parts)]
            at, piece, start, length, crc, tokens = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                    pa.array(tokens, pa.binary()),
                ],
                ["id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``pieces`` with ``rank``, from 0 and without gaps among pieces of equal length.

    Each length is split by hash into groups of about ``RANKED_PIECES``; the
    sizes of the groups before give where a group's ranks begin. ``counts`` has the
    number of pieces by length.
    """
    columns = ["id", "piece", "start", "ids_crc32"]
    groups = [1 + counts.get(length, 0) // RANKED_PIECES for length in range(max(counts, default=0) + 1)]
    by_length = F.split(F.lit(",".join(map(str, groups))), ",").cast("array<long>")
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(*columns), F.get(by_length, F.col("length").cast("int"))))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    within = Window.partitionBy("length", "salt").orderBy(*columns)
    placed = salted.withColumn("row", F.row_number().over(within)).join(begins, ["length", "salt"])
    return placed.withColumn("rank", F.col("begin") + F.col("row") - 1).drop("salt", "row", "begin")


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    One row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` in the sequence and the token ``ids`` that stand there,
    as ``token_pieces`` gives them; offsets leave no gaps. NULL and empty texts are one
    piece of one token. Repeated rows are packed each.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, id_col, text_col), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = sorted(plan_sequences(counts, capacity), key=lambda r: (r.length, r.sequence, r.offset))
    length, count, each, sequence, offset = (
        np.array([getattr(r, name) for r in runs], np.int64) for name in ("length", "count", "each", "sequence", "offset")
    )
    total = np.cumsum(count) - count
    begin = total - total[np.searchsorted(length, length)]  # rank of a run's first piece among its length
    # One sorted key per run: ranks stay below 2**47, lengths take the bits above.
    keys = (length << 47) + begin

    @F.arrow_udf("sequence_id long, offset long")
    def place(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy(), rank.to_numpy()
        run = np.searchsorted(keys, (size << 47) + rank, side="right") - 1
        nth = rank - begin[run]
        places = [sequence[run] + nth // each[run], offset[run] + nth % each[run] * size]
        return pa.StructArray.from_arrays([pa.array(p) for p in places], ["sequence_id", "offset"])

    placed = ranked(pieces, counts).withColumn("place", place("length", "rank"))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", "ids")
