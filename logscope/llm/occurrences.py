"""Relations of phrase occurrences, kept in blocks of whole documents.

A block's ``rows`` give for each position of its text the number of the phrase that
begins there, or 0. Phrases that follow each other at once are merged into longer
ones, and counted over all blocks by a shuffle that holds each phrase once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from logscope.llm.store import stored

#: Words per block, about.
BLOCK_WORDS = 2_000_000
#: Bits for the blocks of one task.
TASK_BLOCKS = 11
#: Phrases that a task passes on at a time.
SENT_ROWS = 50_000
#: Shares of all phrases that are counted one after the other.
SHARES = 4


def packed(rows: np.ndarray) -> bytes:
    """Non-negative integers, compressed, as relations of longer phrases are mostly zeros.

    The first byte tells the bytes per number, the next eight the length before compression.
    """
    kind = np.min_scalar_type(rows.max(initial=0))
    plain = rows.astype(kind).tobytes()
    return bytes([kind.itemsize]) + len(plain).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    plain = pa.decompress(data[9:], int.from_bytes(data[1:9], "little"), "zstd", asbytes=True)
    return np.frombuffer(plain, f"u{data[0]}").astype(np.int64)


def adjacent(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge a relation with itself at the next position.

    Returns the positions where a phrase follows another at once, and both phrases' numbers as one key.
    """
    at = np.flatnonzero((rows[:-1] > 0) & (rows[1:] > 0))
    return at, (rows[at] << 32) | rows[at + 1]


def longer_phrases(relation: DataFrame, share: int = 0, shares: int = 1) -> DataFrame:
    """Per block of ``relation(block, grams, rows)`` its distinct phrases of one word more.

    ``place`` holds the block and the position where the phrase first begins in it; ``one`` and
    ``other`` are the phrases that it begins and ends with. ``one`` decides which share it is in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nth, block in enumerate(batch.column(0).to_pylist()):
                grams = batch.column(1)[nth].values.to_numpy()
                # The multiplier spreads names that are close to each other.
                asked = (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(shares) == share
                at, keys = adjacent(unpacked(batch.column(2)[nth].as_py()))
                own = asked[(keys >> 32) - 1]
                keys, first, found = np.unique(keys[own], return_index=True, return_counts=True)
                columns = [(block << 32) + at[own][first], grams[(keys >> 32) - 1], grams[(keys & 0xFFFFFFFF) - 1], found]
                found = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "one", "other", "n"])
                for start in range(0, len(keys), SENT_ROWS):
                    yield found.slice(start, SENT_ROWS)

    return relation.select("block", "grams", "rows").mapInArrow(run, "place long, one long, other long, n long")


def frequent(phrases: DataFrame, keys: list[str], least: int) -> DataFrame:
    """The rows of ``phrases`` whose ``keys`` occur ``least`` times over all blocks.

    ``gram``, the phrase's name, is the first block and number that it has anywhere; ``total`` its occurrences.
    """
    same = Window.partitionBy(*keys)
    counted = phrases.withColumn("total", F.sum("n").over(same)).withColumn("gram", F.min("place").over(same))
    return counted.where(F.col("total") >= least).drop("n")


def named_once(found: DataFrame, *keys: str) -> DataFrame:
    """``found`` with ``total`` and its ``keys`` only where ``gram`` is the phrase's own place, as one row names a phrase for all."""
    return found.select("place", "gram", *[F.when(F.col("gram") == F.col("place"), F.col(key)).alias(key) for key in ("total", *keys)])


def frequent_longer(relation: DataFrame, least: int, label: str, *keys: str) -> DataFrame:
    """The frequent phrases of one word more than those of ``relation``, stored as ``label`` with ``keys`` named once.

    They are counted in shares, so that only one share's shuffle files take disk at a time.
    """
    shares = (frequent(longer_phrases(relation, share, SHARES), ["one", "other"], least) for share in range(SHARES))
    return reduce(DataFrame.union, [stored(named_once(found, *keys), label) for found in shares])


def by_block(found: DataFrame, *columns: str) -> GroupedData:
    """``columns`` of the phrases that ``frequent`` found, with their number, grouped by block."""
    place = F.col("place")
    return found.select(F.shiftright(place, 32).alias("block"), place.bitwiseAND(0xFFFFFFFF).alias("code"), *columns).groupBy("block")


def kept_rows(relation: DataFrame, found: DataFrame, words: bool) -> DataFrame:
    """The relation of the phrases in ``found(place, gram)``, made from that of their parts.

    With ``words`` the phrases are the single words that ``relation`` itself holds.
    """

    def keep(old: pa.Table, new: pa.Table) -> pa.Table:
        if not old.num_rows or not new.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "grams": pa.array([], pa.list_(pa.int64())), "rows": pa.array([], pa.binary())})
        # Numbers follow the phrases' order in the block, so that they can be found again.
        rows, new = unpacked(old["rows"][0].as_py()), new.sort_by("code")
        number = np.zeros(max(len(rows), rows.max(initial=0) + 1), np.int64)
        number[new["code"].to_numpy()] = np.arange(1, new.num_rows + 1)
        if words:
            result = number[rows]
        else:
            at, keys = adjacent(rows)
            _, first, code = np.unique(keys, return_index=True, return_inverse=True)
            result = np.zeros(len(rows), np.int64)
            result[at] = number[at[first]][code]
        grams = pa.array([new["gram"].to_numpy()], pa.list_(pa.int64()))
        return pa.table({"block": old["block"], "grams": grams, "rows": pa.array([packed(result)], pa.binary())})

    return relation.select("block", "rows").groupBy("block").cogroup(by_block(found, "gram")).applyInArrow(keep, "block long, grams array<long>, rows binary")
