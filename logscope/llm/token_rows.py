"""Token-id output: rows of packed ids for a training loader."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from logscope.llm.encode import few_texts, id_type, word_encoder

#: Tokens that a task packs together; more go to the next block.
BLOCK_TOKENS = 4_000_000


class RoomTree:
    """Which amounts of free room exist, as a segment tree over 1..capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        at = self.leaves + room
        while at:
            self.counts[at] += n
            at >>= 1

    def least(self, needed: int) -> int | None:
        """The smallest free room of at least ``needed``."""
        at, counts = self.leaves + needed, self.counts
        if counts[at]:
            return needed
        while at > 1:
            if not at & 1 and counts[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if counts[2 * at] else 2 * at + 1
                return at - self.leaves
            at >>= 1
        return None


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers: longest item first, each into the row with the least room that holds it."""
    tree, open_rows, rows = RoomTree(capacity), defaultdict(list), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.least(lengths[item])
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
        rows[row].append(item)
        if room > lengths[item]:
            open_rows[room - lengths[item]].append(row)
            tree.add(room - lengths[item], 1)
    return rows


def packed_rows(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents as packed rows of at most ``capacity`` token ids.

    Each document's ids end with id 0. Longer documents are cut into full pieces
    and a rest, so nothing is lost. Per row: ``doc_ids`` and ``piece_starts`` (the
    document and first token of every segment), ``segment_ends`` (cumulative
    lengths, from 0), ``input_ids`` and ``position_ids`` (little-endian unsigned
    integers as ``id_type`` gives for the vocabulary and the capacity; positions
    restart at every segment). NULL and empty texts give one token. Tasks pack
    their own input in blocks, without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size = word_encoder(tokenizer), [], 0
        for batch in few_texts(batches):
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += bytes(4)
                held += [(doc, c // 4, ids[c : c + 4 * capacity]) for c in range(0, len(ids), 4 * capacity)]
                size += len(ids) // 4
                if size >= BLOCK_TOKENS:
                    yield from matrix(held, id_type(encoder.size))
                    held, size = [], 0
        yield from matrix(held, id_type(encoder.size))

    def matrix(pieces: list[tuple], ids_as: np.dtype) -> Iterator[pa.RecordBatch]:
        rows = best_fit_decreasing([len(ids) // 4 for _, _, ids in pieces], capacity)
        counter = np.arange(capacity, dtype=id_type(capacity))
        for at in range(0, len(rows), 512):
            own = [[pieces[i] for i in row] for row in rows[at : at + 512]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([[doc for doc, _, _ in row] for row in own], pa.list_(kind)),
                    pa.array([[start for _, start, _ in row] for row in own], pa.list_(pa.int64())),
                    pa.array([np.cumsum([0, *(len(ids) // 4 for _, _, ids in row)]) for row in own], pa.list_(pa.int32())),
                    pa.array([np.frombuffer(b"".join([ids for _, _, ids in row]), "<u4").astype(ids_as).tobytes() for row in own], pa.binary()),
                    pa.array([b"".join([counter[: len(ids) // 4].tobytes() for _, _, ids in row]) for row in own], pa.binary()),
                ],
                ["doc_ids", "piece_starts", "segment_ends", "input_ids", "position_ids"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = to_arrow_type(source.schema["id"].dataType)
    return source.mapInArrow(
        run,
        f"doc_ids array<{source.schema['id'].dataType.simpleString()}>, piece_starts array<long>, "
        "segment_ends array<int>, input_ids binary, position_ids binary",
    )
