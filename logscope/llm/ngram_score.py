"""Language-model scores from the corpus's own n-gram counts.

Stupid backoff: a word's score is the share of its context's occurrences that it
follows, or a discounted score with a shorter context if it never follows it elsewhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.occurrences import SENT_ROWS, TASK_BLOCKS, by_block, frequent, packed, unpacked
from logscope.llm.store import discard, stored, temporary

DISCOUNT = 0.4
#: Words per block, about; scoring holds several numbers for each of them.
BLOCK_WORDS = 1_500_000
#: Shares of all n-grams that are counted one after the other, so that only one share's shuffle files take disk at a time.
SHARES = 4


def word_relation(docs: DataFrame) -> DataFrame:
    """The words of ``docs(id, text)`` in blocks: ``ids``, distinct ``words`` (word, code, n), and ``rows``.

    ``rows`` gives for each position the number of the word there from 1, and 0 after each document.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << TASK_BLOCKS)
        code = defaultdict(count(1).__next__)
        ids, parts, size = [], [], 0

        def block() -> pa.RecordBatch:
            rows = np.concatenate(parts)
            found = np.bincount(rows, minlength=len(code) + 1)[1:]
            words = pa.StructArray.from_arrays(
                [pa.array(code, pa.binary()), pa.array(code.values(), pa.int32()), pa.array(found, pa.int64())], ["word", "code", "n"]
            )
            names = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([next(number)], pa.int64()),
                    pa.ListArray.from_arrays([0, len(names)], names),
                    pa.ListArray.from_arrays([0, len(words)], words),
                    pa.array([packed(rows)], pa.binary()),
                ],
                ["block", "ids", "words", "rows"],
            )

        for batch in batches:
            first = 0
            for at, text in enumerate(batch.column(1).to_pylist(), 1):
                words = (text or b"").lower().split()
                parts += [np.fromiter(map(code.__getitem__, words), np.uint32, len(words)), np.zeros(1, np.uint32)]
                size += len(words)
                if size >= BLOCK_WORDS or at == batch.num_rows:
                    ids.append(batch.column(0)[first:at])
                    first = at
                if size >= BLOCK_WORDS:
                    yield block()
                    code = defaultdict(count(1).__next__)
                    ids, parts, size = [], [], 0
        if parts:
            yield block()

    return docs.mapInArrow(blocks, f"block long, ids array<{id_type}>, words array<struct<word: binary, code: int, n: long>>, rows binary")


def named_words(relation: DataFrame, found: DataFrame) -> DataFrame:
    """``relation(block, ids, rows)`` with the ``grams`` and ``totals`` of its words.

    ``found`` has them for the words that occur twice or more in all documents; others get 0 and 1.
    """

    def name(block: pa.Table, own: pa.Table) -> pa.Table:
        code = own["code"].to_numpy()
        size = int(unpacked(block["rows"][0].as_py()).max(initial=0))
        grams, totals = np.zeros(size, np.int64), np.ones(size, np.int64)
        grams[code - 1], totals[code - 1] = own["gram"].to_numpy(), own["total"].to_numpy()
        kind = pa.list_(pa.int64())
        return block.append_column("grams", pa.array([grams], kind)).append_column("totals", pa.array([totals], kind))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in relation.schema)
    return relation.groupBy("block").cogroup(by_block(found, "gram", "total")).applyInArrow(name, f"{kinds}, grams array<long>, totals array<long>")


def numbered(keys: np.ndarray) -> np.ndarray:
    """Equal ``keys`` get equal numbers, from 0 in the order in which they first appear."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def word_runs(rows: np.ndarray, grams: np.ndarray, order: int, share: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions in a block where two or more repeated words follow each other, and the number of the run there.

    A run has up to ``order`` words and ends before a word that occurs only once in all documents.
    Its first two words decide which share it is in.
    """
    names = np.append(0, grams)[rows]
    at = np.flatnonzero((names[:-1] > 0) & (names[1:] > 0))
    # The multipliers spread names that are close to each other.
    mixed = names[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + names[at + 1].astype(np.uint64)
    at = at[(mixed * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)) % np.uint64(SHARES) == share]
    code = numbered((rows[at] << 32) | rows[at + 1])
    repeated, length = np.append(np.where(names > 0, rows, 0), np.zeros(order, np.int64)), np.full(len(at), 2)
    for step in range(2, order):
        following = np.where(length == step, repeated[at + step], 0)
        length += following > 0
        code = numbered((code.astype(np.int64) << 32) | following)
    return at, code


def ngram_totals(relation: DataFrame, order: int, share: int) -> DataFrame:
    """Per block the ``totals`` over all documents of the n-grams of 2 to ``order`` words that begin its runs of one share.

    Runs are dealt by their first two words, so one shuffle serves the counts of all orders.
    """
    words = [f"word_{k}" for k in range(1, order + 1)]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nth, block in enumerate(batch.column(0).to_pylist()):
                rows, grams = unpacked(batch.column(1)[nth].as_py()), batch.column(2)[nth].values.to_numpy()
                at, code = word_runs(rows, grams, order, share)
                found = np.bincount(code)
                first = np.zeros(len(found), np.int64)
                first[code[::-1]] = at[::-1]
                names = np.append(np.append(0, grams)[rows], np.zeros(order, np.int64))
                columns = [(block << 32) + np.arange(len(found)), found, names[first]]
                for step in range(1, order):
                    columns.append(np.where(columns[-1] > 0, names[first + step], 0))
                sent = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "n", *words])
                for start in range(0, len(found), SENT_ROWS):
                    yield sent.slice(start, SENT_ROWS)

    def collect(own: pa.Table) -> pa.Table:
        code = own["code"].to_numpy()
        totals = np.zeros((order - 1, code.max() + 1), np.int64)
        for row, name in zip(totals, own.column_names[2:]):
            row[code] = own[name].to_numpy()
        return pa.table({"block": own["block"][:1], "share": pa.array([share], pa.int32()), "totals": pa.array([packed(totals.ravel())], pa.binary())})

    found = relation.select("block", "rows", "grams").mapInArrow(runs, ", ".join(f"{c} long" for c in ["place", "n", *words]))
    found = found.repartition(*words[:2]).sortWithinPartitions(*words)
    for k in range(2, order + 1):
        total = F.sum("n").over(Window.partitionBy(*words[:k]))
        found = found.withColumn(f"total_{k}", F.when(F.col(words[k - 1]) > 0, total).otherwise(0))
    repeated = found.where("total_2 > 1")
    return by_block(repeated, *[f"total_{k}" for k in range(2, order + 1)]).applyInArrow(collect, "block long, share int, totals binary")


def scores(rows: np.ndarray, totals: list[np.ndarray], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of words and the summed log score of each document in a block.

    ``totals`` has for each order and position the occurrences of the n-gram that begins there in
    all documents, which have ``words`` words; longer n-grams that occur once may have 0. A document's own
    occurrences don't count as evidence for it. A word that no other document has counts as half an occurrence.
    """
    ends = rows == 0
    doc = np.cumsum(ends) - ends
    lengths = np.bincount(doc[~ends], minlength=int(ends.sum()))
    place = np.arange(len(rows)) - np.append(0, np.flatnonzero(ends)[:-1] + 1)[doc]  # in its document
    score, before = np.zeros(len(rows)), np.zeros(len(rows))
    at = np.flatnonzero(~ends)
    code = doc[at]
    for order, total in enumerate(totals, 1):
        code = numbered((code.astype(np.int64) << 32) | rows[at + order - 1])  # of the n-gram in its document
        elsewhere = total[at] - np.bincount(code)[code]
        if order == 1:
            score[at] = np.log(np.maximum(elsewhere, 0.5) / np.maximum(words - lengths[doc[at]], 1))
        else:
            score[~ends & (place >= order - 1)] += np.log(DISCOUNT)
            seen = elsewhere > 0
            score[at[seen] + order - 1] = np.log(elsewhere[seen] / before[at[seen]])
        before[at] = elsewhere
        if order < len(totals):
            longer = totals[order][at] > 1
            at, code = at[longer], code[longer]
    return lengths, np.bincount(doc, score, minlength=len(lengths))


def score_documents(docs: DataFrame, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``n_words``, ``log_score`` and ``mean_log_score`` with contexts of up to ``order - 1`` words.

    The n-grams of each order are counted over all documents in tables that are partitioned by
    hash, and the counts are joined to the documents' own n-grams. An n-gram can only occur
    elsewhere if all its words do, so others are not looked up. Words are separated by ASCII white
    space, A-Z is lower-cased. Texts without words, and NULL ones, score 0 with a NULL mean.
    """
    with temporary():
        source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
        relation = stored(word_relation(source), "lm-words")
        asked = relation.select("block", F.explode("words").alias("word"))
        asked = asked.select((F.shiftleft("block", 32) + F.col("word.code")).alias("place"), "word.word", "word.n")
        words = asked.agg(F.sum("n")).first()[0] or 0
        found = stored(frequent(asked, ["word"], 2).select("place", "gram", "total"), "lm-frequent")
        relation = stored(relation.select("block", "ids", "rows"), "lm-rows")
        discard("lm-words")  # The words take more disk than the rest, and only their names are needed now.
        relation = stored(named_words(relation, found), "lm-named", outer=True)
    counts = relation.select("block", F.lit(0).alias("share"), F.col("rows").alias("totals")).where(F.lit(False))
    if order > 1:
        counts = reduce(DataFrame.union, [stored(ngram_totals(relation, order, share), "lm-counts") for share in range(SHARES)])

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        rows, grams = unpacked(block["rows"][0].as_py()), block["grams"].combine_chunks().flatten().to_numpy()
        single = np.append(0, block["totals"].combine_chunks().flatten().to_numpy())[rows]
        longer = np.zeros((order - 1, len(rows)), np.int64)
        for share, data in zip(found["share"].to_pylist(), found["totals"].to_pylist()):
            own = unpacked(data).reshape(order - 1, -1)
            at, code = word_runs(rows, grams, order, share)
            known = code < own.shape[1]  # Runs after the last one with a total have none.
            longer[:, at[known]] = own[:, code[known]]
        sizes, sums = scores(rows, [single, *longer], words)
        mean = np.divide(sums, sizes, out=np.zeros(len(sizes)), where=sizes > 0)
        return pa.table(
            {id_col: block["ids"].combine_chunks().flatten(), "n_words": sizes, "log_score": sums, "mean_log_score": pa.array(mean, mask=sizes == 0)}
        )

    kind = source.schema["id"].dataType.simpleString()
    return relation.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        score, f"`{id_col}` {kind}, n_words long, log_score double, mean_log_score double"
    )
