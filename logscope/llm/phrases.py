"""Frequent phrases whose words belong together, mined from relations of occurrences.

The relation of phrases of one length holds where each of them occurs, in the order
of the text. Merged with itself at the next position it gives the occurrences of
phrases that are one word longer; these are grouped and counted over all documents,
and only those of frequent phrases are written as the next relation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.occurrences import BLOCK_WORDS, TASK_BLOCKS, frequent, frequent_longer, kept_rows, named_once, packed
from logscope.llm.store import discard, stored, temporary

#: A-Z lower-cased, everything that ends a piece as a full stop, tabs as spaces.
PLAIN = bytes(
    0x2E if chr(b) in ".,;:!?\n\v\f\r" else 0x20 if b == 0x09 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)
)
UNKNOWN = "und"


def word_relation(docs: DataFrame) -> DataFrame:
    """The words of ``docs(lang, text)`` in blocks of whole documents.

    A block has its distinct ``words`` (lang, word, n) and ``rows``, which gives for each
    position the number of the word there from 1, or 0 between pieces.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << TASK_BLOCKS
        number = count(first)
        numbers, parts, size = None, [], 0

        def block() -> pa.RecordBatch:
            rows = np.concatenate(parts)
            words = [word for known in numbers.values() for word in known]
            langs = [lang for lang, known in numbers.items() for _ in known]
            codes = np.fromiter((code for known in numbers.values() for code in known.values()), np.int32, len(words))
            columns = [pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(codes), pa.array(np.bincount(rows, minlength=len(words) + 1)[codes])]
            found = pa.StructArray.from_arrays(columns, ["lang", "word", "code", "n"]).filter(pa.array(codes > 0))
            return pa.RecordBatch.from_arrays(
                [pa.array([next(number)], pa.int64()), pa.ListArray.from_arrays([0, len(found)], found), pa.array([packed(rows)], pa.binary())],
                ["block", "words", "rows"],
            )

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if numbers is None:
                    code = count(1)
                    numbers = defaultdict(lambda: defaultdict(code.__next__, {b".": 0}))
                words = ((text or b"").translate(PLAIN) + b".").replace(b".", b" . ").split()
                parts.append(np.fromiter(map(numbers[lang].__getitem__, words), np.uint32, len(words)))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield block()
                    numbers, parts, size = None, [], 0
        if parts:
            yield block()

    source = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(blocks, "block long, words array<struct<lang: string, word: binary, code: int, n: long>>, rows binary")


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in texts of one language, and all words per language.

    Phrases have ``gram``, ``lang``, ``words``, ``heads`` and ``tails``: how often their first and
    their last 1, 2, ... words occur. ``inside`` is the highest count of a phrase one word longer.
    """
    with temporary():
        relation = stored(word_relation(docs), "words")
        words = relation.select("block", F.explode("words").alias("word"))
        words = words.select((F.shiftleft("block", 32) + F.col("word.code")).alias("place"), "word.lang", "word.word", "word.n")
        sizes = stored(words.groupBy("lang").agg(F.sum("n").alias("size")), "languages", outer=True)
        found = stored(named_once(frequent(words, ["lang", "word"], least), "lang", "word"), "frequent-1")
        relation = stored(relation.select("block", "rows"), "occurrences-1")
        discard("words")  # They take disk that the relations of longer phrases need.
        total = F.array("total")
        named = found.where("gram = place").select(
            "gram", "lang", F.array(F.col("word").cast("string")).alias("words"), total.alias("heads"), total.alias("tails")
        )
        levels = [stored(named, "phrases", outer=True)]
        for length in range(2, longest + 1):
            relation = stored(kept_rows(relation, found, words=length == 2), f"occurrences-{length}")
            discard(f"occurrences-{length - 1}")
            discard(f"frequent-{length - 1}")
            found = frequent_longer(relation, least, f"frequent-{length}", "one", "other")
            first, last = (levels[-1].select(*[F.col(c).alias(f"{side}_{c}") for c in levels[-1].columns]) for side in ("one", "other"))
            both = found.where("gram = place").join(first, F.col("one") == F.col("one_gram")).join(last, F.col("other") == F.col("other_gram"))
            named = both.select(
                "gram",
                F.col("one_lang").alias("lang"),
                F.array_append("one_words", F.element_at("other_words", -1)).alias("words"),
                F.array_append("one_heads", F.col("total")).alias("heads"),
                F.array_append("other_tails", F.col("total")).alias("tails"),
                "one",
                "other",
            )
            named = stored(named, "phrases", outer=True)
            levels[-1] = _with_inside(levels[-1], named)
            levels.append(named.drop("one", "other"))
        levels[-1] = levels[-1].withColumn("inside", F.lit(0).cast("long"))
    phrases = levels[0]
    for level in islice(levels, 1, None):
        phrases = phrases.unionByName(level)
    return phrases, sizes


def _with_inside(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    parts = longer.select(F.explode(F.array("one", "other")).alias("part"), F.element_at("heads", -1).alias("n"))
    most = parts.groupBy("part").agg(F.max("n").alias("most"))
    joined = phrases.join(most, F.col("gram") == F.col("part"), "left")
    return joined.select(*phrases.columns, F.coalesce("most", F.lit(0)).alias("inside"))


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words whose parts belong together.

    Words end at spaces and tabs, phrases also at punctuation and line ends; A-Z is
    lower-cased. A phrase must occur ``least`` times. Cut in two, with ``l`` and ``r``
    occurrences of its parts, it scores ``1000 * a * n // (l * r)`` for its own ``a`` and the
    language's ``n`` words; the lowest-scoring cut counts (ties: the earliest). Phrases that
    only occur within one longer phrase are left out. Ranked by score, ``a`` and text.
    Texts without a language form one of their own, ``und``. NULL and empty texts have no
    words; repeated rows count each time.
    """
    phrases, sizes = frequent_phrases(docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")), least, longest)
    length, a = F.size("words"), F.element_at("heads", -1)
    own = phrases.where((length > 1) & (F.col("inside") < a)).join(sizes.withColumnRenamed("lang", "_lang"), F.col("lang") == F.col("_lang"))

    def cut(k: Column) -> Column:
        first, rest = F.element_at("heads", k), F.element_at("tails", length - k)
        # Products of three counts pass 64 bits; whole-number division keeps them exact.
        wide = [c.cast("decimal(38,0)") for c in (a, F.col("size"), F.lit(1000), first, rest)]
        score = F.call_function("div", wide[0] * wide[1] * wide[2], wide[3] * wide[4])
        return F.struct(score.alias("score"), k.alias("k"), first.alias("l"), rest.alias("r"))

    lowest = own.select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        a.alias("a"),
        F.col("size").alias("n"),
        F.array_min(F.transform(F.sequence(F.lit(1), length - 1), cut)).alias("cut"),
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
