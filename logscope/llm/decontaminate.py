"""Benchmark decontamination with a positional inverted index.

The index holds where the rarest words of the benchmark occur in the documents.
Offset-adjusted lists of two rare words of a window are intersected, and what
remains is compared with the document's own words. Where most of an item's rarest
words stand at about the right distances, a changed copy of it is reported as near.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.store import stored

#: Everything in ASCII but digits and lower-case letters separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rarest words of an item that a near copy is recognised by, how many of them it must have, and the words that may be missing or added between them.
NEAR_WORDS, NEAR_FOUND, NEAR_SLACK = 8, 5, 4


def word_list(text: Column) -> Column:
    """The words of ``text`` in order, A-Z lower-cased; none for NULL."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def rare_pairs(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Per item, the places of the two words of each window that are rarest in ``docs``.

    ``items(item, words)`` comes back with ``pairs``, an array of
    ``(one, other, one_word, other_word)``. Windows with a word that no document
    has are left out, as they occur nowhere. ``rarest`` has the item's
    ``NEAR_WORDS`` rarest words that documents have, as ``(n, at, word)``.
    """
    places = stored(items.select("item", F.posexplode("words").alias("at", "word")), "benchmark-words")
    found = docs.select(F.explode("words").alias("word"))
    counts = found.join(places.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    weighed = places.join(counts, "word", "left").groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("weighed")
    )
    span = F.least(F.lit(window), F.size("weighed"))

    def rarest(start: Column) -> Column:
        by_count = F.transform(
            F.slice("weighed", start + 1, span), lambda x: F.struct(x["n"].alias("n"), x["at"].alias("at"), x["word"].alias("word"))
        )
        return F.slice(F.array_sort(by_count), 1, 2)

    windows = F.filter(F.transform(F.sequence(F.lit(0), F.size("weighed") - span), rarest), lambda two: two[0]["n"] > 0)
    pairs = F.transform(
        windows,
        lambda two: F.struct(
            two[0]["at"].alias("one"),
            F.element_at(two, -1)["at"].alias("other"),
            two[0]["word"].alias("one_word"),
            F.element_at(two, -1)["word"].alias("other_word"),
        ),
    )
    counted = F.transform("weighed", lambda x: F.struct(x["n"].alias("n"), x["at"].alias("at"), x["word"].alias("word")))
    rarest_words = F.slice(F.array_sort(F.filter(counted, lambda x: x["n"] > 0)), 1, NEAR_WORDS)
    return items.join(weighed.select("item", F.array_distinct(pairs).alias("pairs"), rarest_words.alias("rarest")), "item")


def lined_up(items: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc, item, shift, present)``: the places of rare item words that a document has at that shift.

    ``shift`` is the document position of the item's first word.
    """
    listed = items.select("item", F.explode("pairs").alias("pair")).select(
        "item",
        F.explode(
            F.array(
                F.struct(F.col("pair.one").alias("at"), F.col("pair.one_word").alias("word")),
                F.struct(F.col("pair.other").alias("at"), F.col("pair.other_word").alias("word")),
            )
        ).alias("entry"),
    )
    rarest = items.select("item", F.explode("rarest").alias("word")).select("item", "word.at", "word.word")
    entries = stored(listed.select("item", "entry.*").union(rarest).distinct(), "rare-words")
    postings = docs.select("doc", F.posexplode("words").alias("position", "word")).join(
        entries.select("word").distinct(), "word", "left_semi"
    )
    index = stored(postings, "postings")
    shifts = index.join(entries, "word").groupBy("doc", "item", (F.col("position") - F.col("at")).alias("shift"))
    return stored(shifts.agg(F.collect_set("at").alias("present")), "lined-up-words")


def candidates(items: DataFrame, shifts: DataFrame) -> DataFrame:
    """``(doc, item, shift)`` where both rare words of a window stand at the right distance."""
    complete = F.exists(
        "pairs", lambda p: F.array_contains("present", p["one"]) & F.array_contains("present", p["other"])
    )
    return shifts.join(items.select("item", "pairs"), "item").where(complete).select("doc", "item", "shift")


def near_copies(items: DataFrame, shifts: DataFrame) -> DataFrame:
    """``(doc, item)`` where ``NEAR_FOUND`` of the item's rarest words stand at about the right distances.

    Shifts are compared in overlapping ranges of twice ``NEAR_SLACK`` words, so a word
    left out or added does not part the words before it from those after.
    """
    known = items.where(F.size("rarest") >= NEAR_FOUND).select("item", F.col("rarest.at").alias("wanted"))
    own = shifts.join(known, "item").select("doc", "item", "shift", F.array_intersect("present", "wanted").alias("own")).where(F.size("own") > 0)
    reach = F.floor(F.col("shift") / NEAR_SLACK)
    ranges = own.select("doc", "item", F.explode(F.array(reach, reach - 1)).alias("range"), F.explode("own").alias("at"))
    found = ranges.groupBy("doc", "item", "range").agg(F.count_distinct("at").alias("found"))
    return found.where(F.col("found") >= NEAR_FOUND).select("doc", "item").distinct()


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    share: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Which words of each document lie in exact occurrences of benchmark windows.

    A window is ``window`` consecutive words of an item, or the whole of a shorter
    one. Per row of ``docs``: its id, ``n_words``, ``n_hit`` (words in occurrences),
    ``n_items`` and ``items`` (sorted ids, as strings), and ``contaminated``: at
    least one word in ``share`` is hit. ``near_items`` are the ids of items of which the
    document has a copy, changed or not, and do not count for the verdict. NULL and empty
    texts have no words. Items without words match nothing; an item without an id is
    counted, not listed.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("doc"))
    words = source.select("doc", word_list(F.col("text")).alias("words"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_list(F.col("text")).alias("words"))
    items = stored(items.where(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words")), "items")
    rare = stored(rare_pairs(items, words, window), "rare-pairs")
    shifts = lined_up(rare, words)
    exact = candidates(rare, shifts).join(items, "item").select("doc", F.struct("item_id", "words", "shift").alias("exact"))
    near = near_copies(rare, shifts).join(items, "item").select("doc", F.col("item_id").alias("near"))
    listed = exact.unionByName(near, allowMissingColumns=True).groupBy("doc").agg(
        F.collect_list("exact").alias("found"), F.array_sort(F.collect_set("near")).alias("near")
    )
    # Candidates grow with the documents, so both sides are shuffled whatever their size today.
    joined = source.join(stored(listed, "candidates").hint("merge"), "doc", "left")

    def occurrences(own: Column) -> Column:
        """Per candidate its item and the document positions of its matching windows."""

        def positions(c: Column) -> Column:
            span = F.least(F.lit(window), F.size(c["words"]))
            first, last = F.greatest(F.lit(0), -c["shift"]), F.size(c["words"]) - span
            # Where even the item's last window would begin before the document, none lies in it.
            starts = F.filter(
                F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>")),
                lambda s: F.slice(own, s + c["shift"] + 1, span) == F.slice(c["words"], s + 1, span),
            )
            return F.flatten(F.transform(starts, lambda s: F.sequence(s + c["shift"], s + c["shift"] + span - 1)))

        hits = F.transform("found", lambda c: F.struct(c["item_id"].alias("item_id"), positions(c).alias("hit")))
        return F.filter(hits, lambda c: F.size(c["hit"]) > 0)

    # A one-element array binds the words once, however often they are used.
    judged = F.transform(
        F.array(word_list(F.col("text"))),
        lambda own: F.struct(
            F.size(own).cast("long").alias("n_words"),
            F.when(F.col("found").isNotNull(), occurrences(own)).alias("hits"),
        ),
    )[0]
    hit = F.size(F.array_distinct(F.flatten("judged.hits.hit"))).cast("long")
    names = F.array_sort(F.array_distinct("judged.hits.item_id"))
    return (
        joined.select("id", judged.alias("judged"), "near")
        .select(
            F.col("id").alias(id_col),
            "judged.n_words",
            F.when(F.col("judged.hits").isNull(), 0).otherwise(hit).alias("n_hit"),
            F.coalesce(names, F.array().cast("array<string>")).alias("items"),
            F.coalesce("near", F.array().cast("array<string>")).alias("near_items"),
        )
        .select(
            id_col,
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            "items",
            ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
            "near_items",
        )
    )
