"""Groups of spelling variants, found by a search with one error in an index of the vocabulary.

Two words that differ by one letter agree on their first or on their second half.
Words are therefore brought together by halves. There an FM-index finds the equal
half exactly and extends it over the other half with one error: leftwards over the
words as they are, rightwards over the mirrored ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.store import stored, temporary

#: Words per index, about, and words that are searched for at a time.
INDEX_WORDS, SEARCHED_WORDS = 60_000, 20_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Latin-1 without everything that is no letter (its two signs among the letters included).
LETTERS = bytes(b if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 else 0x20 for b in range(256))


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: the runs of A-Z, a-z and U+00C0 to U+00FF in all texts, A-Z lower-cased, and how often each occurs.

    NULL and empty texts have none; repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in found]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update((text or "").encode("latin-1", "replace").translate(LETTERS).lower().split())
                if len(found) > COUNTED_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """An FM-index of distinct words, each closed by a delimiter.

    ``text`` holds letters as numbers from 1 and delimiters as 0. Every delimiter
    counts as a letter of its own, so the order of suffixes is settled within a
    word. An interval of rows stands for all suffixes that begin alike.
    """

    def __init__(self, text: np.ndarray):
        size, ends = len(text), text == 0
        self.words = int(ends.sum())
        rank = np.where(ends, np.cumsum(ends) - 1, self.words + text.astype(np.int64))
        reach = 1
        while True:
            pairs = rank * (rank.max() + 1) + np.roll(rank, -reach)
            order = np.argsort(pairs, kind="stable")
            steps = np.append(0, np.cumsum(np.diff(pairs[order]) > 0))
            rank = np.empty(size, np.int64)
            rank[order] = steps
            if steps[-1] == size - 1:
                break
            reach *= 2
        self.size, self.letters = size, int(text.max(initial=0))
        self.last = text[order - 1]  # the letter before each suffix
        by_letter = np.argsort(self.last, kind="stable")
        self.keys = self.last[by_letter].astype(np.int64) * size + by_letter
        self.before = np.empty(size, np.int64)  # the row of the suffix that is one letter longer
        self.before[by_letter] = np.arange(size)
        self.begins = np.flatnonzero(self.last == 0)  # rows of whole words
        self.word = (np.cumsum(ends) - ends)[order[self.begins]]

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes with ``letter`` put in front."""
        key = letter.astype(np.int64) * self.size
        return np.searchsorted(self.keys, key + low), np.searchsorted(self.keys, key + high)

    def extend_by_any(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """All extensions by one letter: the number of the interval, the letter, and the new interval.

        Narrow intervals are followed row by row, wide ones letter by letter.
        """
        width = high - low
        narrow, wide = np.flatnonzero(width <= self.letters), np.flatnonzero(width > self.letters)
        own = np.repeat(narrow, width[narrow])
        first = np.cumsum(width[narrow]) - width[narrow]
        rows = np.arange(len(own)) - np.repeat(first - low[narrow], width[narrow])
        inside = self.last[rows] > 0
        own, rows = own[inside], rows[inside]
        many, letter = np.repeat(wide, self.letters), np.tile(np.arange(1, self.letters + 1), len(wide))
        from_, to = self.extend(low[many], high[many], letter)
        some = from_ < to
        return (
            np.append(own, many[some]),
            np.append(self.last[rows], letter[some]),
            np.append(self.before[rows], from_[some]),
            np.append(self.before[rows] + 1, to[some]),
        )

    def one_error(self, words: np.ndarray, may_drop: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``words``, indexed word) that share the last ``exact`` letters and differ by one before.

        ``words`` are indexed themselves and equally long, one per row. The other word
        has one letter replaced, or lacks one of those that ``may_drop`` marks.
        """
        own, length = np.arange(len(words)), words.shape[1]
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.words)
        for at in range(length - 1, length - 1 - exact, -1):
            low, high = self.extend(low, high, words[:, at])
        wrong, wrong_low, wrong_high = (np.empty(0, np.int64) for _ in range(3))
        for at in range(length - 1 - exact, -1, -1):
            wrong_low, wrong_high = self.extend(wrong_low, wrong_high, words[wrong, at])
            alive, drop = wrong_low < wrong_high, may_drop[:, at]
            parent, letter, from_, to = self.extend_by_any(low, high)
            other = letter != words[parent, at]
            wrong = np.concatenate([wrong[alive], own[drop], parent[other]])
            wrong_low = np.concatenate([wrong_low[alive], low[drop], from_[other]])
            wrong_high = np.concatenate([wrong_high[alive], high[drop], to[other]])
            low, high = self.extend(low, high, words[:, at])
        row = np.searchsorted(self.begins, wrong_low)
        whole = row < np.searchsorted(self.begins, wrong_high)
        return wrong[whole], self.word[row[whole]]


def near_words(table: pa.Table) -> pa.Table:
    """Pairs of the words of one group that share the group's side and differ by one letter elsewhere.

    Takes ``mirrored``, ``word``, ``n`` and ``asks``; returns ``word``, ``near`` and ``near_n`` for both directions.
    """
    mirrored = table["mirrored"][0].as_py()
    asks: dict[str, bool] = {}
    for word, ask in zip(table["word"].to_pylist(), table["asks"].to_pylist()):
        asks[word] = asks.get(word, False) or ask
    counts = dict(zip(table["word"].to_pylist(), table["n"].to_pylist()))
    words = list(asks)
    lines = "\n".join(w[::-1] if mirrored else w for w in words) + "\n"
    points = np.frombuffer(lines.encode("utf-32-le", "surrogatepass"), np.uint32)
    known, text = np.unique(points, return_inverse=True)
    ends = points == ord("\n")
    # Delimiters become 0 and letters keep their order.
    text = np.where(ends, 0, text + (known[text] < ord("\n")))
    index = WordIndex(text)
    stops = np.flatnonzero(ends)
    starts = np.append(0, stops[:-1] + 1)
    lengths, searched = stops - starts, np.array([asks[w] for w in words])
    pairs = []
    for length in np.unique(lengths[searched]):
        group = np.flatnonzero(searched & (lengths == length))
        for part in np.array_split(group, 1 + len(group) // SEARCHED_WORDS):
            letters = text[starts[part][:, None] + np.arange(length)]
            # Of equal letters in a row only the first is dropped, as all of them give the same word.
            changes = np.ones(letters.shape, bool)
            if mirrored:
                changes[:, :-1] = letters[:, 1:] != letters[:, :-1]
            else:
                changes[:, 1:] = letters[:, 1:] != letters[:, :-1]
            half = length // 2
            row, other = index.one_error(letters, changes, int(half if mirrored else length - half))
            pairs.append(np.stack([part[row], other]))
    one, other = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
    # A replaced letter is found from both words, a missing one from the longer word alone.
    shorter = lengths[other] < lengths[one]
    one, other = np.append(one, other[shorter]), np.append(other, one[shorter])
    names, n = pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())
    return pa.table({"word": names.take(pa.array(one)), "near": names.take(pa.array(other)), "near_n": n.take(pa.array(other))})


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``words(word, n)`` that differ by exactly one letter, once per direction."""
    length = F.char_length("word")

    def sides(half: Column, longer_half: Column, mirrored: bool) -> list[Column]:
        """Where a word is looked for by words of its own length and by those that are one longer."""
        cut = (lambda n: F.left("word", n)) if mirrored else (lambda n: F.right("word", n))
        own = F.struct(F.lit(mirrored).alias("mirrored"), cut(half).alias("part"), F.lit(True).alias("asks"))
        other = F.struct(F.lit(mirrored).alias("mirrored"), cut(longer_half).alias("part"), F.lit(False).alias("asks"))
        return [own, F.when(longer_half != half, other)]

    half, longer_half = F.floor(length / 2).cast("int"), F.floor((length + 1) / 2).cast("int")
    places = F.array(*sides(half, longer_half, True), *sides(length - half, length + 1 - longer_half, False))
    groups = 1 + words.count() // INDEX_WORDS
    placed = words.select("word", "n", F.explode(places).alias("place")).where("place is not null")
    grouped = placed.select("word", "n", "place.mirrored", "place.asks", F.pmod(F.xxhash64("place.part"), F.lit(groups)).alias("group"))
    return grouped.groupBy("mirrored", "group").applyInArrow(near_words, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``forms(word, form)`` leads when its form's form is followed to the end.

    Every round doubles the steps taken. There must be no cycles.
    """
    paths, open_ends = stored(forms.select("word", F.col("form").alias("root")), "forms"), True
    while open_ends:
        further = paths.select(F.col("word").alias("via"), F.col("root").alias("next"))
        longer = paths.join(further, F.col("root") == F.col("via"), "left")
        moved = longer.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, "forms")
        paths, open_ends = moved.drop("moved"), not moved.where("moved").isEmpty()
    return paths


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Lead each word of ``words(word, n)`` to the more frequent spelling that it probably stands for.

    Only words of at least ``least_length`` code points that occur ``least_count``
    times are looked at. Two are near if one inserted, deleted or replaced code point
    turns one into the other. A word's ``form`` is its most frequent near word (ties: the
    first in code-point order) if that occurs at least ``times`` (more than 1) as often. Returns
    ``word``, ``form``, ``root`` (the last of its form's forms, or the word itself), ``n``,
    ``n_near`` and ``form_n``. Counts of repeated words add up; NULL words and counts are left out.
    """
    if times <= 1:
        raise ValueError("times must be more than 1, or forms could lead in circles")
    with temporary():
        counted = words.groupBy("word").agg(F.sum("n").alias("n"))
        known = stored(counted.where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "vocabulary", outer=True)
        best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
        near = near_pairs(known).groupBy("word").agg(F.count("*").alias("n_near"), best)
        near = near.select(F.col("word").alias("_word"), "n_near", F.col("best.near").alias("_near"), (-F.col("best.order")).alias("_n"))
        likely = F.col("_n") >= times * F.col("n")
        judged = known.join(near, F.col("word") == F.col("_word"), "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("_near")).alias("form"), F.when(likely, F.col("_n")).alias("form_n")
        )
        judged = stored(judged, "near-words", outer=True)
        roots = last_forms(judged.where("form is not null")).select(F.col("word").alias("_word"), "root")
        roots = stored(roots, "roots", outer=True)
    return judged.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
