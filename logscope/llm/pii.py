"""Finding and redacting personal data.

Exact rules find well-formed e-mail addresses, IP addresses, card and phone
numbers. Loose generators propose further, overlapping spans of the same kinds;
boosted trees judge these by format and context. They learn what disguised data
looks like from confirmed spans that are rewritten to escape the exact rules, and
what is harmless from dates, amounts and the like written in the same places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.store import stored

KINDS = ["email", "ip", "card", "phone"]
#: The exact patterns, written so that a search takes time in proportion to the text.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: High-recall generators: disguised addresses, other separators, missing prefixes.
LOOSE = {
    "email": r"(?<![^\s@\[\]()<>,;:\"'])[^\s@\[\]()<>,;:\"']++(?:@|\x20?[\[(](?i:at)[\])]\x20?)[^\s@\[\]()]*[A-Za-z0-9]",
    "ip": r"(?<![0-9])[0-9]++(?:[.:,][0-9]++){3,}+",
    "card": r"[0-9](?:[\x20._/-]{0,2}[0-9])++",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,3}[0-9])++",
}
#: Characters of context kept on each side of a span.
CONTEXT = 24
#: Words that often stand before each kind.
CUES = {"email": "mail|contact|write|@", "ip": r"\bip\b|host|server|addr", "card": "card|visa|credit|pay", "phone": "tel|phone|call|fax|mobil"}
#: Share of the confirmed spans that the model does not learn from, but that set the thresholds.
HELD_OUT = 0.3
#: Share of the held-out disguised spans that a kind's threshold lets through, and the least threshold.
RECALL, LEAST_SCORE = 0.95, 0.5


def _matches(text: Column, pattern: str, kind: str, exact: bool) -> Column:
    """Every match of ``pattern`` as an array, with the text between matches.

    ``split`` and ``regexp_extract_all`` walk over the same matches, so the gaps
    give each match its place.
    """
    gaps = F.split(text, pattern, -1)
    rows = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        gaps.alias("before"),
        F.slice(gaps, F.lit(2), F.size(gaps)).alias("after"),
    )
    return F.transform(
        F.filter(rows, lambda r: r["match"].isNotNull()),
        lambda r, i: F.struct(
            F.lit(kind).alias("kind"),
            F.lit(exact).alias("exact"),
            i.alias("nth"),
            r["match"].alias("match"),
            F.char_length(r["before"]).alias("gap"),
            F.right(r["before"], F.lit(CONTEXT)).alias("before"),
            F.left(r["after"], F.lit(CONTEXT)).alias("after"),
        ),
    )


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The card checksum: from the right, every second digit doubled and its digits added."""
    places = F.sequence(F.lit(1), F.length(digits))
    each = F.transform(places, lambda i: F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _numbers_fit(kind: Column, match: Column) -> Column:
    """Whether a match has numbers that are possible for its kind, whatever separates them."""
    digits = _digits(match)
    parts = F.transform(F.split(match, "[.:,]"), lambda p: F.regexp_replace(p, "^0+", ""))
    small = (F.size(parts) == 4) & F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", small)
        .when(kind == "card", F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False))
        .otherwise(F.length(digits).between(9, 15))
    )


def proposed_spans(docs: DataFrame) -> DataFrame:
    """Exact and loose spans of ``docs(doc, text)`` with their places in code points.

    ``valid`` marks spans that an exact rule confirms. Matches with numbers that
    their kind cannot have, such as a card number with a wrong checksum, are dropped.
    """
    text = F.col("text")
    at_sign = text.contains("@") | text.rlike(r"[\[(](?i:at)[\])]")
    number = text.rlike("[0-9]")
    groups = [(EXACT, True), (LOOSE, False)]
    emails = F.concat(*[_matches(text, group["email"], "email", exact) for group, exact in groups])
    numbers = F.concat(*[_matches(text, group[k], k, exact) for group, exact in groups for k in KINDS[1:]])
    none = F.array().cast(docs.select(emails.alias("spans")).schema["spans"].dataType)
    found = F.concat(F.when(at_sign, emails).otherwise(none), F.when(number, numbers).otherwise(none))
    # Rows that repeat a document give the same spans again; each counts once, or the gaps would add up.
    spans = docs.select("doc", F.explode(found).alias("span")).select("doc", "span.*").distinct()
    length = F.char_length("match")
    so_far = Window.partitionBy("doc", "kind", "exact").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("end", F.sum(F.col("gap") + length).over(so_far))
        .withColumn("start", F.col("end") - length)
        .where(_numbers_fit(F.col("kind"), F.col("match")))
        .withColumnRenamed("exact", "valid")
        .drop("nth", "gap")
    )


def _overlaps_valid() -> Column:
    """Whether a confirmed span of the same document overlaps this one."""
    up = Window.partitionBy("doc").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("doc").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    earlier = F.max(F.when(F.col("valid"), F.col("end"))).over(up) > F.col("start")
    later = F.min(F.when(F.col("valid"), F.col("start"))).over(down) < F.col("end")
    return F.coalesce(earlier, F.lit(False)) | F.coalesce(later, F.lit(False))


def _disguises(kind: Column, match: Column) -> Column:
    """Ways to write a confirmed match that the exact rules miss."""
    abroad = F.regexp_replace(match, r"^\+", "")
    at_home = F.regexp_replace(abroad, "^[0-9]{1,3}[^0-9(]+", "")
    fours = [F.regexp_replace(_digits(match), "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in "./_"]
    # The numbers of an address say little, so any order of them will do.
    turned = [F.regexp_replace(match, r"^((?:[0-9]+\.){%d})(.*)$" % n, "$2.$1") for n in range(1, 4)]
    addresses = [match, *[F.regexp_replace(t, r"\.$", "") for t in turned]]
    return F.array_distinct(
        F.when(kind == "email", F.array(*[F.regexp_replace(match, "@", at) for at in (" [at] ", "[at]", " (at) ", "(at)")]))
        .when(kind == "ip", F.array(*[F.translate(address, ".", mark) for mark in ":," for address in addresses]))
        .when(kind == "card", F.array(*fours))
        .otherwise(
            F.array(abroad, at_home, *[F.regexp_replace(F.regexp_replace(n, r"^\(", ""), "[^0-9]+", mark) for n in (abroad, at_home) for mark in " /.-"])
        )
    )


def _look_alikes(kind: Column, match: Column) -> Column:
    """Harmless text that the generators propose for ``kind``; a hash of the match and its context gives the figures."""
    figures = F.lpad(F.pmod(F.xxhash64(match, "before", "after"), F.lit(10**18)).cast("string"), 18, "0")

    def cut(*sizes: int, by: str) -> Column:
        """Groups of so many of the figures."""
        starts = [1 + sum(sizes[:i]) for i in range(len(sizes))]
        return F.concat_ws(by, *[F.substring(figures, start, size) for start, size in zip(starts, sizes)])

    def part(start: int, most: int) -> Column:
        return F.lpad((F.substring(figures, start, 2).cast("int") % most + 1).cast("string"), 2, "0")

    year, month, day, time = F.concat(F.lit("20"), part(1, 30)), part(3, 12), part(5, 28), [part(7, 23), part(9, 59), part(11, 59)]
    word = [F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1), F.regexp_extract("after", r"^\P{L}*(\p{L}+)", 1)]
    return (
        F.when(
            kind == "email",
            F.array(*[F.concat_ws(at, *word) for at in (" (at) ", "[at]", "@")]),
        )
        .when(kind == "ip", F.array(cut(1, 1, 1, 1, by=","), cut(2, 2, 2, 2, by=","), cut(1, 2, 2, 2, by=","), F.concat_ws(":", day, *time)))
        .when(
            kind == "card",
            F.array(
                *[F.concat_ws(by, year, month, day, *time) for by in "._-/"],
                F.concat(F.concat_ws("-", year, month, day), F.lit("_"), F.concat_ws("-", *time)),
                *[cut(*sizes, by=by) for by in "._" for sizes in ((1, 3, 3, 3, 3), (2, 3, 3, 3, 3), (3, 3, 3, 3, 3), (7, 7), (5, 1, 2, 6))],
            ),
        )
        .otherwise(
            F.array(
                F.concat(F.concat_ws("-", year, month, day), F.lit(" "), F.concat_ws(":", *time)),
                F.concat(F.concat_ws(".", day, month, year), F.lit(" "), F.concat_ws(".", *time[:2])),
                F.concat(F.concat_ws("/", day, month, year), F.lit(" "), F.concat_ws(":", *time[:2])),
                F.concat(year, F.lit("-"), year, F.lit(" "), year),
                cut(3, 3, 3, by="."),
                cut(1, 3, 3, 3, by=" "),
                cut(2, 3, 3, 2, by="."),
                F.concat(F.lit("978-"), cut(1, 2, 6, 1, by="-")),
                cut(10, by=""),
                cut(12, by=""),
            )
        )
    )


def made_spans(confirmed: DataFrame, forms: Column) -> DataFrame:
    """What the generators propose where each of ``forms`` takes the place of a ``confirmed`` span.

    ``part`` is carried over, so that all forms of a span fall on the same side of a split.
    """
    copies = confirmed.select("kind", "part", "before", "after", F.explode(forms).alias("match"))
    texts = copies.distinct().select(
        F.xxhash64("kind", "before", "match", "after").alias("doc"),
        F.concat("before", "match", "after").alias("text"),
        "kind",
        "part",
        F.char_length("before").alias("from"),
        (F.char_length("before") + F.char_length("match")).alias("to"),
    )
    texts = stored(texts, "pii-made")
    found = proposed_spans(texts.select("doc", "text")).where("not valid")
    return found.join(texts.drop("text"), ["doc", "kind"]).where("start < to and end > from").drop("from", "to")


def _features() -> dict[str, Column]:
    """Format and context features."""
    match, before, after = F.col("match"), F.lower("before"), F.col("after")
    groups = F.transform(F.array_remove(F.split(match, "[^0-9]+"), ""), lambda g: F.length(g))
    made = {f"is_{k}": F.col("kind") == k for k in KINDS} | {f"cue_{k}": before.rlike(CUES[k]) for k in KINDS}
    made |= {
        "named_host": match.rlike(r"[@\])]\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?<=\.[A-Za-z]{2,20})$"),
        "joined_before": before.rlike(r"[^\s(\[<\"':;,]$"),
        "joined_after": after.rlike(r"^[^\s)\]>\"':;,.!?]"),
    }
    numbers = {
        "digits": F.length(_digits(match)),
        "groups": F.size(groups),
        "first": F.get(groups, F.lit(0)),
        "last": F.element_at(groups, -1),
        "longest": F.array_max(groups),
        "shortest": F.array_min(groups),
        "dots": F.length(F.regexp_replace(match, "[^.]", "")),
        "dashes": F.length(F.regexp_replace(match, "[^-]", "")),
        "others": F.length(F.regexp_replace(match, "[0-9. -]", "")),
        "year": match.rlike("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
    }
    # The name in an address may look like anything.
    made |= {name: F.when(F.col("kind") != "email", value.cast("double")) for name, value in numbers.items()}
    return {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in made.items()}


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(doc, kind, start, end, valid)``: confirmed spans, and the proposals that the trees accept.

    Nobody has labelled the proposals that no exact rule confirms, and some are personal
    data. The trees first learn to tell disguised confirmed spans from harmless text in
    the same places. The proposals that they then find unlikely are taken for harmless
    too, and the trees learn again with these. A kind's threshold lets ``RECALL`` of its
    held-out disguised spans through; a kind without confirmed spans adds nothing.

    All confirmed spans and proposals count. Their features take few different values,
    so the trees learn from one weighted row for each combination that occurs.
    """
    spans = stored(proposed_spans(docs), "pii-spans")
    result = ["doc", "kind", "start", "end", "valid"]
    confirmed = spans.where("valid").select(result)
    proposals = stored(spans.withColumn("taken", _overlaps_valid()).where("not valid and not taken").drop("taken"), "pii-proposals")
    features = _features()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")

    def counted(found: DataFrame, *others: str) -> DataFrame:
        """How many rows (``n``) share each combination of features, kind and ``others``."""
        return found.withColumns(features).groupBy("kind", *others, *features).agg(F.count("*").alias("n"))

    def fitted(examples: DataFrame) -> PipelineModel:
        """Trees for examples of which both labels of a kind weigh the same; None if a label is missing."""
        hidden, n = F.col("label"), F.col("n")
        sizes = examples.groupBy("kind").agg(F.sum(hidden * n).alias("hidden"), F.sum((1 - hidden) * n).alias("open")).collect()
        if not all(sum(r[side] for r in sizes) for side in ("hidden", "open")):
            return None
        each = [F.when((F.col("kind") == r["kind"]) & (hidden == 1), r["open"] / r["hidden"]) for r in sizes if r["hidden"] * r["open"]]
        weighed = assembler.transform(examples.withColumn("weight", n * F.coalesce(*each, F.lit(1.0))))
        trees = GBTClassifier(maxIter=10, maxDepth=5, seed=1, weightCol="weight").fit(weighed)
        return PipelineModel([assembler, trees])

    def scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
        return model.transform(rows).withColumn("score", vector_to_array("probability")[1])

    if proposals.isEmpty():
        return confirmed
    part = F.pmod(F.xxhash64("match", "before", "after"), F.lit(1_000_000)) / 1_000_000
    chosen = stored(spans.where("valid").withColumn("part", part), "pii-confirmed")
    forms = [(_disguises, 1.0), (_look_alikes, 0.0)]
    made = [made_spans(chosen, form(F.col("kind"), F.col("match"))).withColumn("label", F.lit(label)) for form, label in forms]
    every = made[0].unionByName(made[1]).withColumn("held", F.col("part") < HELD_OUT)
    examples = stored(counted(every, "label", "held"), "pii-examples")
    training = examples.where("not held").drop("held")
    model = fitted(training)
    if model is None:
        return confirmed
    open_ = scored(model, counted(proposals.withColumn("label", F.lit(0.0)), "label"))
    model = fitted(stored(training.unionByName(open_.where(F.col("score") < LEAST_SCORE).select(training.columns)), "pii-training"))
    held = scored(model, examples.where("held and label = 1"))
    lowest = held.groupBy("kind").agg(F.percentile("score", F.lit(1 - RECALL), F.col("n")).alias("least")).collect()
    accepted = [(F.col("kind") == r["kind"]) & (F.col("score") >= max(LEAST_SCORE, r["least"])) for r in lowest]
    judged = scored(model, proposals.withColumns(features))
    return confirmed.union(judged.where(reduce(lambda a, b: a | b, accepted, F.lit(False))).select(result))


def _with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.withColumn("doc", F.xxhash64(id_col, text_col))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``spans``, sorted by start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and
    ``valid`` (an exact rule confirms it). NULL and empty texts have none.
    """
    source = _with_key(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank")
    span = F.struct("start", rank, "end", "kind", "valid")
    found = personal_spans(source).groupBy("doc").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    none = F.array().cast(found.schema["spans"].dataType)
    joined = source.select("id", "doc").join(found, "doc", "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def redact_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans become one placeholder, that of the first. All other columns,
    rows and texts stay as they are.
    """
    keyed = docs.withColumn("__doc", F.xxhash64(id_col, text_col))
    spans = personal_spans(docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))).distinct()
    before = Window.partitionBy("doc").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    placed = spans.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
    cuts = placed.groupBy(F.col("doc").alias("__doc")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "kind", "from"))).alias("__cuts"), F.max("end").alias("__rest")
    )
    text = F.col(text_col)
    kept = F.transform(
        "__cuts",
        lambda c: F.when(
            c["start"] >= c["from"],
            F.concat(F.substring(text, c["from"] + 1, c["start"] - c["from"]), F.lit("<"), F.upper(c["kind"]), F.lit(">")),
        ).otherwise(""),
    )
    redacted = F.concat(F.array_join(kept, ""), F.substring(text, F.col("__rest") + 1, F.char_length(text)))
    # Findings grow with the documents, so both sides are shuffled whatever their size today.
    joined = keyed.join(cuts.hint("merge"), "__doc", "left")
    changed = joined.withColumn(text_col, F.when(F.col("__cuts").isNull(), text).otherwise(redacted))
    return changed.select(*docs.columns)
