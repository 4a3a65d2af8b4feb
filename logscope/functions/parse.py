"""Line grammar of the raw syslog, as native Spark expressions.

A line is accepted when it reads::

    - <epoch> <date> <host> <month> <day> <time> <location> <tag>: <content>

that is a lone ``-``, seven more non-blank tokens, a tag token ending in ``:``
with at least one character before the colon, then white space and at least one
more character. Tokens are separated by runs of Unicode white space (the same
set as Python's ``\\s``). Content is the rest of the line after the white-space
run that follows the tag, trailing white space kept; if nothing but white space
follows the tag, content is the line's last character.

From the tag, ``pid`` is the first ``[digits]`` group as an int (NULL when
absent or beyond 32 bits) and ``component`` is the tag with every ``[digits]``
group removed. ``day_of_month`` is the sixth token when it is ASCII digits that
fit an int, else NULL.

Any other line (alert lines labelled with a category, leading white space,
truncated lines, empty lines) becomes a row of eleven NULLs, so a conversion
keeps one row per input line.

Everything is built from ``rlike``, ``split`` and ``regexp_*`` so parsing stays
in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space as Python's str regex ``\s`` sees it: Java's (?U)\s plus
# the four information separators U+001C-U+001F.
WS = r"\s\x1c-\x1f"
SPACE = rf"[{WS}]"
TOKEN = rf"[^{WS}]"

# Whole-line shape. (?d): only \n ends a line, so '.' matches \r like Python's.
ACCEPT_PATTERN = rf"(?dU)^-(?:{SPACE}+{TOKEN}+){{7}}{SPACE}+{TOKEN}+:{SPACE}+.+$"
SPLIT_PATTERN = rf"(?U){SPACE}+"
PID_PATTERN = r"\[([0-9]+)\]"
# First token of an alert line: an upper-case category followed by white space.
ALERT_PATTERN = rf"(?U)^([A-Z][A-Z0-9_]*){SPACE}"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_accepted(value: Column | str = "value") -> Column:
    """True when the line fits the grammar; NULL lines are not accepted."""
    return F.coalesce(_col(value).rlike(ACCEPT_PATTERN), F.lit(False))


def parse_frame(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """``df``'s ``keep`` columns followed by the eleven log columns parsed from ``value``.

    Rejected lines give NULL in every log column. Parsing runs in three
    projections (shape test and split; tag; fields) so the optimizer keeps
    each expensive step as its own column and evaluates it once per line
    instead of once per output field.
    """
    v = F.col(value)
    staged = df.select(
        *keep,
        v.alias("_line"),
        is_accepted(v).alias("_ok"),
        F.split(v, SPLIT_PATTERN, 10).alias("_parts"),
    )
    ok = F.col("_ok")

    def token(i: int) -> Column:
        return F.when(ok, F.get(F.col("_parts"), i))

    tag_token = token(8)
    with_tag = staged.select(
        *keep,
        "_line",
        "_ok",
        "_parts",
        tag_token.substr(F.lit(1), F.length(tag_token) - 1).alias("_tag"),
    )
    with_pid = with_tag.select(
        *keep, "_line", "_ok", "_parts", "_tag", F.regexp_extract("_tag", PID_PATTERN, 1).alias("_pid")
    )
    rest = token(9)
    day = token(5)
    pid_text = F.col("_pid")
    return with_pid.select(
        *keep,
        F.when(ok, F.lit("-")).alias("label"),
        token(1).alias("epoch"),
        token(2).alias("log_date"),
        token(3).alias("host"),
        token(4).alias("month_name"),
        F.when(day.rlike(DIGITS_PATTERN), day.try_cast("int")).alias("day_of_month"),
        token(6).alias("log_time"),
        token(7).alias("location"),
        F.regexp_replace("_tag", PID_PATTERN, "").alias("component"),
        F.when(pid_text != "", pid_text.try_cast("int")).alias("pid"),
        F.when(ok, F.when(F.length(rest) > 0, rest).otherwise(F.substring("_line", -1, 1))).alias("content"),
    )


def alert_category(value: Column | str = "value") -> Column:
    """Category token of an alert line (``HW_ECC``, ``FS_STALL``, ...), else NULL.

    An alert line starts, with no leading white space, with a token of ASCII
    upper-case letters, digits and ``_`` that begins with a letter and is
    followed by white space. Case matters.
    """
    cat = F.regexp_extract(_col(value), ALERT_PATTERN, 1)
    return F.when(cat != "", cat)


def is_labelled(value: Column | str = "value") -> Column:
    """True when the line does not start with white space and its first token is not ``-``.

    Among rejected lines these are the labelled ones (alert categories and other
    tags). An empty line has no leading white space and an empty first token, so
    it counts as labelled too.
    """
    v = _col(value)
    first = F.regexp_extract(v, rf"(?U)^({TOKEN}*)", 1)
    return F.coalesce(~v.rlike(rf"(?U)^{SPACE}") & (first != "-"), F.lit(False))


def token_at(value: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) white-space-delimited token of a line, NULL if absent."""
    parts = F.split(_col(value), SPLIT_PATTERN, index + 2)
    piece = F.get(parts, index)
    return F.when(piece != "", piece)
