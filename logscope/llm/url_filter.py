"""URL block lists that reach the aliases of a page."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.components import connected_components
from logscope.llm.store import stored

#: Query parameters that only track visits.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref)"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_form(url: Column) -> Column:
    """The address that sites redirect spellings of ``url`` to.

    ``https``, no ``www.``, fragment, tracking parameters or closing slash.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}=")), "&")
    base = F.concat(F.lit("https://"), F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host_of(url) != "", F.concat(base, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def declared_target(url: Column, html: Column) -> Column:
    """The absolute address that a page names as canonical or refreshes to, or NULL.

    The name may leave out the scheme, the host, or the folder of the page.
    """

    def first(tag: str, test: str, value: str) -> Column:
        tags = F.filter(F.regexp_extract_all(html, F.lit(f"(?i)<{tag}\\b[^>]*+>"), F.lit(0)), lambda t: t.rlike(test))
        found = F.regexp_extract(F.get(tags, F.lit(0)), value, 1)
        return F.when(found != "", found)

    named = F.coalesce(
        first("link", r"(?i)\brel\s*=\s*[\"']?canonical\b", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"),
        first("meta", r"(?i)http-equiv\s*=\s*[\"']?refresh\b", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"),
    )
    scheme, origin = F.regexp_extract(url, r"^[^/?#]*:(?=//)", 0), F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0)
    folder = F.regexp_extract(path_of(url), "^.*/", 0)
    return (
        F.when(F.instr(named, "://") > 0, named)
        .when((origin == "") | named.rlike("^(?:[#?]|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
        .when(named.startswith("//"), F.concat(scheme, named))
        .when(named.startswith("/"), F.concat(origin, named))
        .otherwise(F.concat(origin, F.when(folder != "", folder).otherwise("/"), F.regexp_replace(named, r"^(?:\./)+", "")))
    )


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for each of the distinct ``urls`` that a rule fits; the longest wins.

    A rule such as ``example.com/en/`` fits its host and all subdomains where the
    path starts with its own. Of equal rules with both verdicts, ``allow`` wins.
    """
    at = F.instr("rule", "/")
    split = rules.dropna(subset=["rule", "verdict"]).select(
        "rule",
        "verdict",
        F.when(at > 0, F.substring("rule", F.lit(1), at - 1)).otherwise(F.col("rule")).alias("suffix"),
        F.when(at > 0, F.substring("rule", at, F.char_length("rule"))).otherwise("").alias("prefix"),
    )
    labels = F.split(host_of(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = urls.select("url", path_of(F.col("url")).alias("path"), F.explode(suffixes).alias("suffix"))
    fitting = parts.join(stored(split, "url-rules"), "suffix").where(F.col("path").startswith(F.col("prefix")))
    longest = F.max(F.struct(F.char_length("rule"), F.col("verdict") == "allow", "rule", "verdict")).alias("best")
    return fitting.groupBy("url").agg(longest).select("url", "best.rule", "best.verdict")


def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``pages`` without its page text, with ``host``, ``path``, ``rule`` and ``verdict``.

    A page that a rule of ``rules(rule, verdict)`` fits gets that verdict. Any other
    page is an alias of all that redirects and canonical links connect it with:
    it is blocked if one of them is blocked by a rule and none is allowed by one.
    Links come from the page text, from spellings that lead to the same address, and
    from ``redirects(src, dst)`` if given. Pages without a URL are allowed.
    """
    url = F.col(url_col)
    known = pages.where(url.isNotNull())
    named = known.select(url.alias("src"), declared_target(url, F.col(html_col)).alias("dst")).dropna()
    links = named if redirects is None else named.union(redirects.select("src", "dst"))
    links = stored(links.dropna().distinct(), "declared-links")
    urls = stored(known.select(url.alias("url")).union(links.select("src")).union(links.select("dst")).distinct(), "urls")
    spellings = urls.select(F.col("url").alias("src"), plain_form(F.col("url")).alias("dst")).dropna()
    ruled = stored(matched_rules(urls, rules), "ruled-urls")
    groups = stored(connected_components(links.union(spellings)), "aliases")
    decided = groups.join(ruled, F.col("node") == F.col("url")).groupBy("component").agg(
        (F.bool_or(F.col("verdict") == "block") & ~F.bool_or(F.col("verdict") == "allow")).alias("__blocked")
    )
    spread = groups.join(decided.where("__blocked"), "component").select(F.col("node").alias("url"), "__blocked")
    found = stored(ruled.join(spread, "url", "full"), "url-verdicts").withColumnsRenamed({"url": "__url", "verdict": "__verdict", "rule": "__rule"})
    kept = [c for c in pages.columns if c not in (html_col, "host", "path", "rule", "verdict")]
    return pages.join(found, url == F.col("__url"), "left").select(
        *kept,
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        F.col("__rule").alias("rule"),
        F.coalesce("__verdict", F.when(F.col("__blocked"), "block"), F.lit("allow")).alias("verdict"),
    )
