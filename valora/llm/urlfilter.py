"""Allow and block urls by host and path rules, also under their other addresses.

A rule names a host and the start of a path. Urls that redirect to each other, or name each other as their canonical
address, are one page: connected components over those links carry a block to every alias that has no
rule of its own. An explicit allow takes precedence: it stands for the url itself, and frees the aliases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.components import connected_components
from valora.llm.storage import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULES = "verdict string, host string, path string"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_key(url: Column) -> Column:
    """One number for a url; its fragment doesn't count, as servers never see it."""
    return F.xxhash64(F.substring_index(url, "#", 1))


def _absolute(url: Column, link: Column) -> Column:
    """``link`` as found on the page ``url``, in full."""
    site = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*(/[^?#]*/|/|)", 1)
    return F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link) \
        .when(link.startswith("//"), F.concat(F.substring_index(site, "//", 1), link)) \
        .when(link.startswith("/"), F.concat(site, link)) \
        .otherwise(F.concat(site, F.when(folder == "", F.lit("/")).otherwise(folder), link))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source`` and ``target`` of the canonical addresses and immediate redirects that pages declare in their head."""
    head = F.regexp_replace(F.regexp_extract(html, r"(?is)^(.*?)(?:<body\b|$)", 1), r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script>|$)", "")
    tags = pages.select(F.col(url).alias("source"), F.explode(F.regexp_extract_all(
        head, F.lit(r"(?is)<(?:link|meta)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>"), F.lit(0))).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?is)^<link\b.*\srel\s*=\s*[\"']?canonical\b"),
                       F.regexp_extract("tag", r"(?is)\shref\s*=\s*[\"']?\s*([^\"'\s>]+)", 1))
    refresh = F.when(F.col("tag").rlike(r"(?is)^<meta\b.*\shttp-equiv\s*=\s*[\"']?refresh\b"),
                     F.regexp_extract("tag", r"(?is)\scontent\s*=\s*[\"']?\s*0*\s*[;,]\s*url\s*=\s*[\"']?([^\"'\s>]+)", 1))
    link = F.replace(F.coalesce(canonical, refresh), F.lit("&amp;"), F.lit("&"))
    return tags.select("source", link.alias("link")).where("source is not null and link <> ''") \
        .select("source", _absolute(F.col("source"), F.col("link")).alias("target"))


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``page``, ``rule`` and ``verdict`` of those ``urls`` (columns ``page``, ``host``, ``path``) that a rule fits.

    A rule fits its host and all hosts below it. Of several, the longest wins; of equally long ones, an allow.
    """
    rules = rules.select("verdict", F.col("host").alias("suffix"), F.col("path").alias("start")).distinct()
    labels = rules.agg(F.max(F.size(F.split("suffix", r"\."))).alias("n")).head().n or 0
    suffixes = F.array_distinct(F.array(*(F.substring_index("host", ".", -k) for k in range(1, labels + 1))))
    rule = F.concat("suffix", "start")
    rank = F.struct(F.length(rule), F.col("verdict") == "allow", rule)
    return urls.select("page", "path", F.explode(suffixes).alias("suffix")).join(rules, "suffix") \
        .where(F.startswith("path", "start")).groupBy("page") \
        .agg(F.max_by(rule, rank).alias("rule"), F.max_by("verdict", rank).alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """Add a verdict to every row: all columns of ``pages`` as ``row``, then ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``; ``links`` has ``source`` and ``target``, urls of
    one page. A url that a rule fits has the rule's verdict. Any other is blocked if a rule blocks one of its
    aliases and none is allowed; else it is allowed, and so is a null. Aliases count whether or not they are
    among ``pages``. Repeated rows and links do no harm; links without a source or target are ignored.
    """
    def parts(column: Column) -> list[Column]:
        return [page_key(column).alias("page"), url_host(column).alias("host"), url_path(column).alias("path")]

    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"), *parts(F.col(f"`{url}`")))
    links = stored(links.where("source is not null and target is not null").select("source", "target"), "links")
    ends = links.select(F.explode(F.array("source", "target")).alias("url"))
    urls = rows.select("page", "host", "path").unionByName(ends.select(*parts(F.col("url")))).distinct()
    # A page's spellings differ in fragments only, so all have one host and path.
    ruled = stored(with_rule(urls, rules), "ruled")
    aliases = connected_components(links.select(page_key(F.col("source")).alias("a"), page_key(F.col("target")).alias("b")))
    # In text order, allow comes before block.
    groups = aliases.join(ruled, aliases["node"] == ruled["page"]).groupBy("label").agg(F.min("verdict").alias("passed_on"))
    passed_on = aliases.join(groups, "label").select(F.col("node").alias("page"), "passed_on")
    return rows.join(ruled, "page", "left").join(passed_on, "page", "left") \
        .select("row", "host", "path", "rule", F.coalesce("verdict", "passed_on", F.lit("allow")).alias("verdict"))
