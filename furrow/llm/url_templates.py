"""URL filter: allow and block rules, and path templates learned from examples.

Every host has a tree of path segments.  Urls that a rule decides are its
labelled examples, and so are pages known to be good or bad by themselves.  Level by level, a segment stays literal only if its share
of blocked examples differs clearly from that of its siblings; all others
with examples, numbers and other variable segments among them, merge into one
wildcard branch.  Segments without any example say nothing about being
blocked, whatever their siblings are, and form a branch of their own.  A
template is rejected if it has examples and their blocked share, smoothed
towards that of its host and of all hosts, is high enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.session import saved

LEVELS = 4
WILDCARD = "*"
#: Stands for all segments without examples; no path holds this character.
UNKNOWN = "?"
MIN_EXAMPLES = 5
#: Squared z value from which a branch counts as different from its siblings.
DIFFERENT = 6.6
PRIOR = 5.0
REJECT_FROM = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or a url without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits, or null.

    A rule ``name/path`` fits the host ``name`` and its subdomains if the
    url's path starts with ``/path``.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _generalise(rows: DataFrame, level: int) -> DataFrame:
    """Extend ``template`` by the segment of ``level``, literal where its examples differ from its siblings', else a wildcard.

    Segments without examples become ``UNKNOWN``.
    """
    segment = F.get("segments", level)
    seen = rows.where(F.size("segments") > level).groupBy("host", "template", segment.alias("segment")).agg(
        F.sum(F.col("blocked")).alias("bad"), F.count("blocked").alias("n"), F.count("*").alias("pages")).where(F.col("n") > 0)
    parents = seen.groupBy("host", "template").agg(F.sum("bad").alias("all_bad"), F.sum("n").alias("all_n"))
    rest_n, rest_bad = F.col("all_n") - F.col("n"), F.col("all_bad") - F.col("bad")
    pooled = F.col("all_bad") / F.col("all_n")
    spread = pooled * (1 - pooled) * (1 / F.col("n") + 1 / F.greatest(rest_n, F.lit(1)))
    gap = F.col("bad") / F.col("n") - rest_bad / F.greatest(rest_n, F.lit(1))
    differs = (F.col("n") >= MIN_EXAMPLES) & (rest_n >= MIN_EXAMPLES) & (gap * gap > DIFFERENT * spread)
    # An example's own segment has an example, so other wildcard segments are listed only where undecided pages share them.
    known = seen.join(parents, ["host", "template"]).withColumn("literal", differs) \
        .where(F.col("literal") | (F.col("pages") > F.col("n"))).select("host", "template", "segment", "literal")
    keyed = rows.withColumn("segment", segment)
    name = F.when(F.col("literal"), F.col("segment")) \
        .when(F.col("literal").isNotNull() | F.col("blocked").isNotNull(), F.lit(WILDCARD)).otherwise(F.lit(UNKNOWN))
    step = F.when(F.col("segment").isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), name))
    return keyed.join(known, ["host", "template", "segment"], "left") \
        .withColumn("template", F.concat("template", step)).drop("segment", "literal")


def judge_urls(urls: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               levels: int = LEVELS, bad: Column | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every row.

    ``bad`` tells from the columns of ``urls`` whether a page is bad by itself,
    null if unknown; it makes examples of the urls that no rule decides.
    ``verdict`` is the rule's where one fits; else ``block`` if the smoothed
    share of blocked examples of the url's template reaches ``REJECT_FROM`` and
    its host has at least ``MIN_EXAMPLES`` examples, otherwise ``allow``.  A
    template without examples is allowed; its ``purity`` is the share over all
    hosts.  Segments beyond ``levels`` do not tell templates apart.  Null urls
    and urls without a host share one empty host.
    """
    host, path = host_and_path(F.col(url_col))
    rows = urls.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"),
                       F.when(matched_rule(host, path, rules).isNull(), F.lit(None) if bad is None else bad).cast("int").alias("_bad"))
    rows = rows.withColumn("_m", matched_rule(F.col("host"), F.col("path"), rules))
    rows = rows.select("page_id", "host", "path", F.col("_m.rule").alias("rule"), F.col("_m.verdict").alias("decided"),
                       F.filter(F.split("path", "/"), lambda s: s != "").alias("segments"), F.lit("").alias("template"),
                       F.coalesce((F.col("_m.verdict") == "block").cast("int"), F.col("_bad")).alias("blocked"))
    rows = saved(rows, "url-tree")
    for level in range(levels):
        rows = saved(_generalise(rows, level), "url-tree")

    overall = rows.agg(F.avg("blocked")).first()[0] or 0.0
    smoothed = lambda bad, n, prior: (bad + PRIOR * prior) / (n + PRIOR)
    templates = rows.groupBy("host", "template").agg(F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"), F.count("blocked").alias("n"))
    hosts = templates.groupBy("host").agg(F.sum("n").alias("examples"), smoothed(F.sum("bad"), F.sum("n"), F.lit(overall)).alias("host_share"))
    prior = F.when(F.col("n") > 0, F.col("host_share")).otherwise(F.lit(overall))
    purity = templates.join(hosts, "host").select(
        "host", "template", "n", "examples", smoothed(F.col("bad"), F.col("n"), prior).alias("purity"))
    judged = rows.join(purity, ["host", "template"])
    learned = F.when((F.col("n") > 0) & (F.col("purity") >= REJECT_FROM) & (F.col("examples") >= MIN_EXAMPLES), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "template", "purity")
