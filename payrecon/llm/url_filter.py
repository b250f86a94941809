"""Filtering urls by host, by path template and by rules.

The paths of a host form a tree. Segments that vary (numbers, hashes, long names, and
positions with many rare values) become ``*``, which leaves a few templates per host.
Sibling branches whose labelled pages are alike are merged, below every parent. A template is
rejected if the smoothed share of bad pages among its labelled ones is high: with few
labels the share stays near that of the whole crawl, so unknown hosts are let through.

Rules go first: each allows or blocks a host with its subdomains and a path prefix.
Everything here is built-in functions over counts per template.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.llm.shared import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PRIOR_WEIGHT = 10.0
REJECT = 0.5
MANY_VALUES = 50
RARE = 5
ALIKE = 1.96


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, query or fragment, A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule for the url as a struct of ``rule`` and ``verdict``, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """The path's segments; those with a digit or over 24 characters are variable."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike(r"\d") | (F.length(s) > 24), F.lit("*")).otherwise(s))


def _generalised(tree: DataFrame) -> DataFrame:
    """Adds ``template``: segments with many rare siblings below the same parent become ``*`` too."""
    tree = tree.withColumn("template", F.array().cast("array<string>"))
    done, depth, deepest = tree.where(F.size("segments") == 0), 0, tree.agg(F.max(F.size("segments"))).first()[0] or 0
    while depth < deepest:
        segment = F.get("segments", F.lit(depth))
        tree = tree.where(segment.isNotNull())
        children = tree.groupBy("host", "template", segment.alias("segment")).agg(F.sum("urls").alias("urls"))
        wide = children.groupBy("host", "template").agg(F.count("*").alias("values"), F.sum("urls").alias("below"))
        wide = wide.where((F.col("values") > MANY_VALUES) & (F.col("below") < RARE * F.col("values"))).select("host", "template", F.lit(True).alias("wide"))
        name = F.when(F.col("wide"), F.lit("*")).otherwise(segment)
        tree, depth = tree.join(wide, ["host", "template"], "left").withColumn("template", F.concat("template", F.array(name))).drop("wide"), depth + 1
        if depth % 4 == 0:
            tree = saved(tree, "deep-urls")
        done = done.unionByName(tree.where(F.size("segments") == depth))
    return done


def _merged(nodes: DataFrame, smoothed) -> DataFrame:
    """Adds ``branch``: the template, with ``~`` for each segment whose branch is like its siblings'.

    Segments are compared from the last to the first, each among the branches that differ in it alone.
    """
    nodes = nodes.withColumn("branch", F.col("template"))
    total = lambda name, *keys: F.sum(name).over(Window.partitionBy("host", *keys))
    for at in range(nodes.agg(F.max(F.size("template"))).first()[0] or 0, 0, -1):
        family = F.transform("branch", lambda s, k: F.when(k == at - 1, "~").otherwise(s))
        nodes = nodes.withColumn("family", family)
        n, b, own_n, own_b = (total(name, key) for key in ("family", "branch") for name in ("labelled", "bad"))
        nodes = nodes.withColumns({"n": n, "b": b, "own_n": own_n, "own_b": own_b}).withColumn("share", smoothed(F.col("b"), F.col("n")))
        # A branch stays apart if its own share differs from its siblings' by more than chance.
        noise = F.sqrt(F.col("share") * (1 - F.col("share")) / F.greatest("own_n", F.lit(1)))
        apart = (F.col("own_n") > 0) & (F.abs(F.col("own_b") / F.greatest("own_n", F.lit(1)) - F.col("share")) > ALIKE * noise)
        nodes = nodes.withColumn("branch", F.when(apart, F.col("branch")).otherwise(F.col("family"))).select("host", "template", "labelled", "bad", "branch")
        if at % 4 == 1 and at > 1:
            nodes = saved(nodes, "merged-branches")
    return nodes


def judge_templates(urls: DataFrame) -> DataFrame:
    """Every template of (host, segments, bad): its counts, the ``purity`` it is judged by, and whether it is ``rejected``.

    ``bad`` is 1 for bad pages, 0 for good ones and null for pages without a label.
    """
    tree = urls.groupBy("host", "segments").agg(F.count("*").alias("urls"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    tree = saved(_generalised(tree), "url-tree")
    total = tree.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).first()
    prior = (total["bad"] or 0) / max(1, total["labelled"] or 0)
    sums = [F.sum(c).alias(c) for c in ("labelled", "bad")]
    smoothed = lambda bad, n: (bad + PRIOR_WEIGHT * prior) / (n + PRIOR_WEIGHT)

    nodes = _merged(tree.groupBy("host", "template").agg(*sums), smoothed)
    branches = nodes.groupBy("host", "branch").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"))
    purity = branches.withColumn("purity", smoothed(F.col("b"), F.col("n")))
    # Where most labels are bad, a template without labels isn't: it must be worse than the crawl.
    purity = purity.withColumn("rejected", (F.col("purity") >= REJECT) & (F.col("b") > prior * F.col("n"))).drop("n", "b")
    judged = nodes.join(purity, ["host", "branch"]).select("host", "template", "purity", "rejected")
    return tree.select("host", "segments", "template").join(judged, ["host", "template"])


def filter_urls(pages: DataFrame, rules: list[Rule], bad: Column | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: the id, ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    ``bad`` labels pages (1 bad, 0 good, null unknown). A null url, or one without ``://``, has
    an empty host and path; it fits no rule and is judged by the pages that are like it.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), (F.lit(None) if bad is None else bad).cast("int").alias("bad"))
    urls = saved(urls.withColumn("segments", _segments(F.col("path"))), "urls")
    judged = judge_templates(urls)
    found = urls.join(judged, ["host", "segments"], "left").withColumn("found", matching_rule(rules, F.col("host"), F.col("path")))
    own = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return found.select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity",
    )
