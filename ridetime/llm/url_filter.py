"""URL filter: host and path rules, and a tree of path templates for what no rule covers.

The urls that a rule decides are the labels. Per host, path segments that vary
from url to url become wildcards, which leaves a tree of templates as deep as the
paths. Sibling branches whose shares of blocked urls do not differ statistically
count together. Each branch's share is smoothed towards its parent's, and
templates that are mostly blocked with enough evidence reject their urls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.llm.store import stored, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_part(number: int) -> Column:
    """Host (1) or path (2) of ``url``; empty for a null or a url without ``://``."""
    return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", number), F.lit(""))


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits: the url's host or a parent domain of it, and a beginning of its path."""

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))

    return F.coalesce(*(F.when(fits(rule), rule) for rule in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


def segment_names(urls: DataFrame, most_names: int, stands_out: float, least_urls: int) -> DataFrame:
    """``(host, names)``: by place in a host's paths, the segments there that keep their names.

    All places are counted at once, however deep the paths are.
    """
    segments = urls.select("host", F.posexplode("parts").alias("level", "segment")).groupBy("host", "level", "segment").agg(F.count("*").alias("urls"))
    segments = stored(segments, "segments")
    places = segments.groupBy("host", "level").agg(F.count("*").alias("values"), F.sum("urls").alias("all_urls"))
    often = F.greatest(stands_out * F.col("all_urls") / F.col("values"), F.col("all_urls") / 1000)
    # Most values of a varying place are rare and leave before the join.
    named = segments.where((F.col("urls") >= least_urls) & (F.col("segment") != "")).join(places, ["host", "level"])
    named = named.where((F.col("values") <= most_names) | (F.col("urls") >= often)).groupBy("host", "level").agg(F.collect_list("segment").alias("names"))
    return named.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("level", "names"))).alias("names"))


def branch_labels(templates: DataFrame, alike: float) -> DataFrame:
    """Labels of each branch of the tree, ``(node, n, group_b, group_n)``, those of siblings with a like share included.

    ``templates(nodes, b, n)`` has the numbers of all branches on a template's
    way, the host first, and its own labels.
    """
    steps = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), F.get("nodes", i - 1).alias("parent")))
    nodes = templates.select(F.inline(steps), "b", "n").groupBy("node", "parent").agg(F.sum("b").alias("b"), F.sum("n").alias("n"))
    nodes = nodes.withColumn("rate", F.when((F.col("n") >= 3) & F.col("parent").isNotNull(), F.col("b") / F.col("n")))
    siblings = Window.partitionBy("parent").orderBy("rate", "node")
    before_b, before_n = F.lag("b").over(siblings), F.lag("n").over(siblings)
    pooled = (F.col("b") + before_b) / (F.col("n") + before_n)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / before_n))
    # Branches with few labels have no rate; they are taken out first, as none of them joins a group.
    judged = nodes.where("rate is not null").withColumn("apart", F.coalesce(F.col("rate") - F.lag("rate").over(siblings) > alike * error, F.lit(True)).cast("int"))
    group = Window.partitionBy("parent", "group")
    judged = judged.withColumn("group", F.sum("apart").over(siblings)).select(
        "node", "n", F.sum("b").over(group).alias("group_b"), F.sum("n").over(group).alias("group_n"))
    return judged.union(nodes.where("rate is null").select("node", "n", "b", "n"))


def with_templates(urls: DataFrame, most_names: int = 20, stands_out: float = 10.0, least_urls: int = 3, strength: float = 4.0, alike: float = 1.96) -> DataFrame:
    """Adds to ``urls(host, path, ruled, ...)`` each url's ``template`` and the template's smoothed ``share`` of blocked urls.

    A place in a host's paths varies if it has more than ``most_names``
    different segments. ``*`` then stands for them, except for those that have
    ``stands_out`` times as many urls as the average one, and at least a
    thousandth of all urls there. So the number of names at a place is bounded,
    whatever the size of the crawl. No segment with fewer than ``least_urls``
    urls keeps its name. An empty last segment marks the end of the url.

    Starting at the share of all labelled urls, each branch adds ``strength``
    urls of its parent's share to its own labels. Siblings with at least three
    labels each count together while two neighbours in order of share differ by
    less than ``alike`` standard errors.

    The number of Spark jobs does not depend on the depth of the paths.
    """
    parts = F.split(F.concat(F.regexp_replace("path", "^/", ""), F.lit("/")), "/")
    urls = stored(urls.withColumn("parts", parts), "urls")
    names = segment_names(urls, most_names, stands_out, least_urls)
    general = F.transform("parts", lambda x, i: F.when((x == "") | F.array_contains(F.try_element_at("names", i), x), x).otherwise("*"))
    urls = stored(urls.join(names, "host", "left").withColumn("template", F.array_join(general, "/")).drop("parts", "names"), "urls")

    templates = urls.groupBy("host", "template").agg(F.count_if(F.col("ruled") == "block").alias("b"), F.count("ruled").alias("n"))
    way = F.split("template", "/")
    nodes = F.transform(F.sequence(F.lit(0), F.size(way)), lambda k: F.xxhash64("host", k, F.array_join(F.slice(way, F.lit(1), k), "/")))
    templates = stored(templates.withColumn("nodes", nodes), "templates")
    bad, known = templates.agg(F.sum("b"), F.sum("n")).first()
    start = F.struct(F.lit(-1).cast("long").alias("n"), F.lit(((bad or 0) + 1) / ((known or 0) + 4)).alias("share"))

    def towards_parent(parent: Column, branch: Column) -> Column:
        share = (branch["group_b"] + strength * parent["share"]) / (branch["group_n"] + strength)
        # A branch that has all labels of its parent adds no evidence.
        return F.struct(branch["n"].alias("n"), F.when(branch["n"] == parent["n"], parent["share"]).otherwise(share).alias("share"))

    steps = templates.select("host", "template", F.posexplode("nodes").alias("level", "node")).join(branch_labels(templates, alike), "node")
    steps = steps.groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("level", "n", "group_b", "group_n"))).alias("steps"))
    shares = steps.select("host", "template", F.aggregate("steps", start, towards_parent)["share"].alias("share"))
    return urls.join(stored(shares, "shares"), ["host", "template"])


def judge_urls(pages: DataFrame, rules: dict[str, str], most_blocked: float = 0.7) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, share)`` for each row of ``pages(page_id, url)``.

    A rule decides where one fits; elsewhere a url is blocked if its template's
    smoothed share of blocked urls is over ``most_blocked``. Urls without a host
    form a host of their own. Repeated rows are judged alike. An empty table
    gives an empty result.
    """
    host = F.translate(url_part(1), UPPER, LOWER)
    urls = pages.select("page_id", host.alias("host"), url_part(2).alias("path")).withColumn("rule", longest_rule(rules))
    ruled = reduce(lambda done, x: done.when(F.col("rule") == x[0], x[1]), rules.items(), F.when(F.lit(False), ""))
    judged = with_templates(urls.withColumn("ruled", ruled))
    verdict = F.coalesce("ruled", F.when(F.col("share") > most_blocked, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "share")


def url_verdicts(spark, sf_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(table(spark, sf_dir, "pages"), RULES)
