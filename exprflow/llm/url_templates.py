"""URL verdicts: explicit host and path rules first, then a tree of path templates learned per host.

The tree starts from the path shapes of each host, with runs of digits already
generalised. From the first segment to the last, a branch keeps its own name
only if it has a few labelled pages and these are bad at a rate that differs
clearly from its siblings'; all other branches merge into a wildcard. A template whose smoothed share of bad pages is too high is
blocked.

All statistics are sums over ``(host, shape)`` rows, grouped before they are
joined, so one host may hold any share of the pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprflow.session import ensure_checkpoint_dir

FEWEST_LABELLED = 10
CLEAR_Z = 2.6
PRIOR_PAGES = 10.0
MOST_BAD = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased (A-Z), and path of a url; both empty without a ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule ``(verdict, host, path)`` that fits, or nulls.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, on_host, on_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on_host) | host.endswith("." + on_host)) & path.startswith(on_path)
        name, verdict = F.when(fits, on_host + on_path).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def _shape(path: Column) -> Column:
    """The segments of a path, digits generalised, with single slashes between them."""
    return F.array_join(F.filter(F.split(F.regexp_replace(path, r"\d+", "*"), "/"), lambda s: s != ""), "/")


def template_verdicts(pages: DataFrame) -> DataFrame:
    """Learn templates from ``pages(host, path, labelled, bad)``, the last two 0 or 1 a page.

    Returns for each ``host`` and path ``shape`` its ``template``, ``bad_share``
    (smoothed towards the host's, and that towards all pages') and ``verdict``.
    """
    sums = [F.sum(c).alias(c) for c in ("labelled", "bad")]
    # Each level reads the one before several times, so each is written once.
    ensure_checkpoint_dir(pages.sparkSession)
    growing = (pages.select("host", _shape(F.col("path")).alias("shape"), "labelled", "bad")
               .groupBy("host", "shape").agg(*sums).withColumn("template", F.lit("")).checkpoint())
    shapes, level = None, 0
    while shapes is None or not growing.isEmpty():
        parts = F.split("shape", "/")
        named = growing.withColumn("name", F.coalesce(F.get(parts, F.lit(level)), F.lit("")))
        branches = named.groupBy("host", "template", "name").agg(*sums)
        total = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("labelled", "bad")])
        others = F.col("all_labelled") - F.col("labelled")
        rate = F.col("all_bad") / F.nullif("all_labelled", F.lit(0))
        apart = F.try_divide(F.abs(F.try_divide("bad", "labelled") - F.try_divide(F.col("all_bad") - F.col("bad"), others)),
                             F.sqrt(rate * (1 - rate) * (F.try_divide(F.lit(1.0), "labelled") + F.try_divide(F.lit(1.0), others))))
        keeps = (F.col("labelled") >= FEWEST_LABELLED) & (F.coalesce(apart, F.lit(0.0)) >= CLEAR_Z)
        # Where too few pages are labelled, or all alike, no branch further down can keep its name.
        alike = (F.col("all_labelled") < FEWEST_LABELLED) | (F.col("all_bad") == 0) | (F.col("all_bad") == F.col("all_labelled"))
        steps = branches.join(total, ["host", "template"]).select("host", "template", "name", keeps.alias("keeps"), alike.alias("alike"))
        step = (F.when(F.col("name") == "", "").when(F.col("alike"), F.repeat(F.lit("/*"), F.size(parts) - level))
                .otherwise(F.concat(F.lit("/"), F.when(F.col("keeps"), F.col("name")).otherwise("*"))))
        stepped = (named.join(steps, ["host", "template", "name"])
                   .select("host", "shape", "labelled", "bad", F.concat("template", step).alias("template"),
                           ((F.col("name") == "") | F.col("alike")).alias("ended")).checkpoint())
        ended = stepped.where("ended").drop("ended")
        shapes = shapes.unionByName(ended) if shapes else ended
        growing, level = stepped.where("not ended").drop("ended"), level + 1

    templates = shapes.groupBy("host", "template").agg(*sums)
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("bad").alias("host_bad"))
    overall = hosts.agg(F.coalesce(F.try_divide(F.sum("host_bad"), F.sum("host_labelled")), F.lit(0.0)).alias("rate"))
    host_share = (F.col("host_bad") + PRIOR_PAGES * F.lit(overall.first()["rate"])) / (F.col("host_labelled") + PRIOR_PAGES)
    judged = (templates.join(hosts.select("host", host_share.alias("host_share")), "host")
              .withColumn("bad_share", (F.col("bad") + PRIOR_PAGES * F.col("host_share")) / (F.col("labelled") + PRIOR_PAGES))
              .select("host", "template", "bad_share", F.when(F.col("bad_share") > MOST_BAD, "block").otherwise("allow").alias("verdict")))
    return shapes.select("host", "shape", "template").join(judged, ["host", "template"])


def judge(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Verdict on each url of ``pages(page_id, url)``: the longest fitting rule's, else its template's.

    ``labels(page_id, bad)`` tells of some pages whether they are bad (1) or not
    (0); nulls count as no label, and a page with several as bad if one says so.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``template``, ``bad_share``
    and ``verdict``. A null url, or one without ``://``, has an empty host and
    path. Other input columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    rule, says = rule_for(F.col("host"), F.col("path"), rules)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = labels.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").cast("int").alias("bad"))
    learned = template_verdicts(urls.join(known, "page_id", "left").select(
        "host", "path", F.col("bad").isNotNull().cast("int").alias("labelled"), F.coalesce("bad", F.lit(0)).alias("bad")))
    return (urls.select("*", rule.alias("rule"), says.alias("says"), _shape(F.col("path")).alias("shape"))
            .join(learned, ["host", "shape"], "left")
            .select("page_id", "host", "path", "rule", "template", "bad_share", F.coalesce("says", "verdict").alias("verdict")))
