"""Judge URLs by rules and, where none fits, by a tree of path templates learned for each host.

Rules label the URLs that they fit. A host's paths form a tree of segments. Segments that vary (with digits,
very long, or seldom seen) become a wildcard, and so do branches whose labels differ from those of
their parent by no more than chance. A branch without labels never joins one that has some. Each path then has a template, and a
template is rejected if most of its labelled pages are blocked, after smoothing.

A second tree holds the paths of all hosts together. The smoothing draws a host's templates towards the shares found there, and
paths of which a host has no labels are judged by it alone, so a host without rules profits from what is known of others.
Both trees are built from counts of distinct path shapes, so a host with a large part of all pages costs no more than its shapes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.staging import staged

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for all hosts together; no host has a slash.
_ALL_HOSTS = "/"
#: (host, path, verdict); a rule fits the host and its subdomains where the path starts with the rule's.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty if there is no ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty if there is no ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; null if none does."""
    name = verdict = F.lit(None).cast("string")
    for site, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        name, verdict = F.when(fits, F.lit(site + start)).otherwise(name), F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def path_templates(shapes: DataFrame, least_pages: int = 20, deviation: float = 3.0) -> DataFrame:
    """Add ``template`` to counted path shapes (host, shape: array of segments, n, labelled, blocked).

    From the first segment down, a branch keeps its own name if it has ``least_pages`` pages
    and its share of blocked labels is over ``deviation`` standard errors from its
    parent's. All other branches with labelled pages merge into one wildcard. Beside them, a branch without labelled pages
    stays by itself, with ``?`` as the name of its varying segments: nothing shows that it is like the others. A branch
    whose pages have no labels, or all have the same one, is not divided further: one wildcard stands for the rest of its paths.
    """
    node, counts = ["host", "template"], ["n", "labelled", "blocked"]
    open_paths, parts, level = shapes.withColumn("template", F.lit("")), [], 0
    while not parts or not open_paths.isEmpty():
        here = open_paths.withColumn("step", F.coalesce(F.get("shape", F.lit(level)), F.lit("")))
        branches = here.groupBy(*node, "step").agg(*(F.sum(c).alias(c) for c in counts))
        parents = branches.groupBy(*node).agg(*(F.sum(c).alias(f"all_{c}") for c in counts))
        differ = (F.col("all_labelled") < F.col("all_n")) | F.col("all_blocked").between(F.lit(1), F.col("all_labelled") - 1)
        share = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
        apart = (F.pow(F.col("blocked") - F.col("labelled") * share, 2) > deviation ** 2 * F.col("labelled") * F.greatest(share * (1 - share), F.lit(0.01)))
        own = (F.when(F.col("labelled") == 0, F.when(F.col("step") == "*", "?").otherwise(F.col("step")))
               .when((F.col("n") >= least_pages) & apart, F.col("step")).otherwise("*"))
        names = branches.join(parents, node).select(
            *node, "step", ((F.col("all_labelled") > 0) & differ & (F.col("step") != "")).alias("divided"), own.alias("own"))
        name = F.when(F.col("step") == "", "").when(F.col("divided"), F.concat(F.lit("/"), "own")).otherwise("/*")
        named = staged(here.join(names, [*node, "step"]).withColumn("template", F.concat("template", name)).drop("step", "own"), "path_templates")
        parts.append(named.where(~F.col("divided")).drop("divided"))
        open_paths, level = named.where("divided").drop("divided"), level + 1
    return reduce(DataFrame.unionByName, parts)


def judged_shapes(shapes: DataFrame, most_blocked: float, smoothing: float) -> DataFrame:
    """Template and ``rejected`` for every counted path shape of every host (see judge_urls)."""
    counts = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    together = shapes.groupBy(F.lit(_ALL_HOSTS).alias("host"), "shape").agg(*counts)
    tree = staged(path_templates(staged(shapes.unionByName(together), "path_shapes")), "path_tree")
    common, own = tree.where(F.col("host") == _ALL_HOSTS).drop("host"), tree.where(F.col("host") != _ALL_HOSTS)
    overall = common.agg(F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0

    def smoothed(towards: Column) -> Column:
        return (F.sum("blocked") + smoothing * towards) / (F.sum("labelled") + smoothing)

    # No labelled page of the template on any host: nothing speaks against it.
    expected = F.when(F.sum("labelled") > 0, smoothed(F.lit(overall))).otherwise(0.0)
    common = common.select("shape", "template").join(common.groupBy("template").agg(expected.alias("common_share")), "template")
    own = own.join(common.withColumnRenamed("template", "common"), "shape")
    shares = own.groupBy("host", "template").agg(
        (F.sum("labelled") > 0).alias("known"), smoothed(F.sum(F.col("n") * F.col("common_share")) / F.sum("n")).alias("own_share"))
    return own.join(shares, ["host", "template"]).select(
        "host", "shape", F.when(F.col("known"), F.col("template")).otherwise(F.concat(F.lit("*"), "common")).alias("template"),
        (F.when(F.col("known"), F.col("own_share")).otherwise(F.col("common_share")) > most_blocked).alias("rejected"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, most_blocked: float = 0.5, smoothing: float = 5.0) -> DataFrame:
    """Add host, path, rule, template and verdict (allow or block) to every row with a ``url``.

    A rule's verdict stands. Else the template of the URL decides: it is blocked if
    (blocked + smoothing * expected share) / (labelled + smoothing) exceeds ``most_blocked``. The expected share is that of the same
    paths on all hosts, itself smoothed towards the share of all labelled pages. A path of which the host has no labelled pages gets the
    template of all hosts, written with a leading ``*``, and is judged by the expected share; it is allowed if no host has labels for it.
    A null url, or one without ://, has an empty host and path and is judged like any other.
    Columns of the same names are replaced. An empty table gives an empty result.
    """
    names = ["host", "path", "rule", "template", "verdict"]
    rows = pages.select(F.struct(*(c for c in pages.columns if c not in names)).alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, says = fitting_rule(F.col("host"), F.col("path"), rules)
    def varies(s: Column) -> Column:
        return s.rlike("[0-9%]") | (F.length(s) > 32)

    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = rows.withColumn("rule", rule).withColumn("says", says).withColumn(
        "shape", F.transform(segments, lambda s: F.when(varies(s), "*").otherwise(s)))
    shapes = rows.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count("says").alias("labelled"), F.count_if(F.col("says") == "block").alias("blocked"))
    judged = judged_shapes(staged(shapes, "host_shapes"), most_blocked, smoothing)
    return (rows.join(judged, ["host", "shape"], "left")
            .withColumn("verdict", F.coalesce("says", F.when(F.col("rejected"), "block").otherwise("allow")))
            .select("page.*", *names))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule, template and verdict of every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).drop("url")
