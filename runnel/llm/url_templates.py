"""URL filtering with explicit rules and, for the rest, a tree of path templates.

The tree learns from the urls that the rules decide. Under every host, path segments that
look like identifiers become wildcards, as do positions with many rarely repeated values.
Sibling branches whose share of blocked urls does not differ significantly from the host's
are merged, and a template is rejected when its smoothed share of blocked urls is high.

All statistics are kept per template, never per url, and combined before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import free_name
from runnel.sources.tables import read_table

# (verdict, host and path); a rule fits its host and all subdomains.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEPTH = 3
WILDCARD = "*"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in ASCII lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as (rule, verdict); null where none does.

    ``rules`` become one expression, so keep them to a few hundred.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def segment_shapes(path: Column, depth: int = DEPTH) -> Column:
    """The first ``depth`` path segments, with identifiers turned into wildcards; what lies
    deeper is one ``**``. A file ending stays: ``474.html`` becomes ``*.html``."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    shapes = F.transform(F.slice(parts, 1, depth), lambda s: F.regexp_replace(
        s, r"^(?:\d+|(?=[^.]*\d)[0-9a-fA-F-]{8,}|(?=[^.]*\d)[^.]{24,})(?=\.[A-Za-z]{1,5}$|$)", WILDCARD))
    return F.when(F.size(parts) > depth, F.concat(shapes, F.array(F.lit("**")))).otherwise(shapes)


def path_templates(urls: DataFrame, depth: int = DEPTH, many_values: int = 20, mean_repeats: float = 3.0,
                   similar_z: float = 2.0, smoothing: float = 5.0) -> DataFrame:
    """Templates with their purity, from rows of (host, shapes, verdict); verdict is null where unlabelled.

    Returns host, shapes, template and ``blocked_share``, one row per distinct (host, shapes).
    A position is generalised if it takes at least ``many_values`` values, each in at most
    ``mean_repeats`` urls on average. A top-level branch stays apart if its blocked share is
    over ``similar_z`` standard errors from its host's. ``smoothing`` labelled urls with the
    share of the host (and for the host, of all urls) are added to each template.
    """
    blocked = F.sum((F.col("verdict") == "block").cast("long"))
    tree = (urls.groupBy("host", "shapes")
            .agg(F.count("*").alias("n"), F.count("verdict").alias("labelled"),
                 F.coalesce(blocked, F.lit(0)).alias("blocked"))
            .withColumn("template", F.col("shapes")))
    for level in range(depth):
        # Level by level, so that a position is judged below its generalised parents.
        parent = F.slice("template", 1, level) if level else F.array().cast("array<string>")
        tree = tree.withColumn("parent", parent).withColumn("value", F.get("template", F.lit(level)))
        values = (tree.filter(F.col("value").isNotNull()).groupBy("host", "parent", "value").agg(F.sum("n").alias("n"))
                  .groupBy("host", "parent").agg(F.count("*").alias("n_values"), F.sum("n").alias("n_urls")))
        variable = (values.filter((F.col("n_values") >= many_values)
                                  & (F.col("n_urls") <= mean_repeats * F.col("n_values")))
                    .select("host", "parent", F.lit(True).alias("variable")))
        tree = (tree.join(variable, ["host", "parent"], "left")
                .withColumn("template", F.when(F.col("variable") & F.col("value").isNotNull(), F.concat(
                    F.slice("template", 1, level) if level else F.array().cast("array<string>"),
                    F.array(F.lit(WILDCARD)), F.slice("template", level + 2, depth + 1))).otherwise(F.col("template")))
                .drop("parent", "value", "variable"))

    overall = tree.groupBy().agg(F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled")).first()
    prior = ((overall.all_blocked or 0) + 0.5) / ((overall.all_labelled or 0) + 1.0)
    hosts = tree.groupBy("host").agg(
        ((F.sum("blocked") + smoothing * prior) / (F.sum("labelled") + smoothing)).alias("host_share"))

    # Merge similar siblings: a top-level branch that looks like its host joins the common branch.
    branch = F.coalesce(F.get("template", F.lit(0)), F.lit(""))
    branches = (tree.groupBy("host", branch.alias("branch"))
                .agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l")).join(hosts, "host"))
    labelled = F.nullif(F.col("l"), F.lit(0))
    spread = F.sqrt(F.col("host_share") * (1 - F.col("host_share")) / labelled)
    apart = F.abs(F.col("b") / labelled - F.col("host_share")) > similar_z * spread
    branches = branches.select("host", "branch", "host_share", F.coalesce(apart, F.lit(False)).alias("apart"))
    tree = (tree.withColumn("branch", branch).join(branches, ["host", "branch"])
            .withColumn("template", F.when(F.col("apart") | (F.size("template") == 0), F.col("template"))
                        .otherwise(F.concat(F.array(F.lit(WILDCARD)), F.slice("template", 2, depth + 1)))))
    purity = (tree.groupBy("host", "template", "host_share")
              .agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l"))
              .select("host", "template", ((F.col("b") + smoothing * F.col("host_share"))
                                           / (F.col("l") + smoothing)).alias("blocked_share")))
    return tree.select("host", "shapes", "template").join(purity, ["host", "template"])


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, block_share: float = 0.6,
                **tree_options) -> DataFrame:
    """Judge every row's ``url``: adds host, path, rule, verdict, template and blocked_share.

    The longest fitting rule decides; elsewhere a template whose smoothed share of blocked urls
    reaches ``block_share`` is blocked. A null url, or one without ``://``, has an empty host and
    path and is judged like any other host. Repeated rows get equal answers; without any labelled
    url all shares are one half, and nothing is blocked.
    """
    taken = {"host", "path", "rule", "verdict", "template", "blocked_share"}
    kept = [c for c in pages.columns if c.lower() not in taken]
    host, path, shapes = url_host(F.col("url")), url_path(F.col("url")), free_name(pages, "shapes")
    judged = pages.select(*kept, host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", rule.alias("rule"), verdict.alias("verdict"), segment_shapes(F.col("path")).alias(shapes))
    templates = path_templates(judged.select("host", F.col(shapes).alias("shapes"), "verdict"), **tree_options)
    learned = F.when(F.col("blocked_share") >= block_share, "block").otherwise("allow")
    return judged.join(templates.withColumnRenamed("shapes", shapes), ["host", shapes], "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"),
        F.concat("host", F.lit("/"), F.array_join("template", "/")).alias("template"), "blocked_share")


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its url."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")
