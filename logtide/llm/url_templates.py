"""Allowing and blocking URLs by rules and by templates learned from them.

Curated rules decide on the URLs they fit, and those URLs are the labels from
which the rest is judged.  The paths of a host form a tree.  Segments that vary
- numbers, ids, values that are rare at their place - are wildcards, so that the
tree has few branches however many pages a host has.  Segments that a rule names
are never wildcards: only their pages have its labels, so they are unlike the
other rare ones.  A branch whose share of
blocked pages is statistically like its parent's merges into the parent.  What
is left is a template, rejected if its smoothed share of allowed pages, its
purity, is too low.  A branch without labelled pages gives no reason to block it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.session import checkpointed

#: Host, start of the path, verdict.  A rule holds for subdomains, too; the longest one wins.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]
#: A value is kept if at least this share of the host's pages has it at its place.
COMMON_SHARE = 0.01
#: Deviations by which a branch's share of blocked pages has to differ from its parent's.
DEVIATIONS = 2.0
#: Purity that a template has before any labelled page, the weight of that in pages, and the least purity allowed.
PRIOR_PURITY, PRIOR_PAGES, MIN_PURITY = 0.8, 2.0, 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path without query and fragment; both empty without ``://``."""
    after = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    after = F.coalesce(after, F.lit(""))
    return (F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def _by_rules(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The rule that fits, written as host and path, and its verdict; null if none does."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule[0] + rule[1]), rule))
    rule = verdict = F.lit(None).cast("string")
    for its_host, start, its_verdict in reversed(longest_first):
        fits = ((host == its_host) | host.endswith(f".{its_host}")) & path.startswith(start)
        rule = F.when(fits, F.lit(its_host + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(its_verdict)).otherwise(verdict)
    return rule, verdict


def _segments(path: Column) -> Column:
    return F.filter(F.split(path, "/"), lambda s: s != "")


def _named(rule: Column) -> Column:
    """The segments that a rule names, none without a rule."""
    return F.coalesce(_segments(F.regexp_extract(rule, "/.*", 0)), F.array().cast("array<string>"))


def _shape(path: Column, named: Column) -> Column:
    """The segments of a path: those of its rule as named there, other numbers and ids as wildcards.

    A rule may name only the start of a segment; a wildcard then follows it.
    """
    def one(s: Column, k: Column) -> Column:
        name = F.get(named, k)
        return (F.when(s == name, s).when(name.isNotNull(), F.concat(name, F.lit("*")))
                .when(s.rlike(r"[0-9]") | (F.length(s) > 40), F.lit("*")).otherwise(s))
    return F.transform(_segments(path), one)


def _templates(judged: DataFrame) -> DataFrame:
    """``host, shape, pages, allowed, blocked, branches``: each shape's branches, rare segments as wildcards."""
    shapes = checkpointed(judged.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.max("n_named").alias("n_named"), F.count_if(F.col("verdict") == "allow").alias("allowed"),
        F.count_if(F.col("verdict") == "block").alias("blocked")))
    hosts = shapes.groupBy("host").agg(F.sum("pages").alias("host_pages"))
    common = (shapes.select("host", "pages", "n_named", F.posexplode("shape").alias("level", "segment"))
              .groupBy("host", "level", "segment").agg(F.sum("pages").alias("pages"), F.bool_or(F.col("level") < F.col("n_named")).alias("named"))
              .join(hosts, "host").where(F.col("named") | (F.col("pages") >= COMMON_SHARE * F.col("host_pages")))
              .groupBy("host").agg(F.collect_set(F.concat_ws("/", F.col("level").cast("string"), "segment"))
                                   .alias("common")))
    kept = F.transform("shape", lambda s, k: F.when(
        F.array_contains(F.col("common"), F.concat_ws("/", k.cast("string"), s)), s).otherwise("*"))
    branches = F.transform(F.sequence(F.lit(0), F.size("kept")), lambda n: F.concat(
        F.lit("/"), F.array_join(F.slice("kept", 1, n), "/")))
    return (shapes.join(common, "host", "left").withColumn("kept", F.coalesce(kept, "shape"))
            .select("host", "shape", "pages", "allowed", "blocked", branches.alias("branches")))


def template_purity(judged: DataFrame) -> DataFrame:
    """``host, shape, template, purity`` for every shape of path on a host."""
    shapes = checkpointed(_templates(judged))
    parent = F.when(F.col("level") > 0, F.element_at("branches", F.greatest(F.col("level"), F.lit(1))))
    nodes = (shapes.select("host", "allowed", "blocked", "branches", F.posexplode("branches").alias("level", "branch"))
             .groupBy("host", "level", "branch", parent.alias("parent"))
             .agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))
    nodes = checkpointed(nodes)
    above = nodes.select("host", (F.col("level") + 1).alias("level"), F.col("branch").alias("parent"),
                         F.col("allowed").alias("all_allowed"), F.col("blocked").alias("all_blocked"))
    n, all_n = F.col("allowed") + F.col("blocked"), F.col("all_allowed") + F.col("all_blocked")
    share = F.col("all_blocked") / all_n
    deviation = F.sqrt(F.greatest(share * (1 - share), 1 / (4 * all_n)) / n)
    alike = (n > 0) & (all_n > 0) & (F.abs(F.col("blocked") / n - share) <= DEVIATIONS * deviation)
    own = (nodes.join(above, ["host", "level", "parent"], "left")
           .where(~F.coalesce(alike, F.lit(False)))
           .select("host", "level", "branch",
                   ((F.col("allowed") + PRIOR_PURITY * PRIOR_PAGES) / (n + PRIOR_PAGES)).alias("purity")))
    return (shapes.select("host", "shape", F.posexplode("branches").alias("level", "branch"))
            .join(own, ["host", "level", "branch"]).groupBy("host", "shape")
            .agg(F.max_by(F.struct(F.col("branch").alias("template"), "purity"), "level").alias("deepest"))
            .select("host", "shape", "deepest.*"))


def url_verdicts(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every page.

    ``rule`` is null where none fits; the verdict is then the template's.  URLs
    that are null or have no ``://`` have an empty host and path, a template of
    their own.  Repeated pages count as often as they occur.  ``rules`` are few
    and written into the plan.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = _by_rules(F.col("host"), F.col("path"), rules or RULES)
    judged = (parsed.select("*", rule.alias("rule"), verdict.alias("verdict"))
              .select("*", _shape(F.col("path"), _named(F.col("rule"))).alias("shape"),
                      F.size(_named(F.col("rule"))).alias("n_named")))
    learned = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return (judged.join(template_purity(judged), ["host", "shape"])
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"),
                    "template", "purity"))
