"""URL filtering with rules and a tree of path templates learned per host.

Where one place of a host's tree has many segments, those with few pages become
wildcards; a section with enough pages to be judged by itself stays apart.
Branches whose labelled share of bad pages does not differ from
their siblings' are merged and judged together. A template is rejected when its
smoothed share of bad pages is above one half. One without labels is judged by
its whole host. Pages of a blocked section say nothing about other sections, so
they count only where a template's bad pages spread over several branches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 4  # path segments that get a level of their own; deeper ones share the last
RARE, FEW, MANY = 0.05, 30, 20  # a segment with a smaller share and fewer pages than these is a value, not a branch, where there are more segments
SIMILAR = 1.96  # standard errors by which merged branches may differ
SPREAD = 3  # branches with bad pages from which blocked sections count as a pattern
GOOD_PAGES = 3.0  # good pages assumed for every template before looking at its labels

Rule = tuple[str, str, str]  # host, path prefix, verdict


def host_of(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, in lower case (A-Z); empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the host's end to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The number of the longest rule that fits, or null. A rule fits its host and all subdomains, and paths that start with its own."""
    found = F.lit(None).cast("int")
    for i in sorted(range(len(rules)), key=lambda i: len(rules[i][0] + rules[i][1])):
        name, prefix, _ = rules[i]
        found = F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(prefix), i).otherwise(found)
    return found


def learn_templates(pages: DataFrame) -> DataFrame:
    """``pages(host, path, bad)`` with ``template`` and ``rejected``, one row per host and path.

    ``bad`` is 1, 0 or null where a page has no label. Null hosts and paths
    should be empty strings. An optional boolean ``sectional`` marks labels that
    hold for one section of a host, not for pages as such.
    """
    sectional = F.coalesce(F.col("sectional"), F.lit(False)) if "sectional" in pages.columns else F.lit(False)
    paths = pages.groupBy("host", "path").agg(
        F.count("*").alias("pages"),
        F.count("bad").alias("labelled"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
        F.coalesce(F.sum(F.when(sectional, F.col("bad"))), F.lit(0)).alias("blocked"),
    )
    segment = F.split("path", "/", LEVELS + 1)
    paths = paths.withColumn("segments", segment).withColumn("template", F.lit(""))
    for level in range(1, LEVELS + 1):
        here = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        nodes = paths.withColumn("segment", here).groupBy("host", "template", "segment").agg(F.sum("pages").alias("own"))
        place = Window.partitionBy("host", "template")
        value = (F.col("own") < RARE * F.sum("own").over(place)) & (F.col("own") < FEW) & (F.count("*").over(place) > MANY) & (F.col("segment") != "")
        nodes = nodes.select("host", "template", "segment", F.when(value, "*").otherwise(F.col("segment")).alias("branch"))
        paths = paths.withColumn("segment", here).join(nodes, ["host", "template", "segment"])
        longer = F.concat_ws("/", "template", "branch")
        paths = paths.withColumn("template", F.when(F.size("segments") > level, longer).otherwise(F.col("template"))).drop("segment", "branch")

    wildcard = F.array_position(F.split("template", "/"), "*").cast("int")
    branch = F.when(wildcard > 0, F.get("segments", wildcard - 1)).otherwise(F.lit(""))
    counted = F.count_distinct(F.when(F.col("bad") > 0, branch)) >= SPREAD
    left_out = F.when(counted, 0).otherwise(F.sum("blocked"))
    templates = paths.groupBy("host", "template").agg(
        (F.sum("labelled") - left_out).alias("labelled"),
        (F.sum("bad") - left_out).alias("bad"),
        (F.sum("labelled") - F.sum("blocked")).alias("labelled_anywhere"),
        (F.sum("bad") - F.sum("blocked")).alias("bad_anywhere"),
    )
    host_purity = F.sum("bad_anywhere") / (F.sum("labelled_anywhere") + GOOD_PAGES)
    templates = templates.join(templates.groupBy("host").agg(host_purity.alias("host_purity")), "host")
    siblings = Window.partitionBy("host", F.regexp_extract("template", r"(?s)^(.*)/", 1))
    others, others_bad = F.sum("labelled").over(siblings) - F.col("labelled"), F.sum("bad").over(siblings) - F.col("bad")
    pooled = (F.col("bad") + others_bad) / (F.col("labelled") + others)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / others))
    alike = F.abs(F.col("bad") / F.col("labelled") - others_bad / others) <= SIMILAR * error
    templates = templates.withColumn("merged", (F.col("labelled") > 0) & (others > 0) & F.coalesce(F.when((F.col("labelled") > 0) & (others > 0), alike), F.lit(False)))
    branch = Window.partitionBy("host", F.regexp_extract("template", r"(?s)^(.*)/", 1), "merged", F.when(~F.col("merged"), F.col("template")))
    purity = F.sum("bad").over(branch) / (F.sum("labelled").over(branch) + GOOD_PAGES)
    purity = F.when(F.col("labelled") > 0, purity).otherwise(F.col("host_purity"))
    templates = templates.select("host", "template", (purity > 0.5).alias("rejected"))
    return paths.join(templates, ["host", "template"]).select("host", "path", "template", "rejected")


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, template, verdict`` for every row of ``pages(page_id, url)``.

    ``rule`` is the host and path of the longest fitting rule, whose verdict
    holds. Pages under a rule also serve as the labelled examples from which
    templates are learned; these judge all other pages, such as one with an
    empty path on a host whose every path is blocked. A null url has an empty
    host and path. Other columns are ignored.
    """
    url = F.col("url").cast("string")
    pages = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    pages = pages.withColumn("number", rule_for(F.col("host"), F.col("path"), rules))
    names, verdicts = F.array(*[F.lit(h + p) for h, p, _ in rules]), F.array(*[F.lit(v) for _, _, v in rules])
    pages = pages.withColumn("rule", F.get(names, "number") if rules else F.lit(None).cast("string"))
    pages = pages.withColumn("ruled", F.get(verdicts, "number") if rules else F.lit(None).cast("string"))
    section = F.get(F.array(*[F.lit(p not in ("", "/")) for _, p, _ in rules]), "number") if rules else F.lit(False)
    learned = learn_templates(pages.select("host", "path", (F.col("ruled") == "block").cast("int").alias("bad"), section.alias("sectional")))
    verdict = F.coalesce("ruled", F.when(F.col("rejected"), "block").otherwise("allow"))
    return pages.join(learned, ["host", "path"], "left").select("page_id", "host", "path", "rule", "template", verdict.alias("verdict"))
