"""Allows or blocks URLs by rules, and by what the rules say about similar URLs.

URLs that a rule fits are labelled by it.  For the others, each host's paths form a tree of
templates: a segment with a digit, or one that few URLs of the host have in its place, becomes a
wildcard.  The tree is as deep as the paths, and deep paths take no more passes than short ones.
Branches of one parent whose purity, the share of allowed URLs among the labelled ones, differs
from the parent's by no more than chance are merged.  A template's purity is smoothed by that of
the same template on all hosts and by that of its parent in the tree, so that one with few
labels is judged like its parent; it gives way to that on all hosts if it differs by chance only.

Defined results: a NULL URL and one without ``://`` have an empty host and path and are judged
like the URLs of one host; repeated rows are judged alike; without labels all is allowed; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..session import checkpointed
from .text import ascii_lower, broadcast_if_small


def host_and_path(url: Column) -> tuple[Column, Column]:
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.char_length(url))).otherwise("")
    return (ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; ``rules`` holds pairs like ``("allow", "example.org/en/")``."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def path_templates(shapes: DataFrame, support: int) -> DataFrame:
    """``host, key, template`` of each shape of path; ``shapes`` has ``host, key, shape, n``.

    A segment keeps its name if at least ``support`` URLs of the host have it in the same place.
    """
    place = ["host", "level", "segment"]
    segments = shapes.select("host", "key", "n", F.posexplode("shape").alias("level", "segment"))
    common = segments.groupBy(*place).agg(F.sum("n").alias("total")).filter(F.col("total") >= support)
    name = F.when(F.col("total").isNotNull(), F.col("segment")).otherwise("*")
    named = segments.join(common, place, "left").groupBy("host", "key").agg(
        F.sort_array(F.collect_list(F.struct("level", name.alias("name")))).alias("names"))
    template = F.array_join(F.concat(F.array(F.lit("")), F.coalesce("names.name", F.array())), "/")
    return shapes.select("host", "key").join(named, ["host", "key"], "left").select("host", "key", template.alias("template"))


def _differs_by_chance(allowed: Column, labelled: Column, share: Column) -> Column:
    """Whether ``allowed`` of ``labelled`` URLs are within two standard errors of ``share``."""
    number = F.greatest(labelled, F.lit(1))
    return (labelled == 0) | (F.abs(allowed / number - share) <= 2 * F.sqrt(share * (1 - share) / number))


def merge_siblings(nodes: DataFrame) -> DataFrame:
    """``host, node, allowed, labelled``, where branches of one parent that differ by chance have their common counts."""
    above = nodes.select("host", F.col("node").alias("parent"), (F.col("allowed") / F.nullif("labelled", F.lit(0))).alias("share"))
    children = nodes.filter("node <> ''").withColumn("parent", F.regexp_replace("node", "/[^/]*$", ""))
    alike = children.join(above, ["host", "parent"]).filter(_differs_by_chance(F.col("allowed"), F.col("labelled"), F.col("share")))
    together = alike.groupBy("host", "parent").agg(F.sum("allowed").alias("common_allowed"), F.sum("labelled").alias("common_labelled"))
    merged = alike.select("host", "node", "parent").join(together, ["host", "parent"]).drop("parent")
    return nodes.join(merged, ["host", "node"], "left").select(
        "host", "node", *(F.coalesce(f"common_{c}", c).alias(c) for c in ("allowed", "labelled")))


def template_purity(own: DataFrame, weight: float) -> DataFrame:
    """``host, template, purity`` from the ``allowed`` and ``labelled`` URLs of each host's templates."""
    parts = F.split("template", "/")
    branch = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
        n.alias("level"), F.array_join(F.slice(parts, 1, n), "/").alias("node")))
    branches = own.select("*", F.explode(branch).alias("b")).select("host", "template", "allowed", "labelled", "b.*")
    sums = [F.sum(c).alias(c) for c in ("allowed", "labelled")]
    nodes = checkpointed(branches.groupBy("host", "node").agg(*sums))
    wide = checkpointed(nodes.groupBy("node").agg(*(F.sum(c).alias(f"all_{c}") for c in ("allowed", "labelled"))))
    counts = ["level", "allowed", "labelled", "all_allowed", "all_labelled"]
    known = branches.drop("allowed", "labelled").join(merge_siblings(nodes), ["host", "node"]).join(broadcast_if_small(wide), "node")
    lines = known.groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct(*counts))).alias("line"))

    def below(parent: Column, n: Column) -> Column:
        everywhere = (n["all_allowed"] + weight * parent) / (n["all_labelled"] + weight)
        return F.when(_differs_by_chance(n["allowed"], n["labelled"], everywhere), everywhere).otherwise(
            (n["allowed"] + weight * everywhere) / (n["labelled"] + weight))
    root = F.col("line")[0]
    overall = F.when(root["all_labelled"] > 0, root["all_allowed"] / root["all_labelled"]).otherwise(1.0)
    return lines.select("host", "template", F.aggregate("line", overall, below).alias("purity"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               least_purity: float = 0.5, support: int = 20, weight: float = 5.0) -> DataFrame:
    """``id_col, host, path, rule, verdict, template, purity`` for every page.

    ``support`` is the number of URLs from which a path segment keeps its name, ``weight`` the
    number of labelled URLs that count as much as the wider template or the parent.
    """
    host, path = host_and_path(F.col(url_col))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    urls = checkpointed(urls.select("*", rule.alias("rule"), verdict.alias("decided"), F.transform(
        segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)).alias("shape")).withColumn("key", F.md5(F.array_join("shape", "/"))))
    allowed = F.count_if(F.col("decided") == "allow").alias("allowed")
    labelled = F.count("decided").alias("labelled")
    counted = checkpointed(urls.groupBy("host", "key").agg(F.any_value("shape").alias("shape"), F.count("*").alias("n"), allowed, labelled))
    shapes = checkpointed(counted.drop("shape").join(path_templates(counted, support), ["host", "key"]))
    own = checkpointed(shapes.groupBy("host", "template").agg(F.sum("allowed").alias("allowed"), F.sum("labelled").alias("labelled")))
    purity = template_purity(own, weight)
    judged = shapes.select("host", "key", "template").join(purity, ["host", "template"])
    method = F.when(F.col("purity") >= least_purity, "allow").otherwise("block")
    return urls.join(judged, ["host", "key"]).select(
        id_col, "host", "path", "rule", F.coalesce("decided", method).alias("verdict"), "template", "purity")
