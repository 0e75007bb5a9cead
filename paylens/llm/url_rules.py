"""Filtering URLs by fixed rules and by token combinations mined from labels.

FP-growth finds the combinations of URL tokens that go with a bad label. Tokens
that always occur together, like the words of a shared template, are mined as
one item, as every choice of them would be a rule of its own otherwise. A rule
is indexed under its rarest item, so a URL only meets rules it shares that item
with, and URLs with equal tokens are judged once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import pinned

BAD = "label:bad"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the path, in small letters, and the path.

    Neither holds the query or fragment. Both are empty for a null URL or one
    without ``://``.
    """
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules ``host/path`` that fits, else null.

    A rule fits its host and all subdomains of it, for paths that start with
    the rule's own.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        same_host = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(same_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of host and path, sorted; numbers are left out."""
    words = F.concat(F.transform(F.split(host, r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit("host:"), w)),
                     F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit("path:"), w)))
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: ~w.rlike(r":\d*$"))))


def fold_tokens(sets: DataFrame, least: float) -> DataFrame:
    """Rows (token, item, members, freq) for the tokens that at least ``least`` URLs have.

    ``sets`` holds each different token set once, with ``n``, its number of
    URLs. Tokens that occur in the same sets are one item, named by the least
    of them.
    """
    tokens = (sets.select(F.explode("tokens").alias("token"), "n", F.xxhash64("tokens", "bad").alias("where"))
              .withColumn("again", F.xxhash64("where")))
    # Equal sums over the sets' hashes stand for equal sets.
    same = [F.count(F.lit(1)).alias("sets"), F.bit_xor("where").alias("where"), F.bit_xor("again").alias("again")]
    items = (tokens.groupBy("token").agg(F.sum("n").alias("freq"), *same).where(F.col("freq") >= least)
             .groupBy("freq", "sets", "where", "again").agg(F.sort_array(F.collect_set("token")).alias("members")))
    return items.select(F.explode("members").alias("token"), F.col("members")[0].alias("item"), "members", "freq")


def mine_rules(labelled: DataFrame, support: float = 0.0005, confidence: float = 0.9) -> DataFrame:
    """Rules (rarest, rule) that mean a bad URL.

    ``labelled`` has the columns ``tokens`` and ``bad``. A rule is a list of
    items, each a list of tokens of which a URL must have one; ``rarest`` is a
    token of its rarest item. A rule holds for at least the share ``support``
    of all labelled URLs and is right for at least the share ``confidence`` of
    those it fits. Rules that contain a shorter one are left out.
    """
    sets = pinned(labelled.groupBy("tokens", "bad").agg(F.count(F.lit(1)).alias("n")))
    items = pinned(fold_tokens(sets, support * (sets.agg(F.sum("n")).first()[0] or 0)))
    # URLs without a frequent token stay, as they count for the support.
    folded = (sets.select("tokens", "bad", "n", F.explode_outer("tokens").alias("token"))
              .join(items.select("token", "item"), "token", "left")
              .groupBy("tokens", "bad", "n").agg(F.collect_set("item").alias("items")))
    marked = F.when(F.col("bad"), F.concat("items", F.array(F.lit(BAD)))).otherwise(F.col("items"))
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(
        folded.select(marked.alias("items"), F.explode(F.sequence(F.lit(1), "n"))).select("items"))
    found = pinned(model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
                   .select(F.array_sort("antecedent").alias("items")))
    singles = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"))
    # A longer rule says nothing new if one of its items is a rule alone.
    covered = (found.where(F.size("items") > 1).select("items", F.explode("items").alias("item"))
               .join(singles, "item").select("items").distinct())
    parts = (found.join(covered, "items", "left_anti").select("items", F.explode("items").alias("item"))
             .join(items.where("token = item").select("item", "members", "freq"), "item"))
    rules = parts.groupBy("items").agg(F.collect_list("members").alias("rule"),
                                       F.min_by("members", F.struct("freq", "item")).alias("rarest"))
    return pinned(rules.select("rule", F.explode("rarest").alias("rarest")))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls``, which has ``tokens``, with ``matched``: whether any rule fits."""
    fits = F.forall("rule", lambda members: F.arrays_overlap(members, F.col("tokens")))
    bad = (urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("rarest"))
           .join(rules, "rarest").where(fits).select("tokens", F.lit(True).alias("matched")).distinct())
    return urls.join(bad, "tokens", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))


def judge_urls(pages: DataFrame, labelled: DataFrame, allow: list[str], block: list[str],
               url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule of ``allow`` and ``block`` decides; without one,
    rules mined from ``labelled`` (url, bad) do. Null labels are not used, and a
    page without a host is allowed unless labels say otherwise.
    """
    def split(table: DataFrame, url: str) -> DataFrame:
        host, path = host_and_path(F.col(url))
        return table.withColumns({"host": host, "path": path}).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))

    rules = mine_rules(split(labelled.where("bad IS NOT NULL").select("url", "bad"), "url").select("tokens", "bad"))
    # Rows travel as structs, so that none of their columns can clash.
    judged = match_rules(split(pages.select(F.struct("*").alias("page")), f"page.`{url}`"), rules).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    verdict = (F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
               .when(F.col("matched"), "block").otherwise("allow"))
    added = ["host", "path", "rule"]
    return judged.select(*(F.col(f"page.`{c}`") for c in pages.columns if c not in (*added, "verdict")),
                         *added, verdict.alias("verdict"))
