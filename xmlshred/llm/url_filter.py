"""Filter web pages by rules for hosts and paths, and by the company that hosts keep.

The longest rule that fits a url decides. Pages without a rule are judged by their
host's place among the links: hosts whose pages the rules allow pass trust on to the
hosts they link to, and hosts whose pages the rules block pass distrust back to the
hosts that link to them (personalised PageRank along the links and against them). All
of it is built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from .tables import stage, without

UNIT = 10 ** 9  # the score of a host whose pages are all allowed, or all blocked, and that has no links
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = "^[\\s\\S]*?://([^/?#]*)([^?#]*)"
_LINKED_HOST = "(?i)href\\s*+=\\s*+[\"']?+\\s*+(?:https?:)?//([^/?#\"'\\s<>]+)"


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What stands between host and query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(rules: list[tuple[str, str]], host: str = "host", path: str = "path") -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, as a struct; null if none does.

    A rule is ``(verdict, "host/path")`` and fits its host and all subdomains where the
    url's path starts with the rule's. Of equal rules the first one counts."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]], damping: float = 0.85, rounds: int = 20,
                threshold: float = 0.75) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` ('allow' or 'block'), ``trust`` and ``distrust``.

    ``pages`` has ``url`` and ``html``; columns of the new names are replaced. A page without a
    rule is blocked if its host's distrust is over its trust and at least ``threshold``, where 1
    stands for a host whose pages are all blocked. Urls that are null or have no ``://`` are
    allowed. Null html has no links. A repeated page counts as often as it is there for its
    host's share of allowed and blocked pages; each pair of hosts is linked once.

    Scores are added up as whole numbers, so reruns agree. After ``rounds`` links the rest,
    ``damping ** rounds`` of the whole at most, is left out."""
    pages = without(pages, "host", "path", "rule", "verdict", "trust", "distrust")
    urls = pages.withColumns({"host": host_of("url"), "path": path_of("url")}).withColumn("found", longest_rule(rules))
    share = lambda verdict: F.floor(F.count_if(F.col("found.verdict") == verdict) * UNIT / F.count("*"))
    seeds = (urls.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
             .select("host", F.explode(F.array(_passed("trust"), _passed("distrust"))).alias("s")).select("host", "s.*"))
    scores = host_scores(seeds, _links(urls), damping, rounds)
    block = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= int(threshold * UNIT))
    judged = urls.join(scores.withColumnRenamed("host", "of"), F.col("host") == F.col("of"), "left")
    return judged.select(
        *[F.col(f"`{c}`") for c in pages.columns], "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(block, "block"), F.lit("allow")).alias("verdict"),
        *[(F.coalesce(c, F.lit(0)) / UNIT).alias(c) for c in ("trust", "distrust")])


def _passed(kind: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("score"))


def _links(urls: DataFrame) -> DataFrame:
    """Along which hosts each ``kind`` of score goes: ``source``, ``target``, and the source's number of targets, ``n``."""
    to = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), F.lit(1))))
    pairs = (urls.where("host <> ''").select("host", to.alias("to")).select("host", F.translate("to", _UPPER, _LOWER).alias("to"))
             .where("host <> to").distinct())
    both = F.array(F.struct(F.lit("trust").alias("kind"), F.col("host").alias("source"), F.col("to").alias("target")),
                   F.struct(F.lit("distrust").alias("kind"), F.col("to").alias("source"), F.col("host").alias("target")))
    ways = stage(pairs.select(F.explode(both).alias("w")).select("w.*"), "host-links")
    return stage(ways.join(ways.groupBy("kind", "source").agg(F.count("*").alias("n")), ["kind", "source"]), "host-ways")


def host_scores(seeds: DataFrame, links: DataFrame, damping: float, rounds: int) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after ``seeds`` (``host``, ``kind``, ``score``) went along ``links``.

    Each round passes on only what arrived in the one before; it ends early once nothing does."""
    arrived = [stage(seeds.where("score > 0"), "host-seeds")]
    for _ in range(rounds):
        sent = arrived[-1].withColumnRenamed("host", "source").join(links, ["kind", "source"])
        step = stage(sent.groupBy(F.col("target").alias("host"), "kind")
                     .agg(F.sum(F.floor(F.col("score") * damping / F.col("n"))).alias("score")).where("score > 0"), "host-scores")
        if step.isEmpty():
            break
        arrived.append(step)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0)).alias(kind)
    return reduce(DataFrame.union, arrived).groupBy("host").agg(of("trust"), of("distrust"))
