"""URL filter: host and path rules first, then a block list held as a cascade of Bloom filters.

The first filter of the cascade encodes the listed hosts. Over a known universe of hosts its false positives can be
named, so the second filter encodes those, the third the listed hosts that the second takes for false positives, and so
on until no host is left in doubt. For every host of that universe the cascade answers exactly, at about ten bits a
listed host, and pages are judged in a map without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.llm.common import lower_ascii
from seriesworks.session import materialize

# (verdict, host, path): the rule holds for the host and its subdomains where the URL's path starts with the path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# Sites that are blocked with all their subdomains, under each of the top-level domains that they use.
BLOCKED_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
BLOCKED_DOMAINS = [f"{site}.example.{top}" for site in BLOCKED_SITES for top in ("com", "net", "org")]

HASHES = 5
BITS_PER_KEY = 10


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


class BloomCascade:
    """Exact membership of ``keys`` in a listed set, for every key that was given when it was built."""

    def __init__(self, universe: DataFrame, bits_per_key: int = BITS_PER_KEY, max_bits: int = 1 << 30):
        """``universe`` holds distinct keys in ``key`` and a boolean ``listed``.

        The filters are sent to every task, so their size is checked: more than ``max_bits`` in one of them is an error.
        """
        self.levels: list[tuple[int, DataFrame]] = []
        inside = universe.filter("listed").select("key")
        outside = universe.filter("NOT listed").select("key")
        while n := inside.count():
            bits = -(-n * bits_per_key // 64) * 64
            if bits > max_bits:
                raise ValueError(f"a filter over {n} keys takes {bits} bits, more than max_bits={max_bits}")
            self.levels.append((bits, self._filter(inside, len(self.levels), bits)))
            # The keys on the other side that the new filter also lets through are the next level's members.
            inside, outside = materialize(outside.filter(self._passes(F.col("key"), len(self.levels) - 1))), inside

    @staticmethod
    def _filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
        """One row with the filter's bits as an array of 64-bit words."""
        at = keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("at"))
        words = at.select(F.floor(F.col("at") / 64).alias("word"),
                          F.expr("shiftleft(1L, cast(at % 64 as int))").alias("mask"))
        blank = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
        words = words.union(blank).groupBy("word").agg(F.bit_or("mask").alias("mask"))
        return materialize(words.agg(F.array_sort(F.collect_list(F.struct("word", "mask"))).alias("w"))
                           .select(F.col("w.mask").alias("words")))

    def _passes(self, key: Column, level: int) -> Column:
        bits, row = self.levels[level]
        words = row.scalar()
        passes = F.lit(True)
        for at in _positions(key, level, bits):
            word = F.get(words, F.floor(at / 64).cast("int"))
            passes = passes & (F.getbit(word, (at % 64).cast("int")) == 1)
        return passes

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first filter that does not let it through decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def host_universe(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """Distinct ``key`` of ``hosts`` (one column) with ``listed``: it or a parent domain is in ``domains`` (one column).

    Domain names have at most 127 labels, so no more are tried.
    """
    keys = hosts.toDF("key").filter(F.col("key").isNotNull()).distinct()
    labels = F.least(F.size(F.split("key", r"\.")), F.lit(127))
    parents = keys.select("key", F.explode(F.sequence(F.lit(1), labels)).alias("n"))
    parents = parents.select("key", F.expr("substring_index(key, '.', -n)").alias("domain"))
    listed = parents.join(domains.toDF("domain").distinct(), "domain", "left_semi").select("key").distinct()
    return keys.join(listed.withColumn("hit", F.lit(True)), "key", "left").select(
        "key", F.coalesce("hit", F.lit(False)).alias("listed"))


def filter_count(universe: DataFrame, max_bits: int) -> int:
    """Over how many cascades to spread the hosts, so that no filter is longer than ``max_bits``.

    A first filter holds the listed hosts; a second one holds the hosts it lets through by mistake, under 1 in 50. Hosts
    are dealt by hash, so filters are planned half full.
    """
    listed, others = universe.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    return max(1, math.ceil(2 * BITS_PER_KEY * max(listed, others / 50) / max_bits))


def judge_urls(pages: DataFrame, domains: DataFrame, url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = tuple(RULES), max_bits: int = 1 << 30) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides; without one, a host is blocked if it or a parent is in ``domains``. A null URL or
    one without ``://`` has an empty host and path and is allowed. Columns of these names in ``pages`` are replaced.

    Every task receives the filters it needs, each of at most ``max_bits``. Hosts too many for that are dealt into shares,
    and the pages of each share are judged in a pass of their own.
    """
    url = F.col(url_col)
    pages = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    universe = materialize(host_universe(pages.select("host"), domains))
    found = matching_rule(F.col("host"), F.col("path"), rules)

    def judged(some: DataFrame, hosts: DataFrame) -> DataFrame:
        blocked = F.when(BloomCascade(hosts, max_bits=max_bits).contains(F.col("host")), "block").otherwise("allow")
        return some.withColumns({"rule": found["rule"], "verdict": F.coalesce(found["verdict"], blocked)})

    shares = filter_count(universe, max_bits)
    if shares == 1:
        return judged(pages, universe)

    def share(host: str) -> Column:
        return F.pmod(F.xxhash64(host, F.lit("share")), F.lit(shares))

    return reduce(DataFrame.union, [materialize(judged(pages.filter(share("host") == i), universe.filter(share("key") == i)))
                                    for i in range(shares)])
