"""Allowing and blocking web addresses by large sets of rules."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[a-z0-9]+"
PIECE = "*"  # marks three letters of a host, which rules with a star are filed under


class HostRule(NamedTuple):
    """Fits a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def pattern(self) -> str:
        return rf"^(?:[^/?#]*\.)?{re.escape(self.name)}"

    def tokens(self) -> set[str]:
        # The address may go on with the last token of the rule's path.
        return set(re.findall(TOKEN + "(?![a-z0-9]|$)", self.name.lower()))


class TextRule(NamedTuple):
    """Fits addresses that contain ``text``, in which * stands for any characters."""

    verdict: str
    text: str

    @property
    def name(self) -> None:
        return None

    def pattern(self) -> str:
        return "(?is)" + ".*".join(map(re.escape, self.text.split("*")))

    def tokens(self) -> set[str]:
        return {t for part in self.text.lower().split("*") for t in re.findall(f"(?<=[^a-z0-9]){TOKEN}(?=[^a-z0-9])", part)}


class HostWordRule(NamedTuple):
    """Fits hosts that hold ``word`` as a whole word, in which * stands for any letters and digits."""

    verdict: str
    word: str

    @property
    def name(self) -> None:
        return None

    def pattern(self) -> str:
        return rf"(?i)^(?:[^/?#]*[^a-z0-9/?#])?{self.word.replace('*', '[a-z0-9]*')}(?![a-z0-9])"

    def tokens(self) -> set[str]:
        """The word itself, or the three-letter pieces of what stands between its stars."""
        if "*" not in self.word:
            return {self.word.lower()}
        parts = self.word.lower().split("*")
        return {PIECE + part[i:i + 3] for part in parts for i in range(len(part) - 2)}


def address_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host, path and the rest of a url; all empty for a null url or one without ``://``.

    The host is in lower case as far as A to Z go.
    """
    parts = [F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit("")) for i in (1, 2, 3)]
    return F.translate(parts[0], UPPER, LOWER), parts[1], parts[2]


def load_rules(rows: DataFrame) -> list[HostRule | TextRule | HostWordRule]:
    """Rules from a table of kind (host, text or word), verdict, value and, for host rules, path.

    Rows without verdict or value are no rules.  A host rule without path holds for the whole host.
    """
    found = []
    for kind, verdict, value, path in rows.select("kind", "verdict", "value", "path").dropna(subset=["verdict", "value"]).distinct().toLocalIterator():
        found.append(HostRule(verdict, value, path or "/") if kind == "host" else {"text": TextRule, "word": HostWordRule}[kind](verdict, value))
    return found


def asked_keys(address: Column) -> Column:
    """All that rules fitting an address can be filed under: its tokens, and the three-letter pieces of its host."""
    lower = F.lower(address)
    host = F.regexp_extract(lower, "^[^/?#]*", 0)
    pieces = F.when(F.length(host) > 2, F.transform(F.sequence(F.lit(1), F.length(host) - 2), lambda i: F.concat(F.lit(PIECE), F.substring(host, i, F.lit(3)))))
    return F.concat(F.regexp_extract_all(lower, F.lit(f"({TOKEN})"), 1), F.coalesce(pieces, F.array().cast("array<string>")))


def judge_urls(pages: DataFrame, host_rules: Sequence[HostRule], text_rules: Sequence[TextRule | HostWordRule] = ()) -> DataFrame:
    """Judge every page's url by the longest host rule that fits, else by the text and word rules.

    Each rule is filed under that of its tokens which the urls hold least
    often; one with a star, under three letters of its word.  A url's own
    tokens then fetch the few rules that can fit it, and only their patterns
    run.  Only a rule without any whole token, such as a bare ``?``, is tried on
    every url.  Rules come as a list from the caller, so they fit every
    machine's memory.  Equal urls are judged once.

    Returns the columns of ``pages`` with ``host``, ``path``, ``rule`` (the
    host rule's host and path, else null) and ``verdict``; columns of these
    names are replaced.  Of equally long host rules that fit, or of the other
    rules, one that blocks wins.  A url without ``://`` has no host for host
    rules; the other rules are tried on all of it.  Urls that no rule fits are
    allowed, among them null urls.  Rows may repeat.
    """
    spark = pages.sparkSession
    ranked = sorted(text_rules, key=lambda r: r.verdict == "block")
    ranked += sorted(host_rules, key=lambda r: (len(r.name), r.verdict == "block", r.name))
    host, path, rest = address_parts(F.col("url"))
    # Only rules of a host need one; the others see the whole of a url without ://.
    address = F.when(F.col("url").contains("://"), F.concat(host, path, rest)).otherwise(F.col("url"))
    filed_under = sorted(set().union(*(r.tokens() for r in ranked)))
    known = F.array(*map(F.lit, filed_under)).cast("array<string>")
    urls = pages.select("url").dropna().distinct().select("url", host.alias("host"), address.alias("address"))
    urls = urls.withColumn("keys", F.array_intersect(asked_keys(F.col("address")), known))

    seen = urls.select(F.explode("keys").alias("key")).groupBy("key").count()
    counts = dict(map(tuple, seen.collect()))  # at most the rules' own tokens
    filed = [(min(r.tokens(), key=lambda t: (counts.get(t, 0), t), default=""), r.pattern(), rank, r.name, r.verdict)
             for rank, r in enumerate(ranked)]
    index = spark.createDataFrame(filed, "key string, pattern string, rank int, rule string, verdict string")

    asked = urls.select("url", "host", "address", F.explode(F.array_append("keys", F.lit(""))).alias("key"))
    fitting = (asked.join(F.broadcast(index.select("key", "pattern", "rank", "rule")), "key")
               .filter("(rule is null or host != '') and address rlike pattern").groupBy("url").agg(F.max("rank").alias("rank")))
    won = fitting.join(F.broadcast(index.select("rank", "rule", "verdict")), "rank").drop("rank")
    rows = pages.drop("host", "path", "rule", "verdict").select(F.struct("*").alias("page"), "url", host.alias("host"), path.alias("path"))
    return rows.join(won, "url", "left").select(
        "page.*", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
