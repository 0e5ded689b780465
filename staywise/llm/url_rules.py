"""URL filtering by pattern rules, found through their rarest token.

A pattern describes a web address (host and path):

    ||     at its start: the host itself or any subdomain of it
    ^      a place where no letter or digit follows or precedes: a separator or either end
    *      any characters

Everything else stands for itself, and a pattern may match anywhere. Every whole word of a
pattern must also be a word of a matching address, so each rule is filed under the one of its
words that the fewest addresses hold. An address then tries only the rules filed under its words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every Python worker holds the rules, so a list may have this many characters at most.
MOST_CHARACTERS = 64_000_000
WORD = re.compile("[A-Za-z0-9]+")
PARTS = {"||": r"\A(?:[^/]*\.)?", "*": ".*", "^": "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}


@dataclass(frozen=True)
class UrlRule:
    """Of the rules that match an address the highest ``rank`` decides, then the longest pattern."""
    pattern: str
    verdict: str
    rank: int = 0

    def regex(self) -> re.Pattern:
        pieces = re.split(r"(\A\|\||\*|\^)", self.pattern)
        return re.compile("".join(PARTS.get(p) or re.escape(p) for p in pieces), re.DOTALL)

    def words(self) -> set[str]:
        """Lower-cased words that every matching address holds as whole words."""
        text, found = self.pattern, set()
        for match in WORD.finditer(text):
            before, after = text[:match.start()][-1:], text[match.end():][:1]
            # An open end or a wildcard may continue the word in the address.
            if before not in ("", "*") and after not in ("", "*"):
                found.add(match[0].lower())
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A to Z lower-cased, and the path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1))


def count_words(addresses: DataFrame, words: set[str]) -> dict[str, int]:
    """How many addresses hold each of the given words; ``addresses`` has one text column."""
    address = F.lower(F.col(addresses.columns[0]))
    held = addresses.select(F.explode(F.array_distinct(F.split(address, "[^a-z0-9]+"))).alias("word"))
    known = addresses.sparkSession.createDataFrame([(w,) for w in sorted(words)], "word string")
    # Counted before the join, so that a word of most addresses is one row there.
    return {r["word"]: r["count"] for r in held.groupBy("word").count().join(known, "word").collect()}


class RuleIndex:
    """The rules by their rarest word; those without a whole word are tried on every address."""

    def __init__(self, rules: Sequence[UrlRule], counts: Mapping[str, int]):
        self.rules = sorted(rules, key=lambda r: (-r.rank, -len(r.pattern), r.pattern, r.verdict))
        self.by_word: dict[str, list[int]] = defaultdict(list)
        self.always: list[int] = []
        self.compiled: dict[int, re.Pattern] = {}
        for i, rule in enumerate(self.rules):
            words = rule.words()
            filed = self.by_word[min(words, key=lambda w: (counts.get(w, 0), w))] if words else self.always
            filed.append(i)

    def candidates(self, address: str) -> list[int]:
        """Places of the rules worth trying, the strongest first."""
        words = {w.lower() for w in WORD.findall(address)}
        return sorted({i for w in words & self.by_word.keys() for i in self.by_word[w]} | set(self.always))

    def find(self, address: str) -> UrlRule | None:
        for i in self.candidates(address):
            if i not in self.compiled:
                self.compiled[i] = self.rules[i].regex()
            if self.compiled[i].search(address):
                return self.rules[i]
        return None


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Add host, path, rule (the deciding pattern, or null) and verdict to every row.

    An address that no rule matches, also that of a null or malformed ``url``, gets the ``default``
    verdict. Columns of the same names are replaced; repeated rows stay and get the same verdict.
    """
    if sum(len(r.pattern) for r in rules) > MOST_CHARACTERS:
        raise ValueError(f"rules have more than {MOST_CHARACTERS} characters; judge by parts of the list")
    host, path = host_and_path(F.col("url"))
    address = F.concat(host, path)
    words = set().union(*(r.words() for r in rules))
    index = RuleIndex(rules, count_words(pages.select(address.alias("address")), words) if words else {})

    @F.pandas_udf("rule string, verdict string")
    def judged(addresses: pd.Series) -> pd.DataFrame:
        found = [index.find(a) for a in addresses]
        return pd.DataFrame({"rule": [r and r.pattern for r in found],
                             "verdict": [r.verdict if r else default for r in found]})

    result = judged(address)
    return pages.withColumns({"host": host, "path": path, "rule": result["rule"], "verdict": result["verdict"]})
