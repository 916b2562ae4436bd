"""URL filtering by many pattern rules, of which each URL runs only a few.

Every rule is filed under one of its literal tokens, the one that is rarest
among the URLs to be judged.  A URL's own tokens fetch the candidate rules,
and only those are tried with their regular expression.  Site rules (a host
with its subdomains, and a path prefix) and free patterns share the index.

A site rule that fits decides, the longest one first.  Where none fits, the
URL is blocked if a pattern fits and allowed otherwise.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_TOKEN = re.compile(r"[a-z0-9]+")
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): the host follows the first ``://`` with A-Z lower-cased,
    the path runs from it to the query or fragment.  Both are empty for a null
    or a URL without ``://``."""
    m = _URL.search(url or "")
    return (m[1].translate(_LOWER), m[2]) if m else ("", "")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path.  ``literals`` are tokens that
    any URL it fits must hold as whole tokens, in lower case; without one the
    rule is tried on every URL."""

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    is_site: bool = False


def site_rule(verdict: str, site: str) -> UrlRule:
    """Rule for ``host/path-prefix``: fits the host and all its subdomains,
    and paths that start with the rule's."""
    host, slash, path = site.partition("/")
    literals = _TOKEN.findall(host)
    # The end of the prefix may lie within a token of the URL, and case counts in paths.
    literals += [m[0].lower() for m in re.finditer(r"[A-Za-z0-9]+", path) if m.end() < len(path)]
    return UrlRule(site, verdict, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(literals), True)


def word_rule(verdict: str, *words: str) -> UrlRule:
    """Rule for URLs that hold all of ``words`` as whole tokens, in this order."""
    return UrlRule("+".join(words), verdict, r"(?i)(?<![a-z0-9])" + r"(?![a-z0-9]).*(?<![a-z0-9])".join(map(re.escape, words)) + r"(?![a-z0-9])", words)


SITE_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)
#: Tokens of sites that sell bets, pills, loans or adult content.
PATTERN_RULES = tuple(
    word_rule("block", *words.split())
    for words in ("casino", "poker", "slots", "betting", "sportsbook", "jackpot", "porn", "xxx", "escorts", "camgirls", "viagra", "cialis", "payday loans", "replica watches", "free download crack", "warez", "keygen")
)


class RuleIndex:
    """Rules by their rarest literal token."""

    def __init__(self, rules: tuple[UrlRule, ...], token_counts: dict[str, int]):
        self.compiled = [(r, re.compile(r.pattern, re.DOTALL)) for r in rules]
        self.always: list[int] = []
        self.by_token: dict[str, list[int]] = defaultdict(list)
        for i, r in enumerate(rules):
            if r.literals:
                self.by_token[min(r.literals, key=lambda t: (token_counts.get(t, 0), t))].append(i)
            else:
                self.always.append(i)

    def judge(self, host: str, path: str) -> tuple[str | None, str, str | None]:
        """(site rule, verdict, pattern that blocked)."""
        target = host + path
        tokens = set(_TOKEN.findall(target.translate(_LOWER)))
        found = [self.compiled[i][0] for i in [*self.always, *(i for t in tokens & self.by_token.keys() for i in self.by_token[t])] if self.compiled[i][1].search(target)]
        site = max((r for r in found if r.is_site), key=lambda r: (len(r.name), r.name), default=None)
        if site:
            return site.name, site.verdict, None
        pattern = min((r.name for r in found if r.verdict == "block"), default=None)
        return None, "block" if pattern else "allow", pattern


def count_tokens(urls: DataFrame, tokens: frozenset[str]) -> dict[str, int]:
    """In how many rows of the one-column table ``urls`` each of ``tokens``
    occurs.  One row for each rule token comes to the driver at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = defaultdict(int)
        for batch in batches:
            for url in batch.column(0).to_pylist():
                for t in tokens.intersection(_TOKEN.findall("".join(split_url(url)).translate(_LOWER))):
                    counts[t] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["token", "n"])

    return {r["token"]: r["n"] for r in urls.mapInArrow(run, "token string, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()}


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[UrlRule, ...] = SITE_RULES + PATTERN_RULES) -> DataFrame:
    """Verdict on the URL of every row.

    Returns ``id_col``, host, path, rule (the site rule that decided, else
    null), verdict and pattern (the pattern that blocked, else null).  Null
    and malformed URLs have an empty host and path and are allowed.  Rows are
    judged one by one: repeats and null ids come back as given, and other
    columns are not read.
    """
    counts = count_tokens(pages.select(url_col), frozenset(t for r in rules for t in r.literals))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules, counts)
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            judged = [index.judge(*x) for x in parts]
            columns = [[x[i] for x in parts] for i in (0, 1)] + [[x[i] for x in judged] for i in (0, 1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)], [id_col, "host", "path", "rule", "verdict", "pattern"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, F.col(url_col).alias("_url")).mapInArrow(run, f"`{id_col}` {id_type}, host string, path string, rule string, verdict string, pattern string")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
