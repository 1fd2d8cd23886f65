"""URL filters: rules for whole sites first, then a weighted vocabulary over the address itself.

A site rule allows or blocks a host, its subdomains and the paths below a given
one.  Addresses that no rule settles are searched for strict and soft terms in
one Aho-Corasick pass.  A term counts only as a word of its own, with no letter
on either side, so ``Essex`` holds no ``sex``.  One strict term rejects an
address; soft terms reject it when several different ones meet.
"""

from __future__ import annotations

import string
import sys
import urllib.parse
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks run this module's code; ship it by value so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Terms that mark an unwanted page by themselves.
STRICT_TERMS = (
    "adult", "bdsm", "blackjack", "camgirl", "camgirls", "casino", "casinos", "erotic", "erotica", "escort", "escorts",
    "fetish", "hentai", "hookup", "malware", "milf", "nsfw", "nude", "nudes", "phishing", "poker", "porn", "porno",
    "pornstar", "roulette", "sex", "sexcam", "sexy", "slots", "spam", "viagra", "warez", "webcamsex", "xxx",
)
# Terms that are ordinary alone but telling together.
SOFT_TERMS = (
    "ad", "ads", "babes", "bet", "bets", "betting", "bonus", "cams", "cheap", "click", "coupon", "crack", "cracked", "cash",
    "dating", "deal", "deals", "discount", "earn", "farm", "free", "gambling", "girls", "hot", "jackpot", "keygen", "loan",
    "loans", "lottery", "meds", "money", "offer", "offers", "payday", "pharmacy", "pill", "pills", "popup", "prize", "promo",
    "replica", "singles", "teen", "teens", "torrent", "track", "tracker", "tracking", "win", "winner",
)
SOFT_LIMIT = 2

VERDICT_SCHEMA = "host string, path string, rule string, verdict string, strict array<string>, soft array<string>"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class SiteRule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


# Sites settled by hand for the crawled pages.
PAGE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path of an address; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [rest.find(mark) for mark in "?#"]
    rest = rest[:min((e for e in ends if e >= 0), default=len(rest))]
    host, slash, path = rest.partition("/")
    return host.translate(ASCII_LOWER), slash + path


def matching_rule(host: str, path: str, rules: dict[str, list[SiteRule]]) -> SiteRule | None:
    """The longest rule that fits, looked up by the host and each domain above it."""
    fits, domain = [], host
    while domain:
        fits += [r for r in rules.get(domain, ()) if path.startswith(r.path)]
        domain = domain.partition(".")[2]
    return max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def vocabulary(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    """An automaton that gives ``(term, is_strict)`` at each place where a term ends; strict wins for a term in both."""
    terms = ahocorasick.Automaton()
    for weight, words in ((False, soft), (True, strict)):
        for word in words:
            terms.add_word(word.lower(), (word.lower(), weight))
    terms.make_automaton()
    return terms


def term_hits(url: str | None, terms: ahocorasick.Automaton) -> tuple[list[str], list[str]]:
    """The different strict and soft terms that stand in an address as words, percent-encoding undone."""
    text = urllib.parse.unquote(url or "").lower()
    found = {
        hit for end, hit in (terms.iter(text) if len(terms) else ())
        if not text[end + 1:end + 2].isalpha() and not (end >= len(hit[0]) and text[end - len(hit[0])].isalpha())}
    return sorted(t for t, strict in found if strict), sorted(t for t, strict in found if not strict)


def judge(url: Column | str, rules: Sequence[SiteRule] = (), strict: Iterable[str] = STRICT_TERMS,
          soft: Iterable[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> Column:
    """A struct of ``VERDICT_SCHEMA`` for each address.

    ``rule`` is the site rule that decided, written as host and path, or null.
    Without one, ``verdict`` is ``block`` if a strict term occurs or at least
    ``soft_limit`` different soft ones do, else ``allow``.  ``strict`` and
    ``soft`` list the terms found, whatever decided.  A null address has no
    host, path or terms and is allowed.
    """
    by_host: dict[str, list[SiteRule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    strict, soft = tuple(strict), tuple(soft)

    def one(address: str | None, terms: ahocorasick.Automaton) -> dict:
        host, path = split_url(address)
        rule = matching_rule(host, path, by_host)
        hard, mild = term_hits(address, terms)
        verdict = rule.verdict if rule else "block" if hard or len(mild) >= soft_limit else "allow"
        return {"host": host, "path": path, "rule": rule and rule.host + rule.path, "verdict": verdict, "strict": hard,
                "soft": mild}

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms, words = vocabulary(strict, soft), pa.list_(pa.string())
        kind = pa.struct([(n, pa.string()) for n in ("host", "path", "rule", "verdict")] + [("strict", words), ("soft", words)])
        for batch in batches:
            yield pa.array([one(a.as_py(), terms) for a in batch], kind)

    return F.arrow_udf(each, VERDICT_SCHEMA)(F.col(url) if isinstance(url, str) else url)


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on the address of every row of the ``pages`` table, with the terms found in it."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return pages.select("page_id", judge("url", PAGE_RULES).alias("judged")).select("page_id", "judged.*")
