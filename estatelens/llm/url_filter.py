"""Judge web addresses by allow and block rules and a weighted vocabulary.

A rule such as ``example.com/en/`` fits its host and every subdomain, if the path
starts with the rule's.  Of several, the longest decides (of equally long ones, that
with the longer host).  Addresses without a rule are searched for vocabulary terms:
one strict term, or two different soft terms, blocks.  Soft terms count only in host and
path, since a query such as ``?ref=x`` says little of the page.  A term counts only
between characters other than letters and digits, so ``sussex`` holds no ``sex``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
         "net/es/": "block", "net/fr/": "block"}

# Terms that block alone.
STRICT_TERMS = ("bestiality", "camgirl", "camgirls", "casino", "casinos", "escorts", "hentai", "malware", "milf",
                "phishing", "porn", "porno", "pornography", "spam", "viagra", "warez", "xxx")
# Terms that block when two different ones occur.
SOFT_TERMS = ("ads", "adult", "bet", "bets", "betting", "bonus", "cheap", "crack", "cracked", "dating", "escort",
              "free", "gambling", "girls", "hot", "jackpot", "keygen", "loan", "loans", "nude", "payday", "pills",
              "poker", "serial", "sex", "sexy", "slots", "torrent", "track", "tracker", "win", "x")
SOFT_LIMIT = 2

VERDICT_TYPE = "host string, path string, rule string, verdict string, strict_terms int, soft_terms int"


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path: host up to the first ``/``, ``?`` or ``#`` after ``://``, path up to ``?`` or ``#``."""
    _, scheme_end, rest = (url or "").partition("://")
    if not scheme_end:
        return "", ""
    address = rest.partition("#")[0].partition("?")[0]
    host, slash, path = address.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


class UrlJudge:
    def __init__(self, rules: Mapping[str, str], strict: Sequence[str], soft: Sequence[str], soft_limit: int):
        self.soft_limit = soft_limit
        self.rules: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            self.rules.setdefault(host, []).append((slash + path, rule, verdict))
        self.terms = ahocorasick.Automaton()
        for strictness, terms in ((False, soft), (True, strict)):
            for term in terms:
                self.terms.add_word(term, (strictness, term))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        """The deciding rule and its verdict."""
        best = None
        while host:
            for start, rule, verdict in self.rules.get(host, ()):
                if path.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            host = host.partition(".")[2]
        return best

    def hits(self, address: str, soft_end: int) -> tuple[int, int]:
        """Numbers of different strict terms, and of different soft terms before ``soft_end``."""
        found = set()
        for last, (strictness, term) in self.terms.iter(address) if len(self.terms) else ():
            before = address[last - len(term):last - len(term) + 1] if last >= len(term) else ""
            if (strictness or last < soft_end) and not before.isalnum() and not address[last + 1:last + 2].isalnum():
                found.add((strictness, term))
        strict = sum(strictness for strictness, _ in found)
        return strict, len(found) - strict

    def __call__(self, url: str | None) -> dict:
        host, path = split_url(url)
        strict, soft = self.hits((url or "").partition("://")[2].lower(), len(f"{host}{path}".lower()))
        rule, verdict = self.rule(host, path) or (None, "block" if strict or soft >= self.soft_limit else "allow")
        return {"host": host, "path": path, "rule": rule, "verdict": verdict,
                "strict_terms": strict, "soft_terms": soft}


def url_verdict(url: Column | str, rules: Mapping[str, str] = RULES, strict: Sequence[str] = STRICT_TERMS,
                soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> Column:
    """A struct with host, path, deciding rule (null without one), verdict and term counts.

    A null address, or one without ``://``, has an empty host and path and is allowed.
    """
    fields = pa.struct([("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string()),
                        ("strict_terms", pa.int32()), ("soft_terms", pa.int32())])

    @F.arrow_udf(VERDICT_TYPE)
    def judge(urls: pa.Array) -> pa.Array:
        one = UrlJudge(rules, strict, soft, soft_limit)
        return pa.array([one(url) for url in urls.to_pylist()], fields)

    return judge(url)


def judge_pages(pages: DataFrame) -> DataFrame:
    """The verdict on every page's address; pages that repeat an id stay separate rows."""
    return pages.select("page_id", url_verdict("url").alias("found")).select("page_id", "found.*")
