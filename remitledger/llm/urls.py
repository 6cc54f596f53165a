"""Which web pages to keep by their address: rules for hosts and folders, then a weighted vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# One of these words in an address is enough to reject it.
STRICT_TERMS = """
adultcam camgirl camgirls casino casinos cialis crackz escort escorts fetish hardcore hentai keygen malware milf
nude nudes phishing porn porno pornhub pornstar sexcam sexcams sexchat spam viagra warez xxx
""".split()

# These words also stand in good addresses; several different ones reject it.
SOFT_TERMS = """
ads adult babes bet bets betting bingo bonus cheap click clicks crack credit dating deals diet farm free gambling
hot jackpot loan loans lottery mature payday pharmacy pills poker popup prize rank replica roulette seo sex sexy
slot slots sports teen track tracker tracking traffic weightloss win winner
""".split()

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
PARTS = re.compile(r"([^/?#]*)([^?#]*)")


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, from a path on."""

    host: str
    path: str
    verdict: str


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host in lower case and path of an address; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    host, path = PARTS.match(rest).groups()
    return (host.translate(LOWER), path) if mark else ("", "")


def longest_rule(rules: dict[str, list[Rule]], host: str, path: str) -> Rule | None:
    """The longest rule that fits; of equally long ones that with the longer host."""
    labels, fitting = host.split("."), []
    for i in range(len(labels)):
        fitting += [rule for rule in rules.get(".".join(labels[i:]), ()) if path.startswith(rule.path)]
    return max(fitting, key=lambda rule: (len(rule.host) + len(rule.path), len(rule.host)), default=None)


def found_terms(terms: ahocorasick.Automaton, url: str) -> dict[str, int]:
    """The different terms of an address that touch no other letter, with their weights."""
    text, found = url.translate(LOWER), {}
    for end, (term, weight) in terms.iter(text):
        start = end - len(term) + 1
        if not text[max(0, start - 1):start].isalpha() and not text[end + 1:end + 2].isalpha():
            found[term] = weight
    return found


def url_verdicts(pages: DataFrame, rules: Iterable[Rule], strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
                 soft_limit: int = 2) -> DataFrame:
    """Every page's ``host``, ``path``, fitting ``rule`` (host and path together), ``verdict`` and the ``terms`` found.

    The longest fitting rule decides. Without one, an address is blocked if it
    holds a ``strict`` term or ``soft_limit`` different ``soft`` ones; a strict term
    weighs as much as that many soft ones. All terms are found in one pass by an
    Aho-Corasick automaton, which each task builds once. Terms are in lower case and
    count only between characters that aren't letters.

    Rules and terms are lists of the caller's and go to every task. An address that
    is NULL, or has no ``://``, has an empty host and path; NULL is allowed. Long
    addresses are searched as a whole. Repeated rows are judged alike, other columns
    are ignored, and an empty table gives no rows.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    weights = {term: 1 for term in soft} | {term: soft_limit for term in strict}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = ahocorasick.Automaton()
        for term, weight in weights.items():
            terms.add_word(term, (term, weight))
        terms.make_automaton()
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = host_and_path(url)
                rule, found = longest_rule(by_host, host, path), found_terms(terms, url or "") if weights else {}
                verdict = rule.verdict if rule else "block" if sum(found.values()) >= soft_limit else "allow"
                rows.append((host, path, rule and rule.host + rule.path, verdict, sorted(found)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [pa.string()] * 4 + [pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                             names=["page_id", "host", "path", "rule", "verdict", "terms"])

    return (pages.selectExpr("cast(page_id as bigint) page_id", "cast(url as string) url")
            .mapInArrow(judge, "page_id bigint, host string, path string, rule string, verdict string, terms array<string>"))
