"""Typing of printed entries and routing of their document numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitledger.functions.amounts import unicode_trim

# Entry types and their keyword rules, tested in this order; the first that
# holds wins and everything else is an Invoice. "substrings" match anywhere,
# "words" must not touch another letter or digit. The word "invoice" never
# decides: tax rows are described as "TDS on Invoice".
ENTRY_RULES = [
    ("BDPO", {"substrings": ["bdpo", "co-op", "coop", "bd-coop", "marketing"], "words": []}),
    ("TDS", {"substrings": [], "words": ["tds"]}),
    ("Debit note", {"substrings": ["debit", "return", "damage"], "words": ["rtv"]}),
    ("Bank receipt", {"substrings": [], "words": ["payment", "bank receipt", "utr"]}),
]
DEFAULT_TYPE = "Invoice"
BDPO_KEYWORDS = ["bdpo", "co-op", "coop", "bd-coop", "marketing"]


def _rule(text: Column, substrings: list[str], words: list[str]) -> Column:
    """``text`` is already lower-cased."""
    tests = [F.instr(text, s) > 0 for s in substrings]
    if words:
        alt = "|".join(re.escape(w) for w in words)
        tests.append(text.rlike(r"(?<![\p{L}\p{N}])(?:" + alt + r")(?![\p{L}\p{N}])"))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def entry_type(doc_number: Column, description: Column, rules=None, default: str = DEFAULT_TYPE) -> Column:
    """Type of one entry from its number and description joined by a space."""
    text = F.lower(F.concat_ws(" ", F.coalesce(doc_number, F.lit("")), F.coalesce(description, F.lit(""))))
    result = None
    for name, kw in (rules or ENTRY_RULES):
        cond = _rule(text, kw.get("substrings", []), kw.get("words", []))
        result = F.when(cond, F.lit(name)) if result is None else result.when(cond, F.lit(name))
    return result.otherwise(F.lit(default))


def classify_entries(lines: DataFrame, rules=None) -> DataFrame:
    """Adds ``entry_type`` to typed lines (doc_number, description)."""
    return lines.withColumn("entry_type", entry_type(F.col("doc_number"), F.col("description"), rules))


def document_number(doc_number: Column, serial: Column) -> Column:
    """The row's number: doc_number, or the printed serial when it has none."""
    blank = doc_number.isNull() | (F.length(unicode_trim(doc_number)) == 0)
    return F.when(blank, serial).otherwise(doc_number)


def route_document_number(lines: DataFrame) -> DataFrame:
    """Invoice rows keep their number in ``invoice_number``; all other rows in
    ``other_document_number``."""
    number = document_number(F.col("doc_number"), F.col("serial"))
    is_invoice = F.col("entry_type") == DEFAULT_TYPE
    return (lines.withColumn("invoice_number", F.when(is_invoice, number))
            .withColumn("other_document_number", F.when(~is_invoice, number)))


def is_bdpo(description: Column, keywords: list[str] | None = None) -> Column:
    """True when the lower-cased description names a co-op or marketing charge."""
    low = F.lower(description)
    hit = None
    for k in keywords or BDPO_KEYWORDS:
        t = F.instr(low, k) > 0
        hit = t if hit is None else hit | t
    return F.coalesce(hit, F.lit(False))
