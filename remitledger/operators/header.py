"""Advice headers from document text.

``extract_header`` applies the ordered look-up patterns; the extended header
adds the parties, the bank reference and the stated total. Both are plain
projections over the document text: no shuffle, no Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitledger.functions.amounts import signed_amount, unicode_trim
from remitledger.functions.patterns import (
    HEADER_PATTERNS, TOTAL_LABELS, UTR_LABELS, VENDOR_LABELS, java_pattern,
)


def first_matching_pattern(text: Column, patterns: list[str]) -> Column:
    """Group 1 of the first pattern that matches anywhere, trimmed; else NULL."""
    result = None
    for p in patterns:
        jp = java_pattern(p)
        branch = F.when(text.rlike(jp), unicode_trim(F.regexp_extract(text, jp, 1)))
        result = branch if result is None else result.when(text.rlike(jp), unicode_trim(F.regexp_extract(text, jp, 1)))
    return result


def header_columns(text: Column) -> list[Column]:
    return [first_matching_pattern(text, pats).alias(field) for field, pats in HEADER_PATTERNS.items()]


def extract_header(docs: DataFrame) -> DataFrame:
    """Four header fields per document: advice number, payment date, customer
    name and currency. For each field the first pattern that matches anywhere
    wins (not the earliest match in the text)."""
    return docs.select("file_id", *header_columns(F.col("text")))


def _alternation(labels: list[str]) -> str:
    return "(?:" + "|".join(re.escape(label) for label in labels) + ")"


def _nullif_blank(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def metadata_columns(text: Column) -> list[Column]:
    """The extended header of an advice's text, see ``extract_global_metadata``."""
    via_line = F.regexp_extract(text, r"(?im)^[^\n]*' via [^\n]*$", 0)
    sender = F.regexp_extract(via_line, r"<([^>]*)>", 1)
    reply_to = F.regexp_extract(text, r"(?iU)Reply-To:\s*(\S+)", 1)
    vendor = F.regexp_extract(text, r"(?imU)^\s*" + _alternation(VENDOR_LABELS) + r"([^\n]*)$", 1)
    customer = F.regexp_extract(text, r"(?imU)^([^\n]*?) issued the following payment", 1)
    utr = F.regexp_extract(text, r"(?iU)" + _alternation(UTR_LABELS) + r"\s*(\S+)", 1)
    totals = F.regexp_extract_all(text, F.lit(r"(?iU)" + _alternation(TOTAL_LABELS) + r"\s*(\S+)"), F.lit(1))
    positive = F.filter(F.transform(totals, lambda t: signed_amount(t)), lambda a: a > 0)
    return [
        first_matching_pattern(text, HEADER_PATTERNS["payment_advice_no"]).alias("payment_advice_number"),
        _nullif_blank(unicode_trim(sender)).alias("sender_mail"),
        _nullif_blank(unicode_trim(reply_to)).alias("original_sender_mail"),
        _nullif_blank(unicode_trim(vendor)).alias("vendor_name"),
        _nullif_blank(unicode_trim(customer)).alias("customer_name"),
        first_matching_pattern(text, HEADER_PATTERNS["payment_date"]).alias("payment_date"),
        _nullif_blank(unicode_trim(utr)).alias("payment_utr"),
        F.array_max(positive).alias("payment_amount"),
    ]


def extract_global_metadata(docs: DataFrame) -> DataFrame:
    """The extended header of each advice.

    Advice number and date as in ``extract_header``; sender address from the
    angle brackets on the first ``' via `` line; original sender after the
    first ``Reply-To:``; payee from the first ``Payment made to:``/``Payee:``/
    ``Paid to:`` line; payer from the text before `` issued the following
    payment``; bank reference from the earliest reference label; the stated
    total is the largest positive amount after a total label.
    """
    return docs.select("file_id", *metadata_columns(F.col("text")))
