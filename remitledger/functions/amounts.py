"""Column expressions that turn printed amounts into decimals.

All three stay inside Spark's generated code: regular expressions and
``try_cast``, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitledger.schemas import AMOUNT

# The characters Python's str.strip() removes: ASCII white space, the
# information separators 0x1C-0x1F, NEL, no-break space and the Unicode space
# separators, line and paragraph separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")
# A printed amount in a table cell: optional star, optional parentheses,
# digits with grouping commas (or plain digits) and two decimals.
AMOUNT_TOKEN = r"\*?\(?(?:\d{1,3}(?:,\d{3})+|\d+)\.\d{2}\)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_cents(num: Column) -> Column:
    """Decimal text to decimal(18,2), rounded half up; NULL when it does not fit."""
    return F.round(num.try_cast("decimal(38,10)"), 2).try_cast(AMOUNT)


def unicode_trim(c: Column | str) -> Column:
    """Strip Unicode white space (including no-break spaces) at both ends.

    A plain character-set trim: linear, code-generated, no regular expression.
    """
    return F.trim(_col(c), F.lit(WHITESPACE))


def signed_amount(c: Column | str) -> Column:
    """Printed amount to a signed decimal(18,2).

    After trimming, a leading three-letter currency code or ``Rs.`` and the
    spaces after it are dropped, then stars and grouping commas. What remains
    must be digits with an optional decimal part, optionally in parentheses or
    after a minus; parentheses and the minus mean negative. Anything else,
    NULL and ``''`` give NULL.
    """
    s = unicode_trim(c)
    s = F.regexp_replace(s, r"^(?:Rs\.|\p{L}{3})(?U)\s*", "")
    s = F.regexp_replace(s, r"[*,]", "")
    neg_paren = s.rlike(r"^\([0-9]+(?:\.[0-9]+)?\)$")
    plain = s.rlike(r"^-?[0-9]+(?:\.[0-9]+)?$")
    digits = F.regexp_replace(s, r"[()\-]", "")
    value = _to_cents(digits)
    return (F.when(neg_paren, -value)
            .when(plain & s.startswith("-"), -value)
            .when(plain, value))


def coerce_amount(c: Column | str) -> Column:
    """Compatibility coercion: keep only digits, dots and minus, then convert.

    The sign of ``(194.22)`` is lost, and ``Rs. 500`` reads as ``.500``; this is
    the behaviour earlier ledgers were written with.
    """
    s = F.regexp_replace(_col(c), r"[^0-9.\-]", "")
    ok = s.rlike(r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(ok, _to_cents(s))


def clean_payment_amount(c: Column | str) -> Column:
    """Compatibility cleaning of a stated total: keep only digits and dots.

    Signs and currency are lost; more than one dot or nothing left gives NULL.
    """
    s = F.regexp_replace(_col(c), r"[^0-9.]", "")
    ok = s.rlike(r"^(?:[0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(ok, _to_cents(s))
