"""Column expressions that slice or decorate a document's text.

Positions and lengths count characters (code points), as ``instr`` and
``substring`` do; none of these functions leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitledger.functions.amounts import unicode_trim

# Markers that announce the start of the table of entries, searched in the
# lower-cased text by the model input window.
WINDOW_MARKERS = ["invoice number", "document no", "ref no", "item", "description", "amount"]
# Case-sensitive table headings that start the table section.
SECTION_MARKERS = ["Invoice Number", "Invoice #", "Invoice Date", "Amount Paid", "Remaining"]
# Start of the bounded section and the footer markers that end it.
BOUNDED_START = "Invoice Number:"
BOUNDED_ENDS = ["https://mail.google.com", "CONFIDENTIAL", "Email Footer"]
# Substrings that show a text carries page markers (case-sensitive).
PAGE_MARKER_HINTS = ["--- PAGE ", "Page ", "page "]


def _earliest(text: Column, markers: list[str]) -> Column:
    """1-based position of the earliest marker in ``text``; NULL when none occurs."""
    return F.least(*[F.nullif(F.instr(text, m), F.lit(0)) for m in markers])


def focus_window(text: Column, max_chars: int = 16000, lead: int = 300) -> Column:
    """The model's input window: the text itself when it fits, otherwise
    ``max_chars`` characters starting ``lead`` characters before the earliest
    table marker (or from the start when there is none)."""
    pos = _earliest(F.lower(text), WINDOW_MARKERS)
    start = F.when(pos.isNull(), F.lit(1)).otherwise(F.greatest(pos - F.lit(lead), F.lit(1)))
    return F.when(F.length(text) <= max_chars, text).otherwise(
        F.substring(text, start, F.lit(max_chars)))


def table_section(text: Column, lead: int = 500) -> Column:
    """From ``lead`` characters before the first table heading to the end."""
    pos = _earliest(text, SECTION_MARKERS)
    start = F.greatest(pos - F.lit(lead), F.lit(1))
    return F.when(pos.isNull(), text).otherwise(F.substring(text, start, F.lit(2147483647)))


def bounded_section(text: Column, start_marker: str = BOUNDED_START,
                    end_markers: list[str] | None = None) -> Column:
    """From the first start marker to the earliest end marker after it, trimmed.

    The whole text, unchanged, when the start marker is absent.
    """
    ends = end_markers or BOUNDED_ENDS
    start = F.instr(text, start_marker)
    tail = F.substring(text, start, F.lit(2147483647))
    # Offset of the earliest end marker within the tail (1 = at the start).
    end = F.least(*[F.nullif(F.instr(tail, m), F.lit(0)) for m in ends])
    length = F.coalesce(end - 1, F.length(tail))
    return F.when(start == 0, text).otherwise(unicode_trim(F.substring(text, start, length)))


def has_page_markers(text: Column) -> Column:
    """True when the text contains any page-marker hint."""
    return F.coalesce(
        F.greatest(*[F.instr(text, m) > 0 for m in PAGE_MARKER_HINTS]), F.lit(False))


def prefix_metadata(text: Column, fields: list[tuple[str, Column]]) -> Column:
    """``METADATA:`` and one ``name: value`` line per field (NULL prints as
    ``None``), a blank line, then ``CONTENT:`` and the text."""
    lines = [F.concat(F.lit(f"{name}: "), F.coalesce(value, F.lit("None"))) for name, value in fields]
    return F.concat(F.lit("METADATA:\n"), F.concat_ws("\n", *lines), F.lit("\n\nCONTENT:\n"), text)
