"""Printed entries from document text.

One pass over each document, in the JVM and without a shuffle: the text is split
into lines once, page furniture (page markers, print footers, the running
header) is dropped, and both kinds of entries are read off the array of lines.
Each row of a table is found from its *anchor*, the line that ends in two or
three amounts. Cells are centred vertically, so the number and date of a row wrap
onto the lines around the anchor, from which they are rejoined. Records written
as ``Label: value`` lines are blocks between blank lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitledger.functions.amounts import AMOUNT_TOKEN, signed_amount, unicode_trim

# Layout vocabulary of printed tables.
DATE_HEAD = r"\d{2}-[A-Za-z]{3}-"          # 'DD-MON-' printed above the anchor
YEAR = r"(?:\d{4}|\d{2})"                  # the year printed below it
ANCHOR = (r"(?U)^(?:(.*?)\s+)?(" + AMOUNT_TOKEN + r")\s+(" + AMOUNT_TOKEN + r")"
          r"(?:\s+(" + AMOUNT_TOKEN + r"))?$")
ONE_LINE = (r"(?U)^(\d+)\s+(\S+)\s+(\d{2}/\d{2}/\d{4})\s+(.+?)\s+(" + AMOUNT_TOKEN + r")$")
PAGE_MARKER_LINE = r"^--- PAGE \d+ ---$"
FOOTER_LINE = r"(?U)^(?:\S+\s+)?(\d+)/(\d+)$"
RECORD_START = "Invoice Number:"
IS_ROW = f"{ANCHOR}|{ONE_LINE}"
B_PREV, B_NEXT = f"(?U)^(.+?)\\s+({DATE_HEAD})$", f"(?U)^(.+?)\\s+({YEAR})$"
C_PREV, C_NEXT = f"(?U)^({DATE_HEAD})\\s+(.+)$", f"(?U)^({YEAR})\\s+(.+)$"


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once for each row, however often it is used.

    A plain projection would be merged into the expressions that use it, and so
    be computed again for every line; what a generator returns is not.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _blank_to_null(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def _collapsed(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def _struct(**columns: Column) -> Column:
    return F.struct(*(c.alias(name) for name, c in columns.items()))


def _is_furniture(line: Column, running_header: Column) -> Column:
    """Page markers, print footers (at most one token before a final ``n/N`` with
    n <= N) and lines equal to the running header after white-space runs are collapsed."""
    n, of = (F.regexp_extract(line, FOOTER_LINE, k).try_cast("long") for k in (1, 2))
    is_footer = line.rlike(FOOTER_LINE) & F.coalesce(n <= of, F.lit(False))
    # Comparing first letters spares most lines the collapsing.
    is_header = (F.length(line) > 0) & (F.left(line, F.lit(1)) == F.left(running_header, F.lit(1))) & (_collapsed(line) == running_header)
    return is_footer | line.rlike(PAGE_MARKER_LINE) | is_header


def _matches_row(line: Column, pattern: str) -> Column:
    """Whether a line is a table row; the cheap test for an amount's decimal point near its end comes first."""
    return ((F.substring(line, -3, 1) == ".") | (F.substring(line, -4, 1) == ".")) & line.rlike(pattern)


def _wrapped_cells(r: Column) -> Column:
    """Which of the three wrapped layouts the lines around an anchor have."""
    def both(prev: str, after: str) -> Column:
        return F.coalesce(r["p1"].rlike(prev) & r["n1"].rlike(after), F.lit(False))

    return (F.when(~r["anchor"], F.lit("one_line"))
            .when(both(f"^{DATE_HEAD}$", f"^{YEAR}$"), F.lit("A"))
            .when(both(B_PREV, B_NEXT), F.lit("B"))
            .when(both(C_PREV, C_NEXT) & r["p2"].isNotNull() & r["n2"].isNotNull(), F.lit("C")))


def _table_entry(r: Column) -> Column:
    """The cells of one table row from its anchor and the lines around it."""
    s, line, body, p1, n1 = r["shape"], r["line"], r["body"], r["p1"], r["n1"]

    def part(c: Column, pattern: str, group: int) -> Column:
        return F.regexp_extract(c, pattern, group)

    number = (F.when(s == "A", part(body, r"(?U)^(\S+)", 1))
              .when(s == "B", F.concat(part(p1, B_PREV, 1), part(n1, B_NEXT, 1)))
              .when(s == "C", F.concat(r["p2"], body, r["n2"]))
              .when(s == "one_line", part(line, ONE_LINE, 2)))
    description = (F.when(s == "A", part(body, r"(?U)^\S+\s+(.*)$", 1))
                   .when(s == "B", body)
                   .when(s == "C", F.concat(part(p1, C_PREV, 2), part(n1, C_NEXT, 2)))
                   .when(s == "one_line", part(line, ONE_LINE, 4)))
    doc_date = (F.when(s == "A", F.concat(p1, n1))
                .when(s == "B", F.concat(part(p1, B_PREV, 2), part(n1, B_NEXT, 2)))
                .when(s == "C", F.concat(part(p1, C_PREV, 1), part(n1, C_NEXT, 1)))
                .when(s == "one_line", part(line, ONE_LINE, 3)))
    wrapped, three = s.isin("A", "B", "C"), F.length(r["a3"]) > 0
    return _struct(
        line_no=r["n"],
        first_line=F.when(s.isin("A", "B"), r["from1"]).when(s == "C", r["from2"]).otherwise(r["n"]),
        last_line=F.when(s.isin("A", "B"), r["to1"]).when(s == "C", r["to2"]).otherwise(r["n"]),
        serial=F.when(s == "one_line", part(line, ONE_LINE, 1)),
        doc_number=_blank_to_null(number), doc_date=_blank_to_null(doc_date), description=_blank_to_null(description),
        discount=F.when(wrapped & three, r["a1"]),
        amount_paid=F.when(wrapped, F.when(three, r["a2"]).otherwise(r["a1"])).when(s == "one_line", part(line, ONE_LINE, 5)),
        remaining=F.when(wrapped, F.when(three, r["a3"]).otherwise(r["a2"])),
        parsed=s.isNotNull(), labels=F.lit(None).cast("array<struct<label:string,value:string>>"))


def _table_rows(printed: Column) -> Column:
    """Anchored and one-line table rows of an array of printed lines, in text order."""
    def near(r: Column, by: int, field: str) -> Column:
        return F.get(printed, r["at"] + by)[field]

    lines = F.transform(printed, lambda x, i: _struct(at=i, n=x["n"], line=x["line"], anchor=_matches_row(x["line"], ANCHOR)))
    found = F.filter(lines, lambda r: r["anchor"] | _matches_row(r["line"], ONE_LINE))
    found = F.transform(found, lambda r: _struct(
        n=r["n"], line=r["line"], anchor=r["anchor"],
        **{name: F.regexp_extract(r["line"], ANCHOR, k) for k, name in enumerate(("body", "a1", "a2", "a3"), 1)},
        p1=near(r, -1, "line"), p2=near(r, -2, "line"), n1=near(r, 1, "line"), n2=near(r, 2, "line"),
        from1=near(r, -1, "n"), from2=near(r, -2, "n"), to1=near(r, 1, "n"), to2=near(r, 2, "n")))
    names = "n", "line", "anchor", "body", "a1", "a2", "a3", "p1", "p2", "n1", "n2", "from1", "from2", "to1", "to2"
    found = F.transform(found, lambda r: _struct(**{name: r[name] for name in names}, shape=_wrapped_cells(r)))
    return F.transform(found, _table_entry)


def _records(content: Column) -> Column:
    """``Label: value`` records of an array of lines: blocks between blank lines
    with a line starting ``Invoice Number:``. A block that holds table rows is the
    heading of a printed table, not a record."""
    def edges(step: int) -> Column:
        lines = F.transform(content, lambda x, i: _struct(at=i, full=F.length(x["line"]) > 0,
                                                          beyond=F.coalesce(F.length(F.get(content, i + step)["line"]), F.lit(0))))
        return F.transform(F.filter(lines, lambda r: r["full"] & (r["beyond"] == 0)), lambda r: r["at"])

    blocks = F.zip_with(edges(-1), edges(1), lambda a, b: F.slice(content, a + 1, b - a + 1))
    records = F.filter(blocks, lambda lines: F.exists(lines, lambda x: x["line"].startswith(RECORD_START))
                       & ~F.exists(lines, lambda x: _matches_row(x["line"], IS_ROW)))

    def pair(x: Column) -> Column:
        colon = F.instr(x["line"], ":")
        return _struct(label=unicode_trim(x["line"].substr(F.lit(1), colon - 1)), value=unicode_trim(x["line"].substr(colon + 1, F.length(x["line"]))))

    records = F.transform(records, lambda lines: _struct(
        lines=lines, pairs=F.filter(F.transform(F.filter(lines, lambda x: F.instr(x["line"], ":") > 0), pair), lambda p: F.length(p["label"]) > 0)))
    # A repeated label keeps its first value.
    records = F.transform(records, lambda r: _struct(lines=r["lines"], labels=F.filter(
        r["pairs"], lambda p, i: F.array_position(F.transform(r["pairs"], lambda q: q["label"]), p["label"]) == i + 1)))

    def entry(r: Column) -> Column:
        def value(label: str) -> Column:
            return F.get(F.filter(r["labels"], lambda p: p["label"] == label), 0)["value"]

        none = F.lit(None).cast("string")
        return _struct(
            line_no=F.get(r["lines"], 0)["n"],
            first_line=F.get(F.filter(r["lines"], lambda x: x["line"].startswith(RECORD_START)), 0)["n"],
            last_line=F.element_at(r["lines"], -1)["n"],
            serial=none, doc_number=value("Invoice Number"), doc_date=value("Date"), description=value("Description"),
            discount=none, amount_paid=value("Amount Paid"), remaining=none, parsed=F.lit(True), labels=r["labels"])

    return F.transform(records, entry)


def with_entries(docs: DataFrame) -> DataFrame:
    """Adds ``entries``: every printed entry of ``text``, in text order.

    An entry has line_no (``\\r\\n`` and ``\\n`` end a line), first_line and last_line
    (between which it is printed), serial, doc_number, doc_date, description,
    discount, amount_paid, remaining (as printed), parsed, and labels: the ``label``,
    ``value`` pairs of a record, NULL for a table row. Texts without entries, empty and NULL
    texts have an empty array.
    """
    columns = docs.columns
    text = F.coalesce("text", F.lit(""))
    docs = _once(docs, "_lines", F.transform(F.split(text, r"\r?\n"), unicode_trim))
    # The running header is page one's first line, below the page marker.
    docs = _once(docs, "_header", F.coalesce(_collapsed(F.get("_lines", F.lit(1))), F.lit("")))
    numbered = F.transform("_lines", lambda x, i: _struct(n=i, line=x))
    docs = _once(docs, "_content", F.filter(numbered, lambda x: ~_is_furniture(x["line"], F.col("_header")))).drop("_lines", "_header")
    docs = _once(docs, "_printed", F.filter("_content", lambda x: F.length(x["line"]) > 0))
    both = F.concat(_table_rows(F.col("_printed")), _records(F.col("_content")))
    return _once(docs, "entries", F.array_sort(both, lambda a, b: a["line_no"] - b["line_no"])).select(*columns, "entries")


def table_entries(entries: Column) -> Column:
    return F.filter(entries, lambda e: e["labels"].isNull())


def record_entries(entries: Column) -> Column:
    return F.filter(entries, lambda e: e["labels"].isNotNull())


def entry_columns(entry: str) -> list[Column]:
    """The columns of a table row from an element of ``entries``."""
    texts, amounts = ("serial", "doc_number", "doc_date", "description"), ("discount", "amount_paid", "remaining")
    return [*(F.col(f"{entry}.{c}") for c in texts), *(signed_amount(f"{entry}.{c}").alias(c) for c in amounts), F.col(f"{entry}.parsed")]


def extract_rows(docs: DataFrame) -> DataFrame:
    """Every printed table row of each document, numbered from 0 in text order."""
    rows = with_entries(docs.select("file_id", "text")).select("file_id", F.posexplode(table_entries(F.col("entries"))).alias("entry_idx", "e"))
    return rows.select("file_id", "entry_idx", *entry_columns("e"))


def extract_labelled_rows(docs: DataFrame) -> DataFrame:
    """One map of ``label -> value`` per labelled record, numbered in text order."""
    recs = with_entries(docs.select("file_id", "text")).select("file_id", F.posexplode(record_entries(F.col("entries"))).alias("entry_idx", "e"))
    return recs.select("file_id", "entry_idx", F.map_from_entries("e.labels").alias("fields"))
