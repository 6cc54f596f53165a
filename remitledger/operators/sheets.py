"""Spreadsheet advices: typed lines and a text rendering.

Cell headings vary per file; they are matched to canonical fields through the
fixed, 27-row heading alias table. That table does not grow with the corpus,
so it is broadcast explicitly (its size bound is the row count checked by
``bounded_broadcast``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitledger.functions.amounts import signed_amount, unicode_trim
from remitledger.functions.dates import ENTRY_DATE_FORMATS, SHEET_DATE_FORMATS, parse_date

CANONICAL_FIELDS = ["serial", "doc_number", "doc_date", "description", "amount"]
ALIAS_ROW_LIMIT = 10000


def _key(c: Column) -> Column:
    """Heading comparison key: trimmed, case ignored."""
    return F.lower(unicode_trim(c))


def _blank_to_null(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def bounded_broadcast(small: DataFrame, limit: int = ALIAS_ROW_LIMIT) -> DataFrame:
    """Broadcast a lookup table whose size is bounded by design, after
    checking the bound; beyond it the table joins by shuffle like any other."""
    n = small.limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small


def alias_lookup(aliases: DataFrame) -> DataFrame:
    return bounded_broadcast(aliases.select(_key(F.col("heading")).alias("_hkey"), "field").dropDuplicates(["_hkey", "field"]))


def sheet_lines(sheet_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed lines of spreadsheet advices with their sheet_row_id.

    Each canonical field takes the trimmed value of the first cell (in cell
    order) whose heading maps to it; blank rows and ``Total`` rows are dropped.
    """
    rows = sheet_rows.dropDuplicates(["sheet_row_id"])
    cells = rows.select("file_id", "row_no", "sheet_row_id",
                        F.posexplode("cells").alias("cell_pos", "cell"))
    mapped = cells.join(alias_lookup(aliases), _key(F.col("cell.heading")) == F.col("_hkey"))
    per_field = mapped.groupBy("sheet_row_id", "file_id", "row_no", "field").agg(
        F.min_by(F.col("cell.value"), F.col("cell_pos")).alias("value"))
    wide = per_field.groupBy("sheet_row_id", "file_id", "row_no").agg(
        *[F.max(F.when(F.col("field") == f, _blank_to_null(unicode_trim("value")))).alias(f)
          for f in CANONICAL_FIELDS])
    keep = ((F.col("doc_number").isNotNull() | F.col("amount").isNotNull())
            & ~F.coalesce(F.lower(F.col("serial")) == "total", F.lit(False)))
    return (wide.where(keep)
            .select("file_id", "row_no", "serial", "doc_number",
                    parse_date(F.col("doc_date"), SHEET_DATE_FORMATS).alias("doc_date"),
                    "description", signed_amount(F.col("amount")).alias("amount"), "sheet_row_id"))


def sheet_advice_lines(sheet_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed lines of spreadsheet advices, ordered by file and row."""
    return sheet_lines(sheet_rows, aliases).drop("sheet_row_id").orderBy("file_id", "row_no")


def canonical_lines(entries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Model-extracted entries (keyed by each advice's own headings) to
    canonical serial, number, date, description and amount.

    For each field the first non-blank value among the entry's keys mapped to
    it wins, keys taken in ascending order.
    """
    kv = entries.select("file_id", "run_id", "entry_idx", F.explode("fields").alias("k", "v"))
    mapped = (kv.join(alias_lookup(aliases), _key(F.col("k")) == F.col("_hkey"))
              .withColumn("v", _blank_to_null(unicode_trim("v")))
              .where(F.col("v").isNotNull()))
    per_field = mapped.groupBy("file_id", "run_id", "entry_idx", "field").agg(F.min_by("v", "k").alias("v"))
    wide = per_field.groupBy("file_id", "run_id", "entry_idx").agg(
        *[F.max(F.when(F.col("field") == f, F.col("v"))).alias(f) for f in CANONICAL_FIELDS])
    base = entries.select("file_id", "run_id", "entry_idx")
    j = base.join(wide, ["file_id", "run_id", "entry_idx"], "left")
    return j.select("file_id", "run_id", "entry_idx", "serial", "doc_number",
                    parse_date(F.col("doc_date"), ENTRY_DATE_FORMATS).alias("doc_date"),
                    "description", signed_amount(F.col("amount")).alias("amount"))


def table_to_text(sheet_rows: DataFrame) -> DataFrame:
    """Each spreadsheet as text: a heading line from its first row, then one
    line per row with the cell values joined by `` | ``."""
    rows = sheet_rows.dropDuplicates(["sheet_row_id"])
    line = F.array_join(F.transform("cells", lambda c: F.coalesce(c["value"], F.lit(""))), " | ")
    heads = F.array_join(F.transform("cells", lambda c: F.coalesce(c["heading"], F.lit(""))), " | ")
    per_row = rows.select("file_id", "row_no", "sheet_row_id", line.alias("line"), heads.alias("heads"))
    order = F.struct("row_no", "sheet_row_id")
    doc = per_row.groupBy("file_id").agg(
        F.min_by("heads", order).alias("heading"),
        F.array_sort(F.collect_list(F.struct("row_no", "sheet_row_id", "line"))).alias("_lines"))
    return doc.select("file_id", F.concat_ws("\n", F.col("heading"),
                                             F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")).alias("text"))
