"""Named queries over decoded advice pages.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitledger.functions import text as T
from remitledger.functions.dates import first_of_month
from remitledger.functions.patterns import HEADER_PATTERNS
from remitledger.operators import classify as C
from remitledger.operators import fallback as FB
from remitledger.operators import header as H
from remitledger.operators import ledger as L
from remitledger.operators import model as MD
from remitledger.operators import pages as P
from remitledger.operators import quality as Q
from remitledger.operators import rows as R
from remitledger.plans import advice
from remitledger.schemas import AMOUNT, TOTAL
from remitledger.sources.tables import read_table


# Reference SQL (DuckDB, tables as views under their names) for the queries
# whose result plain SQL can state; the tests compare the Spark queries with it.
ASSEMBLE_PAGES_SQL = """
WITH kept AS (
  SELECT file_id, page_no, text FROM (
    SELECT file_id, page_no, text,
           row_number() OVER (PARTITION BY file_id, page_no ORDER BY decoded_at DESC, page_id DESC) AS rn
    FROM advice_pages WHERE page_no IS NOT NULL) WHERE rn = 1),
files AS (SELECT file_id, bool_or(error IS NOT NULL) AS has_error FROM advice_pages GROUP BY file_id),
docs AS (
  SELECT file_id,
         string_agg(CASE WHEN coalesce(length(text), 0) > 0
                         THEN '--- PAGE ' || page_no || ' ---' || chr(10) || text || chr(10) || chr(10) END,
                    '' ORDER BY page_no) AS text,
         count(DISTINCT page_no) AS n_pages
  FROM kept GROUP BY file_id)
SELECT f.file_id, coalesce(d.text, '') AS text, CAST(coalesce(d.n_pages, 0) AS INTEGER) AS n_pages, f.has_error
FROM files f LEFT JOIN docs d USING (file_id)
"""

FIRST_PAGE_SQL = """
SELECT file_id, coalesce(text, '') AS text FROM (
  SELECT file_id, text,
         row_number() OVER (PARTITION BY file_id ORDER BY decoded_at DESC, page_id DESC) AS rn
  FROM advice_pages WHERE page_no = 1) WHERE rn = 1
"""

HAS_PAGE_MARKERS_SQL = ("WITH a AS (" + ASSEMBLE_PAGES_SQL + ") SELECT file_id, "
                        "contains(text, '--- PAGE ') OR contains(text, 'Page ') OR contains(text, 'page ') "
                        "AS has_markers FROM a")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "advice_pages")


def _advices(spark: SparkSession, root: str) -> advice.Advices:
    return advice.build(_pages(spark, root))


def assemble_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded file's pages joined into one page-marked text."""
    return P.assemble_pages(_pages(spark, root))


def first_page(spark: SparkSession, root: str) -> DataFrame:
    """Text of physical page one of each file."""
    return P.first_page(_pages(spark, root))


def extract_header(spark: SparkSession, root: str) -> DataFrame:
    """Four header fields per document by ordered look-up patterns."""
    return H.extract_header(P.assemble_pages(_pages(spark, root)))


def extract_global_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Extended header per document: parties, date, bank reference, total."""
    return H.extract_global_metadata(P.assemble_pages(_pages(spark, root)))


def has_page_markers(spark: SparkSession, root: str) -> DataFrame:
    docs = P.assemble_pages(_pages(spark, root))
    return docs.select("file_id", T.has_page_markers(F.col("text")).alias("has_markers"))


def focus_window(spark: SparkSession, root: str, max_chars: int = 16000, lead: int = 300) -> DataFrame:
    docs = P.assemble_pages(_pages(spark, root))
    window = T.focus_window(F.col("text"), max_chars, lead)
    return docs.select("file_id", window.alias("window"),
                       (F.length(window) < F.length("text")).alias("truncated"))


def table_section(spark: SparkSession, root: str, lead: int = 500) -> DataFrame:
    docs = P.assemble_pages(_pages(spark, root))
    return docs.select("file_id", T.table_section(F.col("text"), lead).alias("section"))


def bounded_section(spark: SparkSession, root: str) -> DataFrame:
    docs = P.assemble_pages(_pages(spark, root))
    return docs.select("file_id", T.bounded_section(F.col("text")).alias("section"))


def prefix_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text behind its regex header as labelled lines."""
    docs = P.assemble_pages(_pages(spark, root))
    fields = [(name, H.first_matching_pattern(F.col("text"), pats)) for name, pats in HEADER_PATTERNS.items()]
    return docs.select("file_id", T.prefix_metadata(F.col("text"), fields).alias("prompt_text"))


def extract_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every printed table row, rejoined from its wrapped lines."""
    return R.extract_rows(P.assemble_pages(_pages(spark, root)))


def extract_labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """``Label: value`` records, one map per record."""
    return R.extract_labelled_rows(P.assemble_pages(_pages(spark, root)))


def classify_entries(spark: SparkSession, root: str) -> DataFrame:
    rows = extract_rows(spark, root)
    return C.classify_entries(rows).select("file_id", "entry_idx", "entry_type")


def route_document_number(spark: SparkSession, root: str) -> DataFrame:
    rows = C.classify_entries(extract_rows(spark, root))
    return C.route_document_number(rows).select(
        "file_id", "entry_idx", "entry_type", "invoice_number", "other_document_number")


def propagate_header(spark: SparkSession, root: str) -> DataFrame:
    """Typed table rows with the five header values of their advice."""
    table = _advices(spark, root).table
    lines = L.ledger_lines(table.withColumn("entries", R.table_entries(F.col("entries")))).where("not is_payment_row")
    by_file = Window.partitionBy("file_id").orderBy("row_idx")
    return lines.select("file_id", (F.row_number().over(by_file) - 1).alias("entry_idx"), *(dst for dst, _ in L.HEADER_COPY),
                        "entry_type", "amount_settled", "other_document_number", "invoice_number")


def add_payment_row(spark: SparkSession, root: str) -> DataFrame:
    return L.add_payment_row(_advices(spark, root).table)


def advice_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The rules-based ledger: one row per printed entry plus a payment row."""
    return _advices(spark, root).ledger


def settled_by_entry_type(spark: SparkSession, root: str) -> DataFrame:
    """Entries and settled total per entry type, from text alone."""
    entries = C.classify_entries(_advices(spark, root).entries)
    return entries.groupBy("entry_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("amount_paid"), F.lit(0)).cast(TOTAL).alias("total"))


def advice_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per advice: do the entries add up to the stated payment?"""
    return L.balances(_advices(spark, root).table)


def extraction_triage(spark: SparkSession, root: str) -> DataFrame:
    """Each advice's next step: ``keep`` its rules ledger, ``decode`` the file again or ask a ``model``.

    A ledger that adds up is kept. Otherwise a file with missing pages is decoded
    again, as no model can read them, and a model is asked where the rules found no
    entry, could not read one or miss the stated total.
    """
    table = _advices(spark, root).table
    files = table.select(
        "file_id", (F.length("text") == 0).alias("blank"), F.size("entries").alias("n_entries"),
        F.size(F.filter(R.table_entries(F.col("entries")), lambda e: ~e["parsed"])).alias("n_unparsed"), L.balance().alias("balance"))
    step = (F.when(F.col("balance.balanced"), "keep").when(F.col("blank") | (F.col("n_missing") > 0), "decode")
            .when((F.col("n_entries") == 0) | (F.col("n_unparsed") > 0) | (F.col("balance.difference") != 0), "model").otherwise("keep"))
    return (files.join(P.missing_pages(_pages(spark, root)), "file_id")
            .select("file_id", "n_missing", "n_entries", "n_unparsed", step.alias("next_step")))


def ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines, distinct invoices and total per header currency."""
    rows = _advices(spark, root).lines.where("not is_payment_row")
    return rows.groupBy(F.col("header.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("invoice_number").alias("n_invoices"),
        F.coalesce(F.sum("amount_settled"), F.lit(0)).cast(TOTAL).alias("total_amount"))


def entry_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each entry type occurs, most common first."""
    ledger = _advices(spark, root).ledger
    return (ledger.where(F.col("entry_type").isNotNull()).groupBy("entry_type")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("entry_type").asc()))


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` ledger rows in document and row order (a top-k, not a sort)."""
    return _advices(spark, root).ledger.orderBy("file_id", "row_idx").limit(n)


def payer_monthly_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Per payer, payment month and currency: advices, gross, deductions, net."""
    rows = _advices(spark, root).lines.where("not is_payment_row").select(
        "file_id", "customer_name", first_of_month(F.col("header.payment_date")).alias("month"), F.col("header.currency").alias("currency"),
        "entry_type", "amount_settled")
    amount = F.col("amount_settled")
    is_invoice = F.col("entry_type") == "Invoice"
    grouped = rows.groupBy("customer_name", "month", "currency").agg(
        F.count_distinct("file_id").alias("n_advices"),
        F.coalesce(F.sum(F.when(is_invoice & (amount > 0), amount)), F.lit(0)).alias("gross"),
        F.coalesce(F.sum(F.when(~F.coalesce(is_invoice, F.lit(False)), amount)), F.lit(0)).alias("deductions"))
    return grouped.select(
        "customer_name", "month", "currency", "n_advices",
        F.col("gross").cast(TOTAL).alias("gross"), F.col("deductions").cast(TOTAL).alias("deductions"),
        (F.col("gross") + F.col("deductions")).cast(TOTAL).alias("net"))


def vendor_deduction_share(spark: SparkSession, root: str) -> DataFrame:
    """Per payee: invoiced amount and the share withheld as tax, co-op and debit notes."""
    rows = _advices(spark, root).ledger.where(~F.col("is_payment_row"))

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("entry_type") == kind, F.col("amount_settled"))), F.lit(0)).cast(TOTAL)

    g = rows.groupBy("vendor_name").agg(
        total("Invoice").alias("invoiced"), total("TDS").alias("tds"),
        total("BDPO").alias("bdpo"), total("Debit note").alias("debit_notes"))
    share = -(F.col("tds") + F.col("bdpo") + F.col("debit_notes")).cast("double") / F.col("invoiced").cast("double")
    return g.select("vendor_name", "invoiced", "tds", "bdpo", "debit_notes",
                    F.when(F.col("invoiced") != 0, share).alias("deduction_share"))


def wide_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen-column layout: ledger rows with dates, bank reference, TDS and currency."""
    null = F.lit(None).cast("string")
    return _advices(spark, root).lines.where("not is_payment_row").select(
        "file_id", "row_idx", F.col("metadata.payment_date").alias("payment_date"), F.col("advice_number").alias("payment_advice_number"),
        "invoice_number", F.col("entry.doc_date").alias("invoice_date"), "customer_name",
        null.alias("customer_id"), F.col("metadata.payment_utr").alias("utr"), F.col("entry_type").alias("doc_type"),
        F.coalesce("invoice_number", "other_document_number").alias("doc_number"),
        F.col("amount_settled").alias("amount_paid"),
        F.when(F.col("entry_type") == "TDS", F.col("amount_settled")).alias("tds_deducted"),
        F.col("header.currency").alias("currency"), null.alias("pa_link"))


def regex_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Model-free fallback rows over every document's text."""
    return FB.regex_invoices(P.assemble_pages(_pages(spark, root)))


def serial_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Breaks in the printed row numbers of each advice."""
    return Q.serial_gaps(extract_rows(spark, root))


def extraction_requests(spark: SparkSession, root: str) -> DataFrame:
    """One model request per document with text, holding its focus window."""
    return MD.extraction_requests(P.assemble_pages(_pages(spark, root)))


def extraction_windows(spark: SparkSession, root: str, max_chars: int = 16000) -> DataFrame:
    """Whole advices in consecutive windows for model requests; no entry is cut."""
    windows = MD.text_windows(P.assemble_pages(_pages(spark, root)), max_chars)
    order = Window.partitionBy("file_id").orderBy("start")
    return windows.select("file_id", F.row_number().over(order).alias("window_no"), "window", F.length("window").alias("n_chars"))


def tds_by_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Tax withheld per invoice: each TDS row is linked to the invoice whose
    number prefixes its own (``SI1/2-TDS-CM-7`` belongs to ``SI1/2``) within
    the same advice. One row per invoice row with its TDS total and rate;
    invoices without a TDS row show 0. Keyed by file_id, so the join needs no
    exchange beyond the document bucketing."""
    ledger = _advices(spark, root).ledger.where(~F.col("is_payment_row"))
    invoices = ledger.where(F.col("entry_type") == "Invoice").select(
        "file_id", "row_idx", "invoice_number", F.col("amount_settled").alias("invoice_amount"))
    tds = (ledger.where(F.col("entry_type") == "TDS")
           .select("file_id", F.regexp_extract("other_document_number", r"^(.+?)-TDS", 1).alias("invoice_number"),
                   F.col("amount_settled").alias("tds"))
           .where(F.length("invoice_number") > 0)
           .groupBy("file_id", "invoice_number").agg(F.sum("tds").alias("tds"), F.count(F.lit(1)).alias("n_tds")))
    j = invoices.join(tds, ["file_id", "invoice_number"], "left")
    withheld = F.coalesce(-F.col("tds"), F.lit(0)).cast(AMOUNT)
    return j.select("file_id", "row_idx", "invoice_number", "invoice_amount",
                    withheld.alias("tds_withheld"), F.coalesce("n_tds", F.lit(0)).alias("n_tds"),
                    F.when(F.col("invoice_amount") != 0,
                           withheld.cast("double") / F.col("invoice_amount").cast("double")).alias("tds_rate"))
