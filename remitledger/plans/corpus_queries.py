"""Named queries that combine several raw tables: intake, spreadsheets,
saved structures, the regex fallback and the combined corpus ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitledger.operators import intake as I
from remitledger.operators import sheets as S
from remitledger.plans import advice, jobs
from remitledger.plans import reply_queries as RQ
from remitledger.schemas import AMOUNT
from remitledger.sources.tables import read_table

# Reference SQL (DuckDB, tables as views under their names) for the queries
# whose result plain SQL can state; the tests compare the Spark queries with it.
RESENT_ADVICE_DEDUP_SQL = """
WITH f AS (SELECT * FROM advice_files WHERE content_sha1 IS NOT NULL),
o AS (
  SELECT content_sha1, file_id AS original_file_id, received_at AS original_at FROM (
    SELECT content_sha1, file_id, received_at,
           row_number() OVER (PARTITION BY content_sha1 ORDER BY received_at, file_id) AS rn
    FROM f) WHERE rn = 1)
SELECT f.file_id, o.original_file_id,
       CAST(floor((epoch_us(f.received_at) - epoch_us(o.original_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM f JOIN o USING (content_sha1)
WHERE f.file_id <> o.original_file_id
"""

SCAN_FILES_SQL = """
SELECT file_id, path, size_bytes, received_at FROM advice_files
WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^[^/]*\\.pdf$')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
"""

UNION_COLUMNS = ["source", "file_id", "run_id", "row_idx", "advice_number", "sender_mail",
                 "original_sender_mail", "vendor_name", "customer_name", "entry_type",
                 "amount_settled", "other_document_number", "invoice_number", "is_payment_row"]


def scan_files(spark: SparkSession, root: str, prefix: str = "", pattern: str = "*.pdf") -> DataFrame:
    """Received files under a folder prefix whose name matches the pattern."""
    files = read_table(spark, root, "advice_files")
    return I.scan_files(files, prefix, pattern).select("file_id", "path", "size_bytes", "received_at")


def resent_advice_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Advices received again with identical bytes, with their original."""
    return I.resent_advice_dedup(read_table(spark, root, "advice_files"))


def structure_reload(spark: SparkSession, root: str) -> DataFrame:
    """Saved extraction structures checked for a usable header and entry list."""
    return I.structure_reload(read_table(spark, root, "saved_structures"))


def sheet_advice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Spreadsheet advices to typed lines through the heading aliases."""
    return S.sheet_advice_lines(read_table(spark, root, "sheet_rows"), read_table(spark, root, "heading_aliases"))


def table_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Spreadsheet advices rendered as text for the text extraction path."""
    return S.table_to_text(read_table(spark, root, "sheet_rows"))


def canonical_lines(spark: SparkSession, root: str) -> DataFrame:
    """Model-extracted entries mapped to canonical fields."""
    entries = RQ.build(read_table(spark, root, "model_replies")).entries
    return S.canonical_lines(entries, read_table(spark, root, "heading_aliases"))


def fallback_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Regex fallback rows for files whose model extraction never gave an entry."""
    rows, _ = jobs.fallback_rows(read_table(spark, root, "model_replies"), read_table(spark, root, "advice_pages"))
    return rows


def union_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Rules ledger and replayed model ledger as one corpus ledger, by source."""
    rules = advice.build(read_table(spark, root, "advice_pages")).ledger
    model = RQ.build(read_table(spark, root, "model_replies")).ledger
    return combine_ledgers(rules, model)


def combine_ledgers(rules: DataFrame, model: DataFrame) -> DataFrame:
    r = rules.select(F.lit("rules").alias("source"), "file_id", F.lit(None).cast("long").alias("run_id"),
                     *[c for c in UNION_COLUMNS[3:]])
    m = model.select(F.lit("model").alias("source"), *UNION_COLUMNS[1:])
    return (r.unionByName(m, allowMissingColumns=True)
            .withColumn("amount_settled", F.col("amount_settled").cast(AMOUNT))
            .select(*UNION_COLUMNS))


def mailbox_batch_ledger(spark: SparkSession, root: str, prefix: str = "", pattern: str = "*.pdf") -> DataFrame:
    """Status per selected file of a directory batch run."""
    status, _ = jobs.mailbox_batch(read_table(spark, root, "advice_files"), read_table(spark, root, "advice_pages"),
                              prefix, pattern)
    return status
