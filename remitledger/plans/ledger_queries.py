"""Named queries over stored ledgers (``ledger_rows``) and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitledger.functions import amounts as A
from remitledger.operators import header as H
from remitledger.operators import merge as M
from remitledger.operators import pages as P
from remitledger.operators import quality as Q
from remitledger.operators import runs as RU
from remitledger.plans import advice
from remitledger.session import scratch_path
from remitledger.sources.tables import read_table


# Reference SQL (DuckDB, tables as views under their names) for the queries
# whose result plain SQL can state; the tests compare the Spark queries with it.
LEDGER_RUN_MERGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM ledger_rows),
cur AS (
  SELECT file_id, run_id FROM (
    SELECT file_id, run_id,
           row_number() OVER (PARTITION BY file_id ORDER BY extracted_at DESC, run_id DESC) AS rn
    FROM r) WHERE rn = 1),
k AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.file_id, r.row_idx ORDER BY r.ledger_row_id DESC) AS rn
  FROM r JOIN cur USING (file_id, run_id))
SELECT file_id, row_idx, run_id, ledger_row_id, extracted_at, advice_number, sender_mail,
       original_sender_mail, vendor_name, customer_name, entry_type, amount_settled,
       other_document_number, invoice_number
FROM k WHERE rn = 1
"""

_LEDGER_ROW_COLUMNS = ["ledger_row_id", "file_id", "run_id", "row_idx", "extracted_at", "advice_number",
                       "sender_mail", "original_sender_mail", "vendor_name", "customer_name", "entry_type",
                       "amount_settled", "other_document_number", "invoice_number"]
NULL_PROFILE_SQL = ("WITH r AS (SELECT DISTINCT * FROM ledger_rows) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM r"
    for c in _LEDGER_ROW_COLUMNS))

COMPARE_RUNS_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_log),
g AS (
  SELECT backend, model,
         CAST(coalesce(sum(elapsed_ms) FILTER (WHERE stage = 'decode'), 0) AS BIGINT) AS decode_ms,
         CAST(coalesce(sum(elapsed_ms) FILTER (WHERE stage = 'extract'), 0) AS BIGINT) AS extract_ms,
         CAST(coalesce(sum(elapsed_ms) FILTER (WHERE stage = 'normalize'), 0) AS BIGINT) AS normalize_ms,
         CAST(coalesce(sum(elapsed_ms) FILTER (WHERE stage = 'schema'), 0) AS BIGINT) AS schema_ms,
         count(DISTINCT (run_id, file_id)) AS n_files,
         CAST(coalesce(sum(record_count) FILTER (WHERE stage = 'schema' AND status = 'ok'), 0) AS BIGINT) AS n_records,
         count(DISTINCT (run_id, file_id)) FILTER (WHERE status <> 'ok') AS n_failed
  FROM r GROUP BY backend, model)
SELECT backend, model, decode_ms, extract_ms, normalize_ms, schema_ms,
       decode_ms + extract_ms + normalize_ms + schema_ms AS total_ms, n_files, n_records, n_failed
FROM g
"""


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_rows")


def _once(spark: SparkSession, root: str) -> DataFrame:
    return _rows(spark, root).dropDuplicates(["ledger_row_id"])


def signed_amount(spark: SparkSession, root: str) -> DataFrame:
    """Stored amount text to signed decimals."""
    return _once(spark, root).select("ledger_row_id", F.col("amount_settled").alias("raw"),
                                     A.signed_amount(F.col("amount_settled")).alias("amount"))


def coerce_amount(spark: SparkSession, root: str) -> DataFrame:
    """Stored amount text through the compatibility coercion."""
    return _once(spark, root).select("ledger_row_id", F.col("amount_settled").alias("raw"),
                                     A.coerce_amount(F.col("amount_settled")).alias("amount"))


def ledger_run_merge(spark: SparkSession, root: str) -> DataFrame:
    """The current ledger as a table of its own: each file's latest run replaces older runs."""
    return M.merge_into_ledger(scratch_path(spark, "current-ledger"), _rows(spark, root))


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    """Repeated lines of the current ledger dropped, first kept."""
    return M.dedup_exact(M.ledger_run_merge(_rows(spark, root))).select("file_id", "row_idx", "ledger_row_id")


def dedup_most_complete(spark: SparkSession, root: str) -> DataFrame:
    """Per document number, the most complete line of the current ledger."""
    kept = M.dedup_most_complete(M.dedup_exact(M.ledger_run_merge(_rows(spark, root))))
    return kept.select("file_id", "row_idx", "ledger_row_id", "n_filled")


def validate_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per file of the current ledger: valid, or the first failed check."""
    return Q.validate_ledger(M.ledger_run_merge(_rows(spark, root)))


def audit_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per stored line: number, amount and type present."""
    return Q.audit_fields(_once(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the stored ledgers."""
    return M.null_profile(_once(spark, root))


def approx_invoice_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct invoice numbers per payer across stored ledgers."""
    return M.approx_invoice_cardinality(_rows(spark, root))


def fill_from_header(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines with missing advice number and customer filled from the
    regex header of the advice's text; payment date and currency added."""
    header = H.extract_header(P.assemble_pages(read_table(spark, root, "advice_pages")))
    h = header.select("file_id", F.col("payment_advice_no").alias("_adv"),
                         F.col("customer_name").alias("_cust"), "payment_date", "currency")
    j = _once(spark, root).join(h, "file_id", "left")
    return j.select("ledger_row_id", "file_id",
                    F.coalesce("advice_number", "_adv").alias("advice_number"),
                    F.coalesce("customer_name", "_cust").alias("customer_name"),
                    "payment_date", "currency")


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per file of the current ledger: printed entries against ledger lines."""
    n_in = advice.build(read_table(spark, root, "advice_pages")).table.select("file_id", F.size("entries").alias("n_in"))
    return Q.reconcile_counts(M.ledger_run_merge(_rows(spark, root)), n_in)


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """Backends and models compared by stage time and output."""
    return RU.compare_runs(read_table(spark, root, "run_log"))


def stage_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50 and p95 stage time per backend and stage."""
    return RU.stage_latency_quantiles(read_table(spark, root, "run_log"))
