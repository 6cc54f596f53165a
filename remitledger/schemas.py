"""Explicit schemas of the raw tables and of the ledgers the jobs produce.

Reading with a declared schema keeps ids as strings or bigints exactly as
stored, never inferred, and lets a scan prune to the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampType,
)

AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ADVICE_FILES = _struct(
    ("file_id", LongType()), ("path", StringType()), ("mailbox", StringType()),
    ("received_at", TimestampType()), ("size_bytes", LongType()),
    ("content_sha1", StringType()), ("content_type", StringType()),
)

ADVICE_PAGES = _struct(
    ("page_id", LongType()), ("file_id", LongType()), ("page_no", IntegerType()),
    ("n_pages", IntegerType()), ("text", StringType()), ("error", StringType()),
    ("decoded_at", TimestampType()),
)

MODEL_REPLIES = _struct(
    ("reply_id", LongType()), ("file_id", LongType()), ("run_id", LongType()),
    ("stage", StringType()), ("batch_no", IntegerType()), ("attempt", IntegerType()),
    ("backend", StringType()), ("model", StringType()), ("requested_at", TimestampType()),
    ("elapsed_ms", LongType()), ("n_sent", IntegerType()), ("reply", StringType()),
    ("error", StringType()),
)

LEDGER_ROWS = _struct(
    ("ledger_row_id", LongType()), ("file_id", LongType()), ("run_id", LongType()),
    ("row_idx", IntegerType()), ("extracted_at", TimestampType()),
    ("advice_number", StringType()), ("sender_mail", StringType()),
    ("original_sender_mail", StringType()), ("vendor_name", StringType()),
    ("customer_name", StringType()), ("entry_type", StringType()),
    ("amount_settled", StringType()), ("other_document_number", StringType()),
    ("invoice_number", StringType()),
)

SHEET_ROWS = _struct(
    ("sheet_row_id", LongType()), ("file_id", LongType()), ("sheet_name", StringType()),
    ("row_no", IntegerType()),
    ("cells", ArrayType(_struct(("heading", StringType()), ("value", StringType())))),
)

RUN_LOG = _struct(
    ("run_id", LongType()), ("file_id", LongType()), ("backend", StringType()),
    ("model", StringType()), ("stage", StringType()), ("started_at", TimestampType()),
    ("elapsed_ms", LongType()), ("record_count", IntegerType()), ("status", StringType()),
)

SAVED_STRUCTURES = _struct(
    ("structure_id", LongType()), ("file_id", LongType()), ("saved_at", TimestampType()),
    ("body", StringType()),
)

HEADING_ALIASES = _struct(("heading", StringType()), ("field", StringType()))

TABLES = {
    "advice_files": ADVICE_FILES,
    "advice_pages": ADVICE_PAGES,
    "model_replies": MODEL_REPLIES,
    "ledger_rows": LEDGER_ROWS,
    "sheet_rows": SHEET_ROWS,
    "run_log": RUN_LOG,
    "saved_structures": SAVED_STRUCTURES,
    "heading_aliases": HEADING_ALIASES,
}

# The nine ledger columns: internal name and the label printed at the sink.
# Order and spelling (including "Sendor") are the established output format.
LEDGER_LABELS = [
    ("advice_number", "Payment Advice number"),
    ("sender_mail", "Sendor mail"),
    ("original_sender_mail", "Original sendor mail"),
    ("vendor_name", "Vendor name (Payee name)"),
    ("customer_name", "Customer Name as per Payment advice"),
    ("entry_type", "Entry type"),
    ("amount_settled", "Amount settled"),
    ("other_document_number", "Other document number"),
    ("invoice_number", "Invoice number"),
]
LEDGER_COLUMNS = [name for name, _ in LEDGER_LABELS]

LEDGER = _struct(
    ("file_id", LongType()), ("row_idx", IntegerType()),
    ("advice_number", StringType()), ("sender_mail", StringType()),
    ("original_sender_mail", StringType()), ("vendor_name", StringType()),
    ("customer_name", StringType()), ("entry_type", StringType()),
    ("amount_settled", AMOUNT), ("other_document_number", StringType()),
    ("invoice_number", StringType()), ("is_payment_row", BooleanType()),
)

FIELDS_MAP = MapType(StringType(), StringType())
