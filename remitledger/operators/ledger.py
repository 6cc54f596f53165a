"""Printed entries and headers to the nine-column ledger.

Everything an advice's ledger needs stands in one row of the advice table (its
header and the array of its entries), so these steps are projections: no join,
no window and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitledger.functions.amounts import signed_amount, unicode_trim
from remitledger.operators.classify import classify_entries, route_document_number
from remitledger.schemas import AMOUNT, LEDGER, LEDGER_LABELS, TOTAL

HEADER_COPY = [
    ("advice_number", "payment_advice_number"),
    ("sender_mail", "sender_mail"),
    ("original_sender_mail", "original_sender_mail"),
    ("vendor_name", "vendor_name"),
    ("customer_name", "customer_name"),
]
PAYMENT_ROW_TYPE = "BDPO"
PAYMENT_ROW_AFTER = 5


def _nonblank(c: Column) -> Column:
    return F.when(F.length(unicode_trim(c)) > 0, c)


def with_payment(advices: DataFrame) -> DataFrame:
    """Adds what the payment row holds: ``reference`` (the first non-blank of bank reference and advice number) and ``stated`` (total)."""
    return advices.withColumns({
        "reference": F.coalesce(_nonblank(F.col("metadata.payment_utr")), _nonblank(F.col("metadata.payment_advice_number"))),
        "stated": F.col("metadata.payment_amount")})


def has_payment_row() -> Column:
    """Whether an advice has entries and payment information: a reference or a stated total."""
    return (F.size("entries") > 0) & (F.col("reference").isNotNull() | (F.coalesce("stated", F.lit(0)) != 0))


def payment_position(after: int = PAYMENT_ROW_AFTER) -> Column:
    return F.least(F.size("entries"), F.lit(after))


def add_payment_row(advices: DataFrame, entry_type: str = PAYMENT_ROW_TYPE, after: int = PAYMENT_ROW_AFTER) -> DataFrame:
    """One payment row per advice that has entries and payment information.

    The row carries the stated total and the payment reference and follows the
    first ``after`` entries, of either layout (or is last when there are fewer). It
    is flagged ``is_payment_row`` so totals can leave it out.
    """
    return advices.where(has_payment_row()).select(
        "file_id", payment_position(after).alias("row_idx"), F.lit(entry_type).alias("entry_type"),
        F.col("stated").cast(AMOUNT).alias("amount_settled"), F.col("reference").alias("other_document_number"),
        F.lit(None).cast("string").alias("invoice_number"), F.lit(True).alias("is_payment_row"))


def balance() -> Column:
    """An advice's entries against the total on its payment row, as a struct.

    Entries without an amount count as 0; ``difference`` is NULL where no total is
    stated, and such an advice isn't balanced.
    """
    amounts = F.transform("entries", lambda e: signed_amount(e["amount_paid"]))
    entries = F.aggregate(amounts, F.lit(0).cast(TOTAL), lambda total, a: (total + F.coalesce(a, F.lit(0))).cast(TOTAL)).cast(AMOUNT)
    stated = F.when(has_payment_row(), F.col("stated")).cast(AMOUNT)
    difference = (stated - entries).cast(AMOUNT)
    return F.struct(entries.alias("entries_total"), stated.alias("stated_total"), difference.alias("difference"),
                    F.coalesce(difference == 0, F.lit(False)).alias("balanced"))


def balances(advices: DataFrame) -> DataFrame:
    """The ``balance`` of every advice with entries."""
    return advices.where(F.size("entries") > 0).select("file_id", balance().alias("balance")).select("file_id", "balance.*")


def ledger_lines(advices: DataFrame, entry_type: str = PAYMENT_ROW_TYPE, after: int = PAYMENT_ROW_AFTER, rules=None) -> DataFrame:
    """The ledger with what stands behind each line: ``entry`` (NULL on the payment
    row), ``header`` and ``metadata`` of its advice.

    The payment row takes its place among the entries as a NULL element, so one
    pass numbers and types all lines.
    """
    with_row = F.array_insert("entries", payment_position(after) + 1, F.lit(None))
    lines = advices.select("file_id", "header", "metadata", "reference", "stated",
                           F.posexplode(F.when(has_payment_row(), with_row).otherwise(F.col("entries"))).alias("row_idx", "entry"))
    lines = lines.select("*", *(F.col(f"entry.{c}").alias(c) for c in ("serial", "doc_number", "description")), F.col("entry").isNull().alias("is_payment_row"))
    lines = route_document_number(classify_entries(lines, rules))

    def either(payment: Column, printed: Column | str) -> Column:
        return F.when(F.col("is_payment_row"), payment).otherwise(F.col(printed) if isinstance(printed, str) else printed)

    values = {dst: F.col(f"metadata.{src}") for dst, src in HEADER_COPY} | {
        "file_id": F.col("file_id"), "row_idx": F.col("row_idx"), "is_payment_row": F.col("is_payment_row"),
        "entry_type": either(F.lit(entry_type), "entry_type"),
        "amount_settled": either(F.col("stated"), signed_amount("entry.amount_paid")).cast(AMOUNT),
        "other_document_number": either(F.col("reference"), "other_document_number"),
        "invoice_number": either(F.lit(None), "invoice_number")}
    return lines.select(*(values[name].alias(name) for name in LEDGER.fieldNames()), "entry", "header", "metadata")


def to_printed_labels(ledger: DataFrame) -> DataFrame:
    """The nine ledger columns under their printed labels, in order."""
    return ledger.select(*[F.col(name).alias(label) for name, label in LEDGER_LABELS])
