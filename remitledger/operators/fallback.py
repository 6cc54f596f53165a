"""Model-free fallback: invoice ids and the paid amount printed near them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An invoice label (longer label first), an optional '-' or space, an optional
# 'Number'/'No', colons and white space, then an id that contains a digit. The
# look-aheads first check for a label (cheap to fail) and then capture the 200
# characters from the match start, where the paid amount is looked for.
INVOICE_MATCH = (r"(?iU)(?=Invoice|INV)(?=([\s\S]{1,200}))(?:Invoice|INV)[- ]?(?:Number|No)?[:\s]*"
                 r"([A-Za-z0-9/-]*[0-9][A-Za-z0-9/-]*)")
# The first 'Amount', 'Paid' or 'Total' followed by a figure, with an optional
# currency sign in between.
PAID_AMOUNT = r"(?iU)(?:Amount|Paid|Total)[:\s]*(?:Rs\.|₹|\$|€|£)?\s*([0-9,.]+)"


def regex_invoices(docs: DataFrame) -> DataFrame:
    """One row per invoice label found in each document's text, in text order.

    ``amount_paid`` is the first labelled figure within 200 characters of the
    match start, commas removed, or NULL. Every row is typed Invoice.
    """
    ids = F.regexp_extract_all("text", F.lit(INVOICE_MATCH), F.lit(2))
    ctx = F.regexp_extract_all("text", F.lit(INVOICE_MATCH), F.lit(1))
    matches = docs.select("file_id", F.posexplode(F.arrays_zip(ids.alias("id"), ctx.alias("ctx"))).alias("match_idx", "m"))
    figure = F.regexp_replace(F.regexp_extract(F.col("m.ctx"), PAID_AMOUNT, 1), ",", "")
    return matches.select(
        "file_id", F.col("match_idx").cast("int").alias("match_idx"),
        F.col("m.id").alias("invoice_number"),
        F.when(F.col("m.ctx").rlike(PAID_AMOUNT), figure.try_cast("decimal(18,2)")).alias("amount_paid"),
        F.lit("Invoice").alias("entry_type"))
