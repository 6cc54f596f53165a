"""Validation and reconciliation of ledgers against their sources.

Findings are returned as tables, so one bad advice never stops a corpus.
Set differences are anti joins on (file, run, id); nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitledger.functions.amounts import signed_amount, unicode_trim
from remitledger.operators.replies import IDENTIFIER_FIELDS, SERIAL_KEYS



def _trim(c: Column) -> Column:
    return unicode_trim(c)


def serial_gaps(rows: DataFrame) -> DataFrame:
    """Breaks in the printed serial numbers of each advice.

    Serials that are whole numbers count, repeats once; each consecutive pair
    a < b with b > a + 1 is a gap from a + 1 to b - 1.
    """
    serial = _trim(F.col("serial"))
    nums = (rows.where(serial.rlike(r"^[0-9]+$"))
            .select("file_id", serial.try_cast("long").alias("s")).where(F.col("s").isNotNull()).distinct())
    w = Window.partitionBy("file_id").orderBy("s")
    nxt = nums.withColumn("nxt", F.lead("s").over(w))
    return (nxt.where(F.col("nxt") > F.col("s") + 1)
            .select("file_id", (F.col("s") + 1).alias("gap_start"), (F.col("nxt") - 1).alias("gap_end")))


def _short_pairs(entries: DataFrame, ledger: DataFrame, at_least_one: bool) -> DataFrame:
    n_in = entries.groupBy("file_id", "run_id").agg(F.count(F.lit(1)).alias("n_in"))
    n_out = ledger.groupBy("file_id", "run_id").agg(F.count(F.lit(1)).alias("n_out"))
    j = n_in.join(n_out, ["file_id", "run_id"], "left").withColumn("n_out", F.coalesce("n_out", F.lit(0)))
    cond = F.col("n_out") < F.col("n_in")
    if at_least_one:
        cond = cond & (F.col("n_out") >= 1)
    return j.where(cond).select("file_id", "run_id")


def missing_identifiers(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """For short ledgers with some output: identifier values of the entries
    found in neither number column of any ledger row."""
    short = _short_pairs(entries, ledger, at_least_one=True)
    e = entries.join(short, ["file_id", "run_id"], "left_semi")
    has = [F.bool_or(F.map_contains_key("fields", F.lit(k))).alias(f"_h{i}") for i, k in enumerate(IDENTIFIER_FIELDS)]
    field = e.groupBy("file_id", "run_id").agg(*has)
    pick = None
    for i, k in enumerate(IDENTIFIER_FIELDS):
        pick = F.when(F.col(f"_h{i}"), F.lit(k)) if pick is None else pick.when(F.col(f"_h{i}"), F.lit(k))
    field = field.select("file_id", "run_id", pick.alias("id_field")).where(F.col("id_field").isNotNull())
    ids = (e.join(field, ["file_id", "run_id"])
           .select("file_id", "run_id", "id_field",
                   _trim(F.element_at("fields", F.col("id_field"))).alias("id"))
           .where(F.length("id") > 0).distinct())
    numbers = ledger.select("file_id", "run_id", F.explode(F.array(
        _trim(F.col("invoice_number")), _trim(F.col("other_document_number")))).alias("id")
    ).where(F.col("id").isNotNull())
    return ids.join(numbers, ["file_id", "run_id", "id"], "left_anti").select("file_id", "run_id", "id_field", "id")


def missing_serials(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """For short ledgers: serial values of the entries that equal no ledger
    row's invoice number. The serial key is taken from the first entry."""
    short = _short_pairs(entries, ledger, at_least_one=False)
    e = entries.join(short, ["file_id", "run_id"], "left_semi")
    first_key = F.get(F.filter(F.map_keys("fields"), lambda k: F.lower(k).isin(*SERIAL_KEYS)), 0)
    keys = (e.groupBy("file_id", "run_id")
            .agg(F.min_by(first_key, F.col("entry_idx")).alias("serial_key"))
            .where(F.col("serial_key").isNotNull()))
    serials = (e.join(keys, ["file_id", "run_id"])
               .select("file_id", "run_id", F.element_at("fields", F.col("serial_key")).alias("serial"))
               .where(F.col("serial").isNotNull()).distinct())
    inv = ledger.select("file_id", "run_id", F.col("invoice_number").alias("serial")).where(F.col("serial").isNotNull())
    return serials.join(inv, ["file_id", "run_id", "serial"], "left_anti")


def validate_ledger(ledger: DataFrame, strict: bool = False) -> DataFrame:
    """Per file: invoice rows numbered, one advice number, a non-negative
    total, at least one amount; the first failed check is reported.

    With ``strict`` the query fails (``raise_error``) on the first invalid
    file instead of reporting it.
    """
    amount = signed_amount(F.col("amount_settled"))
    blank_invoice = (F.col("entry_type") == "Invoice") & (
        F.col("invoice_number").isNull() | (F.length(_trim(F.col("invoice_number"))) == 0))
    g = ledger.groupBy("file_id").agg(
        F.bool_or(F.coalesce(blank_invoice, F.lit(False))).alias("missing_invoice"),
        F.count_distinct("advice_number").alias("n_advice"),
        F.coalesce(F.sum(amount), F.lit(0)).alias("total"),
        F.count(amount).alias("n_amounts"))
    first_error = (F.when(F.col("missing_invoice"), F.lit("missing_invoice_number"))
                   .when(F.col("n_advice") > 1, F.lit("multiple_advice_numbers"))
                   .when(F.col("total") < 0, F.lit("negative_total"))
                   .when(F.col("n_amounts") == 0, F.lit("no_amounts")))
    out = g.select("file_id", first_error.isNull().alias("valid"), first_error.alias("first_error"))
    if strict:
        out = out.withColumn("valid", F.when(F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid ledger for file "), F.col("file_id").cast("string"),
                                   F.lit(": "), F.col("first_error")))))
    return out


def audit_fields(ledger: DataFrame) -> DataFrame:
    """Per line: has a document number, an amount and an entry type."""
    def filled(c: str) -> Column:
        return F.coalesce(F.length(_trim(F.col(c))) > 0, F.lit(False))

    return ledger.select(
        "ledger_row_id",
        (filled("invoice_number") | filled("other_document_number")).alias("has_number"),
        signed_amount(F.col("amount_settled")).isNotNull().alias("has_amount"),
        filled("entry_type").alias("has_type"))


def reconcile_counts(ledger: DataFrame, entry_counts: DataFrame) -> DataFrame:
    """Per file in the ledger: printed entries against ledger lines."""
    n_out = ledger.groupBy("file_id").agg(F.count(F.lit(1)).cast("int").alias("n_out"))
    j = n_out.join(entry_counts, "file_id", "left").withColumn("n_in", F.coalesce("n_in", F.lit(0)).cast("int"))
    status = (F.when(F.col("n_out") < F.col("n_in"), F.lit("short"))
              .when(F.col("n_out") > F.col("n_in") + 1, F.lit("extra")).otherwise(F.lit("ok")))
    return j.select("file_id", "n_in", "n_out", status.alias("status"))
