"""Whole jobs: build, quarantine, write and report.

Jobs return DataFrames and, when given an output folder, write them:
Parquet tables keyed by file_id, plus CSV and JSON Lines for the ledger.
Intermediate stages are written once so that later actions (and audits)
read them instead of recomputing the text pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitledger.operators import fallback as FB
from remitledger.operators import intake as I
from remitledger.operators import pages as P
from remitledger.operators import replies as RP
from remitledger.operators.ledger import has_payment_row
from remitledger.plans import advice
from remitledger.sources import sinks
from remitledger.schemas import LEDGER


def quarantine(advices: DataFrame) -> DataFrame:
    """Files that give no ledger rows, with the reason: decode_error (only
    error rows), empty_pages (pages but no text) or no_entries."""
    reason = (F.when(F.col("has_error") & (F.col("n_pages") == 0), F.lit("decode_error"))
              .when(F.length("text") == 0, F.lit("empty_pages"))
              .otherwise(F.lit("no_entries")))
    return advices.where(F.size("entries") == 0).select("file_id", reason.alias("reason"))


def advice_ledger_job(pages: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The rules-based ledger job.

    With ``out_dir``: the advices (text, headers and entries of each file), the
    ledger table (keyed by file_id), the quarantine table, and the ledger as CSV
    with printed labels and as JSON Lines. The text is only read for the first
    table, the others are derived from it.
    """
    built = advice.build(pages)
    if out_dir is None:
        return built.ledger
    spark = pages.sparkSession
    sinks.write_stage(built.table, out_dir, "advices")
    built = advice.Advices(sinks.read_stage(spark, out_dir, "advices", built.table.schema))
    sinks.write_stage(built.ledger, out_dir, "ledger")
    ledger = sinks.read_stage(spark, out_dir, "ledger", LEDGER)
    sinks.write_stage(quarantine(built.table), out_dir, "quarantine")
    sinks.write_ledger_csv(ledger, os.path.join(out_dir, "ledger_csv"))
    sinks.write_ledger_json(ledger, os.path.join(out_dir, "ledger_json"))
    return ledger


def fallback_rows(replies: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Regex fallback for files whose every extraction attempt gave no entry.

    Returns (rows, attempts): rows of ``regex_invoices`` over the text of each
    such file, and per file with extraction replies the number of attempts
    and of failed attempts.
    """
    s = RP.parse_structure(RP.once(replies).where(F.col("stage") == "extract"))
    per_file = s.groupBy("file_id").agg(
        F.count_distinct("attempt").alias("n_attempts"),
        F.count_distinct(F.when(F.col("n_entries") == 0, F.col("attempt"))).alias("n_failed"),
        F.max("n_entries").alias("_best"))
    attempts = per_file.select("file_id", "n_attempts", "n_failed")
    need = per_file.where(F.col("_best") == 0).select("file_id")
    docs = P.assemble_pages(pages.join(need, "file_id", "left_semi")).where(F.length("text") > 0)
    return FB.regex_invoices(docs), attempts


def fallback_job(replies: DataFrame, pages: DataFrame, out_dir: str) -> DataFrame:
    """Writes the attempt counts and the fallback rows tagged with their source."""
    rows, attempts = fallback_rows(replies, pages)
    sinks.write_stage(attempts, out_dir, "extraction_attempts")
    sinks.write_stage(rows.withColumn("source", F.lit("regex_fallback")), out_dir, "fallback_rows")
    return rows


def mailbox_batch(files: DataFrame, pages: DataFrame, prefix: str = "", pattern: str = "*.pdf",
                  out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Directory batch: select files, build their ledgers, report a status per file.

    Returns (status, ledger). The ledger holds exactly the rows of files with
    status 'ok'; an empty selection gives an empty ledger with the schema.
    """
    selected = I.scan_files(files, prefix, pattern).select("file_id", "path", "size_bytes")
    chosen_pages = pages.join(selected.select("file_id"), "file_id", "left_semi")
    built = advice.build(chosen_pages)
    n_rows = built.table.where(F.size("entries") > 0).select("file_id", (F.size("entries") + has_payment_row().cast("int")).alias("n_rows"))
    page_state = chosen_pages.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_and(F.col("error").isNotNull()).alias("_all_err"))
    j = selected.join(page_state, "file_id", "left").join(n_rows, "file_id", "left")
    status = (F.when(F.col("size_bytes") == 0, F.lit("empty"))
              .when(F.coalesce("_all_err", F.lit(False)), F.lit("decode_error"))
              .when(F.col("_n").isNull(), F.lit("no_pages"))
              .when(F.col("n_rows").isNull(), F.lit("no_entries"))
              .otherwise(F.lit("ok")))
    report = j.select("file_id", "path", status.alias("status"),
                      F.when(status == "ok", F.coalesce("n_rows", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("n_rows"))
    ok = report.where(F.col("status") == "ok").select("file_id")
    ledger = built.ledger.join(ok, "file_id", "left_semi")
    if out_dir is not None:
        sinks.write_stage(ledger, out_dir, "ledger")
        sinks.write_stage(report, out_dir, "file_status")
    return report, ledger
