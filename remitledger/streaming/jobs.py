"""Streaming jobs: the advice ledger as pages arrive, and the batch audit as
model replies arrive. Both are built on ``incremental``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from remitledger.operators import ledger as L
from remitledger.operators import replies as RP
from remitledger.plans import advice
from remitledger.schemas import ADVICE_PAGES, AMOUNT, LEDGER, MODEL_REPLIES
from remitledger.streaming import incremental as INC
from remitledger.streaming.arrivals import completed_pages

AUDIT = StructType([
    StructField("file_id", LongType()), StructField("run_id", LongType()), StructField("batch_no", IntegerType()),
    StructField("n_sent", IntegerType()), StructField("n_rows", IntegerType()),
    StructField("short", BooleanType()), StructField("very_short", BooleanType()),
    StructField("split", BooleanType()), StructField("has_bank_receipt", BooleanType()),
])
BALANCE = StructType([
    StructField("file_id", LongType()), StructField("entries_total", AMOUNT), StructField("stated_total", AMOUNT),
    StructField("difference", AMOUNT), StructField("balanced", BooleanType()),
])
BATCH_KEYS = ["file_id", "run_id", "batch_no"]


def complete_files(pages: DataFrame) -> DataFrame:
    """Files whose pages 1..n_pages have all arrived, or that reported a
    decode error: (file_id)."""
    stats = pages.groupBy("file_id").agg(
        F.max("n_pages").alias("n"),
        F.count_distinct(F.when(F.col("page_no") >= 1, F.col("page_no"))).alias("seen"),
        F.max(F.when(F.col("page_no") >= 1, F.col("page_no"))).alias("top"),
        F.bool_or(F.col("page_no").isNull() & F.col("error").isNotNull()).alias("failed"))
    done = ((F.col("seen") == F.col("n")) & (F.col("top") == F.col("n"))) | F.col("failed")
    return stats.where(done).select("file_id")


def recompute_ledger(pages: DataFrame, touched: DataFrame) -> DataFrame:
    """Ledger rows of the touched files that are now complete."""
    decided = complete_files(pages)
    ledger = advice.build(pages.join(decided, "file_id", "left_semi")).ledger
    return INC.with_tombstones(ledger, decided, ["file_id"])


def advice_stream_ledger(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 1) -> DataFrame:
    """Runs the page stream over every file in ``source_dir`` not yet
    processed and returns the current ledger."""
    INC.run_stream(spark, source_dir, ADVICE_PAGES, out_dir, checkpoint_dir, ["file_id"], recompute_ledger,
                   max_files_per_trigger)
    return current_ledger(spark, out_dir)


def current_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    return INC.current_results(spark, out_dir, LEDGER, ["file_id"])


def recompute_audit(replies: DataFrame, touched: DataFrame) -> DataFrame:
    """Audit rows of the touched normalization batches from all their attempts."""
    norm = RP.once(replies).where(F.col("stage") == "normalize")
    unwrapped = RP.unwrap_items(norm)
    kept = RP.retry_short_batches(unwrapped)
    audit = RP.audit_batches(kept, RP.kept_item_rows(unwrapped, kept))
    return audit.withColumn("_present", F.lit(True))


def reply_stream_audit(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Runs the reply stream and returns the current per-batch audit."""
    INC.run_stream(spark, source_dir, MODEL_REPLIES, out_dir, checkpoint_dir, BATCH_KEYS, recompute_audit,
                   max_files_per_trigger)
    return current_audit(spark, out_dir)


def current_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    return INC.current_results(spark, out_dir, AUDIT, BATCH_KEYS)


def recompute_balance(pages: DataFrame) -> DataFrame:
    """Balance rows of files from all their pages; a file without entries or no longer complete hides its earlier row."""
    table = advice.build(pages.where("complete").drop("complete")).table
    return INC.with_tombstones(L.balances(table), pages.select("file_id").distinct(), ["file_id"])


def advice_stream_balance(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Balances each advice as soon as its pages are complete and returns the current balance of all.

    Spark's state store keeps the pages of each file, so a micro-batch costs what it
    brings, however much has arrived before.
    """
    pages = spark.readStream.schema(ADVICE_PAGES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)

    def write(files: DataFrame, batch_id: int) -> None:
        files = files.persist()
        recompute_balance(files).write.mode("overwrite").parquet(INC.result_path(out_dir, batch_id))
        files.unpersist()

    query = (completed_pages(pages).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return INC.current_results(spark, out_dir, BALANCE, ["file_id"])
