"""Stored ledgers: current-run merge, deduplication and profiles.

The merge is an upsert by file: the latest run of each file replaces older
ones. It gives the same result however the runs are ordered or batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitledger.functions.amounts import signed_amount
from remitledger.schemas import LEDGER_COLUMNS
from remitledger.session import checkpoint_root
from remitledger.sources.files import folder_exists

MERGED_COLUMNS = ["file_id", "row_idx", "run_id", "ledger_row_id", "extracted_at", *LEDGER_COLUMNS]


def ledger_run_merge(rows: DataFrame) -> DataFrame:
    """Rows of each file's current run, one per (file_id, row_idx).

    The current run has the latest extracted_at, ties to the highest run_id;
    within it, a repeated row_idx keeps the highest ledger_row_id. Both windows
    and whatever follows by file use one shuffle on file_id.
    """
    latest = F.max(F.struct("extracted_at", "run_id")).over(Window.partitionBy("file_id"))
    newest_copy = Window.partitionBy("file_id", "row_idx").orderBy(F.col("ledger_row_id").desc())
    return (rows.withColumn("_latest", latest).where(F.col("run_id") == F.col("_latest.run_id"))
            .withColumn("_r", F.row_number().over(newest_copy)).where("_r = 1").select(*MERGED_COLUMNS))


def merge_into_ledger(path: str, rows: DataFrame, buckets: int = 64) -> DataFrame:
    """Merges ``rows`` into the ledger table at ``path`` and returns the table.

    The table is stored by hash buckets of file_id. Only buckets that hold a file of
    ``rows`` are read and written again, so a small delivery costs little however
    long the history is. Merging the same rows again, or runs in any order or in
    several deliveries, leaves the same table. One merge at a time may write. The
    merged rows are complete in the checkpoint folder before the first bucket is
    replaced.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.select(*MERGED_COLUMNS, F.pmod(F.xxhash64("file_id"), F.lit(buckets)).cast("int").alias("bucket"))
    stored = rows.limit(0)
    if folder_exists(spark, path):
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
        stored = spark.read.schema(rows.schema).parquet(path).where(F.col("bucket").isin(touched))
    merged = ledger_run_merge(stored.unionByName(rows)).withColumn("bucket", F.pmod(F.xxhash64("file_id"), F.lit(buckets)).cast("int")).checkpoint()
    merged.repartition("bucket").write.partitionBy("bucket").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*MERGED_COLUMNS)


def _number() -> Column:
    return F.coalesce(F.col("invoice_number"), F.col("other_document_number"))


def dedup_exact(merged: DataFrame) -> DataFrame:
    """Within a file, rows with equal number, entry type and signed amount
    (NULLs equal) are copies; the lowest row_idx is kept. Rows without a
    number are all kept."""
    keyed = merged.withColumn("_number", _number()).withColumn("_amount", signed_amount(F.col("amount_settled")))
    w = Window.partitionBy("file_id", "_number", "entry_type", "_amount").orderBy("row_idx")
    ranked = keyed.withColumn("_r", F.when(F.col("_number").isNull(), F.lit(1)).otherwise(F.row_number().over(w)))
    return ranked.where("_r = 1").drop("_r", "_number", "_amount")


def dedup_most_complete(kept: DataFrame) -> DataFrame:
    """Per (file_id, number) the row with the most filled ledger columns
    (ties to the lowest row_idx); rows without a number are all kept."""
    n_filled = sum((F.col(c).isNotNull().cast("int") for c in LEDGER_COLUMNS), F.lit(0))
    keyed = kept.withColumn("_number", _number()).withColumn("n_filled", n_filled.cast("int"))
    w = Window.partitionBy("file_id", "_number").orderBy(F.col("n_filled").desc(), F.col("row_idx"))
    ranked = keyed.withColumn("_r", F.when(F.col("_number").isNull(), F.lit(1)).otherwise(F.row_number().over(w)))
    return ranked.where("_r = 1").drop("_r", "_number")


def null_profile(rows: DataFrame) -> DataFrame:
    """NULL count of every column, one row per column name."""
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in rows.columns)
    return counts.selectExpr(f"stack({len(rows.columns)}, {stack}) as (column_name, n_null)")


def approx_invoice_cardinality(rows: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct invoice numbers per payer with HyperLogLog sketches.

    At 2**14 registers the standard error is under 1%, and a hundred or fewer
    numbers are counted to within one. Sketches merge map-side, so a payer
    holding a tenth of all rows costs one small sketch per task, not a shuffle of
    its rows.
    """
    sketch = F.hll_sketch_agg("invoice_number", log2_size)
    return (rows.where(F.col("invoice_number").isNotNull()).groupBy("customer_name")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_invoices_est")))
