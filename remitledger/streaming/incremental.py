"""Incremental intake with Structured Streaming.

Rows arrive as files in a folder. Each micro-batch is handled in
``foreachBatch`` in three idempotent steps, all keyed by the micro-batch id:

1. the batch's raw rows are written to ``<out>/received/batch_id=<n>``,
   split into folders by a hash bucket of the group key;
2. the groups the batch touches (files, or reply batches) are recomputed from
   every row received so far for those groups, read back from their buckets
   only and narrowed with a semi join;
3. their results are written to ``<out>/results/batch_id=<n>``.

Writes overwrite their own batch folder, so a micro-batch that is replayed
after a failure (same id, same rows) leaves exactly the same files. The
streaming checkpoint records which ids are committed, so a restart resumes
after the last one. The current result is the latest write of each group:
``current_results`` keeps, per group key, the rows of the highest batch id.
No state lives in memory between batches, so executors can be lost at any
time.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from remitledger.sources.files import folder_exists

RECEIVED = "received"
RESULTS = "results"
# Received rows are stored by a hash bucket of their group key, so a
# micro-batch reads back only the buckets its groups fall in.
N_BUCKETS = 64


def _batch_path(out_dir: str, kind: str, batch_id: int) -> str:
    return os.path.join(out_dir, kind, f"batch_id={batch_id}")


def result_path(out_dir: str, batch_id: int) -> str:
    """Where a micro-batch writes its results."""
    return _batch_path(out_dir, RESULTS, batch_id)


def bucket_of(keys: list[str], n_buckets: int = N_BUCKETS):
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def received_rows(spark: SparkSession, out_dir: str, schema: StructType, upto: int,
                  buckets: list[int] | None = None) -> DataFrame:
    """Raw rows received in micro-batches up to ``upto`` (inclusive), from the
    given key buckets only (folders of other buckets are not read)."""
    stored = StructType(list(schema.fields) + [StructField("batch_id", LongType()),
                                               StructField("bucket", IntegerType())])
    rows = spark.read.schema(stored).parquet(os.path.join(out_dir, RECEIVED)).where(F.col("batch_id") <= upto)
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(buckets))
    return rows.drop("batch_id", "bucket")


def make_batch_handler(out_dir: str, schema: StructType, group_keys: list[str],
                       recompute: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function.

    ``recompute(all_rows_of_touched_groups, touched_keys)`` returns the new
    result rows of the groups it can decide, each carrying ``group_keys`` and
    a boolean ``_present``; a decided group without result rows is written as
    one row with ``_present`` false, which hides its earlier rows. Groups it
    leaves out keep their earlier result.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("bucket", bucket_of(group_keys)).write.mode("overwrite").partitionBy("bucket")
         .parquet(_batch_path(out_dir, RECEIVED, batch_id)))
        touched = batch.select(*group_keys).distinct()
        # At most N_BUCKETS small integers reach the driver.
        buckets = [r[0] for r in touched.select(bucket_of(group_keys)).distinct().collect()]
        rows = semi_join_null_safe(received_rows(spark, out_dir, schema, batch_id, buckets), touched, group_keys)
        result = recompute(rows, touched)
        result.write.mode("overwrite").parquet(result_path(out_dir, batch_id))

    return handle


def run_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
               checkpoint_dir: str, group_keys: list[str],
               recompute: Callable[[DataFrame, DataFrame], DataFrame],
               max_files_per_trigger: int = 1, available_now: bool = True,
               timeout_s: float | None = None) -> None:
    """Process every file in ``source_dir`` not yet committed in the checkpoint."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(make_batch_handler(out_dir, schema, group_keys, recompute))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()


def current_results(spark: SparkSession, out_dir: str, schema: StructType, group_keys: list[str]) -> DataFrame:
    """The latest result of every group: rows from the highest batch id that
    wrote the group. Empty, with ``schema``, before any batch."""
    if not folder_exists(spark, os.path.join(out_dir, RESULTS)):
        return spark.createDataFrame([], schema)
    res = spark.read.parquet(os.path.join(out_dir, RESULTS))
    latest = res.groupBy(*group_keys).agg(F.max("batch_id").alias("batch_id"))
    return (semi_join_null_safe(res, latest, group_keys + ["batch_id"])
            .where(F.col("_present")).select(*schema.fieldNames()))


def semi_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose keys occur in ``right``; NULL keys match NULL."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_semi")


def with_tombstones(result: DataFrame, decided: DataFrame, group_keys: list[str]) -> DataFrame:
    """``result`` flagged present, plus one absent row per decided group
    that has no result rows."""
    seen = result.select(*[F.col(k).alias(f"_k_{k}") for k in group_keys]).distinct()
    cond = None
    for k in group_keys:
        c = decided[k].eqNullSafe(seen[f"_k_{k}"])
        cond = c if cond is None else cond & c
    empty = decided.join(seen, cond, "left_anti")
    filler = [F.lit(None).cast(f.dataType).alias(f.name) for f in result.schema.fields if f.name not in group_keys]
    absent = empty.select(*group_keys, *filler).withColumn("_present", F.lit(False))
    return result.withColumn("_present", F.lit(True)).unionByName(absent)


