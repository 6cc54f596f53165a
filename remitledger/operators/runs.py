"""Run log reports: backend comparison and stage latency percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGES = ["decode", "extract", "normalize", "schema"]


def runs_once(run_log: DataFrame) -> DataFrame:
    """Rows equal in (file_id, run_id, stage) are copies."""
    return run_log.dropDuplicates(["file_id", "run_id", "stage"])


def compare_runs(run_log: DataFrame) -> DataFrame:
    """Per (backend, model): time per stage, total time, files, records and failures."""
    log = runs_once(run_log)
    stage_ms = [F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("elapsed_ms"))), F.lit(0)).cast("long").alias(f"{s}_ms")
                for s in STAGES]
    file_run = F.struct("run_id", "file_id")
    g = log.groupBy("backend", "model").agg(
        *stage_ms,
        F.count_distinct(file_run).alias("n_files"),
        F.coalesce(F.sum(F.when((F.col("stage") == "schema") & (F.col("status") == "ok"), F.col("record_count"))),
                   F.lit(0)).cast("long").alias("n_records"),
        F.count_distinct(F.when(F.col("status") != "ok", file_run)).alias("n_failed"))
    total = sum((F.col(f"{s}_ms") for s in STAGES[1:]), F.col(f"{STAGES[0]}_ms"))
    return g.select("backend", "model", *[f"{s}_ms" for s in STAGES], total.alias("total_ms"),
                    "n_files", "n_records", "n_failed")


def stage_latency_quantiles(run_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of stage time per backend and stage.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size) and merges partial sketches, so a hot
    backend never gathers its rows in one task.
    """
    log = runs_once(run_log).where(F.col("elapsed_ms").isNotNull())
    g = log.groupBy("backend", "stage").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("_q"))
    return g.select("backend", "stage", "n",
                    F.col("_q")[0].cast("long").alias("p50_ms"), F.col("_q")[1].cast("long").alias("p95_ms"))
