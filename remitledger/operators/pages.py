"""Decoded pages to documents.

A file can be decoded more than once and page rows can repeat; each
(file_id, page_no) keeps its latest version. Everything here is keyed by
file_id, so one hash exchange on file_id serves the version pick, the
assembly and every per-document step that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_MARKER = "--- PAGE {n} ---"


def page_versions(pages: DataFrame) -> DataFrame:
    """One row per (file_id, page_no): the latest decoded_at, then highest page_id.

    Error rows (page_no NULL) are left out. Exact repeats collapse because they
    share page_id and decoded_at.
    """
    w = Window.partitionBy("file_id", "page_no").orderBy(F.col("decoded_at").desc(), F.col("page_id").desc())
    return (pages.where(F.col("page_no").isNotNull())
            .select("file_id", "page_no", "page_id", "decoded_at", "text")
            .withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1").drop("_rank"))


def assemble_pages(pages: DataFrame) -> DataFrame:
    """One row per file present in ``pages``: the page-marked document text.

    Each non-empty page contributes ``--- PAGE n ---``, a newline, its text and
    two newlines, in page order; empty pages are skipped but keep their number.
    ``n_pages`` counts the page numbers kept and ``has_error`` tells whether
    any row of the file reported a decode error.
    """
    # One exchange on file_id serves both aggregates and every later step by file.
    # Its partition count is stated, as adaptive execution would merge partitions by
    # their bytes, while reading entries off the text takes most of the time.
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    versions = pages.repartition(n, "file_id").groupBy("file_id", "page_no").agg(
        F.max_by("text", F.struct("decoded_at", "page_id")).alias("text"), F.bool_or(F.col("error").isNotNull()).alias("failed"))
    found = F.when(F.col("page_no").isNotNull(), F.struct("page_no", "text"))
    docs = versions.groupBy("file_id").agg(
        F.array_sort(F.collect_list(found)).alias("found"), F.count("page_no").cast("int").alias("n_pages"), F.bool_or("failed").alias("has_error"))
    parts = F.transform(F.filter("found", lambda p: F.length(p["text"]) > 0),
                        lambda p: F.concat(F.lit("--- PAGE "), p["page_no"].cast("string"), F.lit(" ---\n"), p["text"], F.lit("\n\n")))
    return docs.select("file_id", F.array_join(parts, "").alias("text"), "n_pages", "has_error")


def first_page(pages: DataFrame) -> DataFrame:
    """Text of physical page one of each file, unmarked; ``''`` when it is empty."""
    return (page_versions(pages).where(F.col("page_no") == 1)
            .select("file_id", F.coalesce("text", F.lit("")).alias("text")))


def missing_pages(pages: DataFrame) -> DataFrame:
    """How many pages of each file have no text: ``file_id``, ``n_missing``.

    Counted over the page numbers 1 to the largest ``n_pages`` among the kept page
    versions; NULL where no version states it.
    """
    versions = pages.groupBy("file_id", "page_no").agg(
        F.max_by(F.struct("n_pages", (F.length("text") > 0).alias("full")), F.struct("decoded_at", "page_id")).alias("kept"))
    kept = F.col("page_no").isNotNull()
    files = versions.groupBy("file_id").agg(
        F.max(F.when(kept, F.col("kept.n_pages"))).alias("n"), F.collect_list(F.when(kept & F.col("kept.full"), F.col("page_no"))).alias("full"))
    return files.select("file_id", (F.col("n") - F.size(F.filter("full", lambda p: p.between(1, F.col("n"))))).alias("n_missing"))
