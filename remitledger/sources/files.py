"""Files on shared storage: listing, decoding and extracted-text folders."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

PAGES_OUT = StructType([
    StructField("file_id", LongType()), StructField("page_no", IntegerType()),
    StructField("n_pages", IntegerType()), StructField("text", StringType()),
    StructField("error", StringType()),
])

# A decoder turns a file's bytes into the text of each page.
Decoder = Callable[[bytes], list[str]]


def list_files(spark: SparkSession, root: str, pattern: str = "*.pdf") -> DataFrame:
    """Files below ``root`` at any depth whose name matches ``pattern``.

    Uses Spark's binary file source without reading the bytes (only path,
    length and modification time are selected). Spark skips names starting
    with ``_`` or ``.`` and empty files; the glob is case-sensitive.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", pattern).load(root)
            .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")))


def read_files(spark: SparkSession, root: str, pattern: str = "*.pdf") -> DataFrame:
    """Like ``list_files`` but with the bytes in ``content``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", pattern).load(root)
            .select("path", F.col("length").alias("size_bytes"), "content"))


def decode_pages(files: DataFrame, decoder_factory: Callable[[], Decoder],
                 partitions: int | None = None) -> DataFrame:
    """One row per page of every file in ``files`` (file_id, content).

    The decoder is created once per task and applied file by file; a file it
    cannot read becomes one row with NULL page fields and the error text, so
    one corrupt file never stops the corpus.
    """
    if partitions:
        files = files.repartition(partitions, "file_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = decoder_factory()
        for pdf in batches:
            out = []
            for file_id, content in zip(pdf["file_id"], pdf["content"]):
                try:
                    pages = decode(bytes(content) if content is not None else b"")
                    n = len(pages)
                    out.extend((file_id, i + 1, n, text, None) for i, text in enumerate(pages))
                except Exception as exc:  # an unreadable file becomes an error row
                    out.append((file_id, None, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=PAGES_OUT.fieldNames()).astype(
                {"page_no": "Int32", "n_pages": "Int32"})

    return files.select("file_id", "content").mapInPandas(run, PAGES_OUT)


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Already extracted advice texts, one document per ``.txt`` file.

    ``doc_id`` is the file name without ``.txt``; ``text`` is the whole file
    (line endings kept). An empty folder gives no rows.
    """
    df = (spark.read.option("pathGlobFilter", "*.txt").option("recursiveFileLookup", True)
          .text(folder, wholetext=True))
    name = F.col("_metadata.file_name")
    return df.select(F.regexp_replace(name, r"\.txt$", "").alias("doc_id"), F.col("value").alias("text"))


def read_structure_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Saved extraction structures kept as one JSON file each: structure_id
    is the file name without its extension, body the whole text. The result
    has the shape of the ``saved_structures`` table, for ``structure_reload``."""
    df = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
          .text(folder, wholetext=True))
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", "")
    return df.select(name.alias("structure_id"), F.lit(None).cast("long").alias("file_id"),
                     F.col("_metadata.file_modification_time").alias("saved_at"), F.col("value").alias("body"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system Spark can read."""
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
