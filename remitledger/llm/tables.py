"""Shared pieces: reading corpus tables, cutting lineage, balanced running totals."""

from __future__ import annotations

import os

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitledger.session import checkpoint_root

# One word: a run of characters other than space and the ASCII controls 9 to 13.
# bytes.split() without arguments cuts UTF-8 at exactly these characters.
WORD = "[^\\x20\\x09-\\x0D]+"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and cuts its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _squeeze(texts: pd.Series) -> pd.Series:
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda t: None if t is None else squeeze(t.encode()))


def squeezed(text: Column) -> Column:
    """A text column as compressed UTF-8, a good third smaller in a shuffle than Spark's own blocks; see ``loosened``."""
    return F.pandas_udf(_squeeze, "binary")(text)


def loosened(value: bytes | None) -> bytes:
    """The UTF-8 text of a ``squeezed`` value; empty for NULL."""
    return b"" if value is None else zstandard.ZstdDecompressor().decompress(value)


def word_count(text: Column) -> Column:
    """Words of a text as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_offsets(df: DataFrame, group: str, order: list[str], value: str, offset: str, buckets: int = 64) -> DataFrame:
    """Adds ``offset``: the sum of ``value`` over the rows of the same ``group`` that come before.

    Rows of a group run by a hash bucket of ``order`` and then by ``order``,
    which must identify a row within its group. Buckets are summed separately
    and shifted by the totals of the buckets before them, so even a group with
    a third of all rows is spread over ``buckets`` tasks. Rows with a NULL
    group form a group.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    totals = df.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_at")).agg(F.sum(value).alias("_total"))
    by_bucket = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_group", "_at", F.coalesce(F.sum("_total").over(by_bucket), F.lit(0)).alias("_base"))
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inner", F.coalesce(F.sum(value).over(in_bucket), F.lit(0)))
            .join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
            .withColumn(offset, (F.col("_base") + F.col("_inner")).cast("long"))
            .drop("_bucket", "_group", "_at", "_base", "_inner"))
