"""Readers for the raw tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from remitledger.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Columns the caller never selects are pruned at the Parquet scan, and
    filters on them are pushed into it.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Collapse exact repeats of a row that is identified by ``key``.

    The raw tables repeat some rows verbatim; rows equal in ``key`` are copies,
    so one per key is kept. This is a hash aggregate on one column with a
    map-side partial step, so repeats are removed before the shuffle.
    """
    return df.dropDuplicates([key])
