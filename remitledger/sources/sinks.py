"""Writers for ledgers and stage tables.

The ledger's text outputs use the nine printed labels. CSV keeps NULL as an
empty field, does not trim values and quotes with double quotes; JSON Lines
writes NULL fields explicitly. Nothing is written for an empty ledger's CSV
body beyond its header (Spark writes a header-only part when asked).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from remitledger.operators.ledger import to_printed_labels


def write_stage(df: DataFrame, root: str, stage: str, mode: str = "overwrite") -> str:
    """One Parquet table per stage below ``root``; returns its path."""
    path = os.path.join(root, stage)
    df.write.mode(mode).parquet(path)
    return path


def read_stage(spark: SparkSession, root: str, stage: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(root, stage))


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """The ledger as CSV with a header row and the printed labels."""
    (to_printed_labels(ledger).write.mode("overwrite")
     .option("header", True).option("emptyValue", "").option("nullValue", "")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_ledger_json(ledger: DataFrame, path: str) -> None:
    """The ledger as JSON Lines with explicit nulls."""
    (to_printed_labels(ledger).write.mode("overwrite")
     .option("ignoreNullFields", False).json(path))
