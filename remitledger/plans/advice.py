"""The rules-based advice pipeline, composed from the operators.

    pages -> documents -> advices (header, metadata and entries of each) -> ledger

The whole plan is lazy and stays in the JVM. The only exchange is the one on
file_id that assembles the pages. Each document is then read and split once: its
row carries both headers and the array of its entries, and the ledger unfolds
that array.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitledger.operators import header as H
from remitledger.operators import ledger as L
from remitledger.operators import pages as P
from remitledger.operators import rows as R
from remitledger.schemas import LEDGER


@dataclass
class Advices:
    """One run of the rules pipeline.

    ``table`` has a row for every file seen: file_id, text, n_pages, has_error,
    header (``extract_header``), metadata (``extract_global_metadata``), reference and
    stated (payment reference and total) and entries (see ``rows.with_entries``). The
    rest is derived from it.
    """

    table: DataFrame

    @property
    def header(self) -> DataFrame:
        return self.table.select("file_id", "header.*")

    @property
    def metadata(self) -> DataFrame:
        return self.table.select("file_id", "metadata.*")

    @property
    def entries(self) -> DataFrame:
        """Entries of both layouts, numbered in print order."""
        return self.table.select("file_id", F.posexplode("entries").alias("entry_idx", "e")).select("file_id", "entry_idx", *R.entry_columns("e"))

    @cached_property
    def lines(self) -> DataFrame:
        """The ledger with each line's entry and headers."""
        return L.ledger_lines(self.table)

    @property
    def ledger(self) -> DataFrame:
        return self.lines.select(*LEDGER.fieldNames())


def build(pages: DataFrame) -> Advices:
    """Header and entries of every file in ``pages``."""
    docs = P.assemble_pages(pages)
    header, metadata = F.struct(*H.header_columns(F.col("text"))), F.struct(*H.metadata_columns(F.col("text")))
    return Advices(R.with_entries(L.with_payment(docs.withColumns({"header": header, "metadata": metadata}))))
