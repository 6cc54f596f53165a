"""Named queries over saved model exchanges (``model_replies``)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitledger.operators import model as MD
from remitledger.operators import quality as Q
from remitledger.operators import replies as RP
from remitledger.session import checkpoint_root
from remitledger.sources.tables import read_table


class Replies:
    """Every stage of the reply replay, each computed when a query first asks for it.

    Parsing runs Python once per reply. The parsed replies are checkpointed, so the
    later branches (entries, kept batches, kept rows) read them instead of parsing
    again, and a query over one stage never parses the other.
    """

    def __init__(self, replies: DataFrame) -> None:
        checkpoint_root(replies.sparkSession)
        self.replies = RP.once(replies)

    @cached_property
    def structures(self) -> DataFrame:
        """parse_structure of the extraction replies."""
        return RP.parse_structure(self.replies.where(F.col("stage") == "extract")).checkpoint()

    @cached_property
    def chosen(self) -> DataFrame:
        """The chosen extraction per (file_id, run_id)."""
        return RP.chosen_extractions(self.structures)

    @property
    def entries(self) -> DataFrame:
        return RP.explode_entries(self.chosen)

    @cached_property
    def unwrapped(self) -> DataFrame:
        """Normalization replies with their items."""
        return RP.unwrap_items(self.replies.where(F.col("stage") == "normalize")).checkpoint()

    @cached_property
    def kept(self) -> DataFrame:
        """The kept attempt of each batch."""
        return RP.retry_short_batches(self.unwrapped)

    @property
    def kept_rows(self) -> DataFrame:
        """Object items of the kept replies."""
        return RP.kept_item_rows(self.unwrapped, self.kept)

    @property
    def ledger(self) -> DataFrame:
        return RP.replay_ledger(self.kept_rows)


def build(replies: DataFrame) -> Replies:
    return Replies(replies)


def _frames(spark: SparkSession, root: str) -> Replies:
    return build(read_table(spark, root, "model_replies"))


def parse_structure(spark: SparkSession, root: str) -> DataFrame:
    """Extraction replies parsed into shape, header and entry count."""
    s = _frames(spark, root).structures
    return s.select("reply_id", "file_id", "attempt", "shape", "header", "n_entries")


def explode_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the first usable extraction attempt per file and run."""
    return _frames(spark, root).entries


def parse_invoice_list(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lists recovered from plain chat replies."""
    return RP.parse_invoice_list(RP.once(read_table(spark, root, "model_replies")))


def unwrap_items(spark: SparkSession, root: str) -> DataFrame:
    """Object rows inside each normalization reply, with the reply's item count."""
    u = _frames(spark, root).unwrapped
    return RP.item_rows(u, ["reply_id", "n_items"]).select("reply_id", "item_idx", "fields", "n_items")


def retry_short_batches(spark: SparkSession, root: str) -> DataFrame:
    """The kept attempt of each normalization batch."""
    return _frames(spark, root).kept


def reply_ledger_replay(spark: SparkSession, root: str) -> DataFrame:
    """Ledgers rebuilt from the kept normalization replies, without a model."""
    return _frames(spark, root).ledger


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Kept normalization rows forced into the nine ledger columns (as text)."""
    rows = _frames(spark, root).kept_rows
    return rows.select("reply_id", "item_idx", *RP.conform_fields(F.col("fields")))


def audit_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows returned against entries sent."""
    fr = _frames(spark, root)
    return RP.audit_batches(fr.kept, fr.kept_rows)


def batch_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries grouped into consecutive batches of five."""
    return RP.batch_entries(_frames(spark, root).entries)


def clean_payment_amount(spark: SparkSession, root: str) -> DataFrame:
    """Compatibility cleaning of each chosen extraction's stated total."""
    return RP.payment_info(_frames(spark, root).chosen).select("file_id", "run_id", "raw", "amount")


def resolve_payment(spark: SparkSession, root: str) -> DataFrame:
    """Payment reference and whether each advice carries payment information."""
    return RP.payment_info(_frames(spark, root).chosen).select("file_id", "run_id", "utr", "amount", "has_payment_info")


def flag_bdpo(spark: SparkSession, root: str) -> DataFrame:
    """Entries that are co-op or marketing charges by their description."""
    return RP.flag_bdpo(_frames(spark, root).entries)


def missing_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Entry identifiers that no row of a short model ledger accounts for."""
    fr = _frames(spark, root)
    return Q.missing_identifiers(fr.entries, fr.ledger)


def missing_serials(spark: SparkSession, root: str) -> DataFrame:
    """Printed serials that no row of a short model ledger accounts for."""
    fr = _frames(spark, root)
    return Q.missing_serials(fr.entries, fr.ledger)


def normalization_requests(spark: SparkSession, root: str) -> DataFrame:
    """One normalization request per batch of saved extracted entries."""
    fr = _frames(spark, root)
    batches = RP.batch_entries(fr.entries)
    payments = RP.payment_info(fr.chosen)
    return MD.normalization_requests(batches, payments, fr.chosen.select("file_id", "run_id", "header"))
