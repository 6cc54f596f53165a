"""Saved model exchanges to structures, entries and ledger rows.

Each reply is parsed once into a JSON view (see ``functions.jsonview``);
choosing attempts, exploding lists and building maps is plain Spark. Choices
per (file, run, batch) are aggregates with ``min_by``/``max_by``, which
combine map-side before the shuffle, so a file with many retries never sends
more than one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitledger.functions.amounts import clean_payment_amount, signed_amount, unicode_trim
from remitledger.functions.jsonview import json_view
from remitledger.operators.classify import is_bdpo
from remitledger.schemas import LEDGER_LABELS

# Keys under which a normalization reply may wrap its list of rows, in the
# order they are looked up.
WRAPPER_KEYS = ["result", "results", "items", "data", "entries", "normalized_items", "normalized_entries"]
# Fields that may hold an entry's identifier, in the order they are tried.
IDENTIFIER_FIELDS = ["Sr No.", "Sr.No", "Line", "Doc No", "Invoice Number", "Document"]
# Lower-cased keys that name a printed serial number.
SERIAL_KEYS = ["sr no.", "sr.no", "sno", "s.no", "#", "row", "line"]
# A fenced JSON block inside prose: from a line '```json' to the next '```'.
FENCE = r"(?s)(?:^|\n)```json[^\S\n]*\r?\n(.*?)```"
BATCH_SIZE = 5


def once(replies: DataFrame) -> DataFrame:
    """Exact repeats (same reply_id) count once."""
    return replies.dropDuplicates(["reply_id"])


def _member(members: Column, key: str) -> Column:
    """The first member under ``key`` (NULL when absent)."""
    return F.get(F.filter(members, lambda m: m["key"] == F.lit(key)), 0)


def _as_items(members: Column) -> Column:
    return F.transform(members, lambda m: F.struct(
        m["kind"].alias("kind"), m["text"].alias("text"), m["size"].alias("size"), m["fields"].alias("fields")))


def _as_pairs(members: Column) -> Column:
    return F.transform(members, lambda m: F.struct(
        m["key"].alias("key"), m["kind"].alias("kind"), m["text"].alias("text"), m["size"].alias("size")))


def pairs_to_map(pairs: Column) -> Column:
    """Array of (key, text) pairs to a map, keys in their original order."""
    return F.map_from_entries(F.transform(pairs, lambda p: F.struct(p["key"], p["text"])))


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def _structure(view: Column) -> tuple[Column, Column, Column]:
    """(ok shape name or NULL, header pairs, entry items) of one view."""
    members = view["members"]
    gm = _member(members, "global_metadata")
    fe = _member(members, "financial_entries")
    is_object = (view["kind"] == "object") & (gm["kind"] == "object") & (fe["kind"] == "array")
    is_list = view["kind"] == "array"
    shape = F.when(is_object, F.lit("object")).when(is_list, F.lit("list"))
    header = F.when(is_object, gm["fields"])
    items = F.when(is_object, fe["items"]).when(is_list, _as_items(members))
    return shape, header, items


def parse_structure(replies: DataFrame) -> DataFrame:
    """Extraction replies to (shape, header, entry items).

    A JSON object with an object ``global_metadata`` and a list
    ``financial_entries`` has shape 'object'; a JSON list is shape 'list'
    with an empty header. Only when the reply is not valid JSON, the first
    fenced ``json`` block is read by the same two rules ('fenced'). All else
    is 'none': empty header, no entries.
    """
    # A text with a fenced block is never valid JSON, so one text is parsed for each reply.
    is_fenced = F.coalesce(F.col("reply").rlike(FENCE), F.lit(False))
    text = F.when(is_fenced, F.regexp_extract("reply", FENCE, 1)).otherwise(F.col("reply"))
    staged = replies.select("*", json_view(text).alias("_v"), is_fenced.alias("_fenced"))
    shape, header, items = _structure(F.col("_v"))
    shape = F.when(shape.isNull(), F.lit("none")).when(F.col("_fenced"), F.lit("fenced")).otherwise(shape)
    return staged.select(
        *[c for c in replies.columns], shape.alias("shape"),
        F.coalesce(pairs_to_map(header), _empty_map()).alias("header"),
        items.alias("entry_items")).select(
        "*", F.coalesce(F.size("entry_items"), F.lit(0)).cast("int").alias("n_entries"))


def chosen_extractions(structures: DataFrame) -> DataFrame:
    """Per (file_id, run_id), the lowest attempt with a usable structure
    (ties to the lowest reply_id)."""
    w = Window.partitionBy("file_id", "run_id").orderBy("attempt", "reply_id")
    return (structures.where(F.col("shape") != "none")
            .withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick"))


def joined_windows(structures: DataFrame) -> DataFrame:
    """One extraction per (file_id, run_id) from those of its windows (batch_no).

    Of each window the lowest attempt with a usable structure counts. Entries
    follow each other in window order; a header field has its first value that
    is not empty.
    """
    window = F.struct("batch_no", F.map_entries("header").alias("header"), "entry_items")
    # One exchange serves both aggregates. Its partition count is stated, as adaptive execution
    # would merge partitions by their compressed bytes, which say little about the entries in them.
    n = int(structures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = (structures.where(F.col("shape") != "none").repartition(n, "file_id", "run_id").groupBy("file_id", "run_id", "batch_no")
            .agg(F.min_by(window, "attempt").alias("window")))
    joined = best.groupBy("file_id", "run_id").agg(F.array_sort(F.collect_list("window")).alias("windows")).select(
        "file_id", "run_id", F.flatten("windows.header").alias("pairs"), F.flatten("windows.entry_items").alias("entry_items"))

    def value(key: Column) -> Column:
        same = F.filter("pairs", lambda p: p["key"] == key)
        return F.coalesce(F.get(F.filter(same, lambda p: p["value"] != ""), 0), F.get(same, 0))

    return joined.select("file_id", "run_id", F.map_from_entries(F.transform(F.array_distinct("pairs.key"), value)).alias("header"), "entry_items")


def explode_entries(chosen: DataFrame) -> DataFrame:
    """One row per entry of each chosen extraction that is a JSON object."""
    return (chosen.select("file_id", "run_id", F.posexplode("entry_items").alias("entry_idx", "item"))
            .where(F.col("item.kind") == "object")
            .select("file_id", "run_id", F.col("entry_idx").cast("int").alias("entry_idx"),
                    pairs_to_map(F.col("item.fields")).alias("fields")))


def chat_content(envelope: Column) -> Column:
    """The message text of a chat-completion response body
    (``choices[0].message.content``); NULL when absent."""
    return F.get_json_object(envelope, "$.choices[0].message.content")


def parse_invoice_list(replies: DataFrame) -> DataFrame:
    """Invoice lists from plain chat replies.

    The reply must be a JSON object. Items are the ``invoices`` list, else
    the first non-empty list in the object's key order, else the object
    itself. One row per item that is an object.
    """
    v = json_view(F.col("reply"))
    ok = replies.where(F.col("error").isNull() & F.col("reply").isNotNull()).select("reply_id", v.alias("_v"))
    members = F.col("_v.members")
    inv = _member(members, "invoices")
    first_list = F.get(F.filter(members, lambda m: (m["kind"] == "array") & (m["size"] > 0)), 0)
    self_item = F.array(F.struct(F.lit("object").alias("kind"), F.lit(None).cast("string").alias("text"),
                                 F.size(members).alias("size"), _as_pairs(members).alias("fields")))
    items = (F.when(inv["kind"] == "array", inv["items"])
             .when(first_list.isNotNull(), first_list["items"])
             .otherwise(self_item))
    return (ok.where(F.col("_v.kind") == "object")
            .select("reply_id", F.posexplode(items).alias("item_idx", "item"))
            .where(F.col("item.kind") == "object")
            .select("reply_id", F.col("item_idx").cast("int").alias("item_idx"),
                    pairs_to_map(F.col("item.fields")).alias("fields")))


def _list_under(key: str):
    """Predicate: the member is a list stored under ``key``."""
    return lambda m: (m["key"] == F.lit(key)) & (m["kind"] == "array")


def unwrap_items(replies: DataFrame) -> DataFrame:
    """Rows inside normalization replies, with the item count of each reply.

    A list is used as is. For an object, the first wrapper key that is
    present and holds a list (even an empty one) gives the items; otherwise
    the object itself is the one item. Invalid JSON, fenced text and scalars
    give no items. Returns the reply columns plus ``items`` (all items) and
    ``n_items``.
    """
    v = json_view(F.col("reply"))
    staged = replies.select("*", v.alias("_v"))
    members = F.col("_v.members")
    wrapped = None
    for key in WRAPPER_KEYS:
        m = F.get(F.filter(members, _list_under(key)), 0)
        wrapped = m["items"] if wrapped is None else F.coalesce(wrapped, m["items"])
    self_item = F.array(F.struct(F.lit("object").alias("kind"), F.lit(None).cast("string").alias("text"),
                                 F.size(members).alias("size"), _as_pairs(members).alias("fields")))
    items = (F.when(F.col("_v.kind") == "array", _as_items(members))
             .when(F.col("_v.kind") == "object", F.coalesce(wrapped, self_item)))
    return staged.select(*replies.columns, items.alias("items")).select(
        "*", F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("n_items"))


def item_rows(unwrapped: DataFrame, keep: list[str]) -> DataFrame:
    """One row per object item: ``keep`` columns, item_idx and fields."""
    return (unwrapped.select(*keep, F.posexplode("items").alias("item_idx", "item"))
            .where(F.col("item.kind") == "object")
            .select(*keep, F.col("item_idx").cast("int").alias("item_idx"),
                    pairs_to_map(F.col("item.fields")).alias("fields")))


def retry_short_batches(unwrapped: DataFrame) -> DataFrame:
    """The kept attempt per (file_id, run_id, batch_no): the first attempt
    returning at least as many rows as were sent, else the last attempt."""
    order = F.struct("attempt", "reply_id")
    info = F.struct("attempt", "reply_id", "n_sent", "n_items")
    sufficient = F.col("n_items") >= F.col("n_sent")
    g = unwrapped.groupBy("file_id", "run_id", "batch_no").agg(
        F.min_by(info, F.when(sufficient, order)).alias("_first_ok"),
        F.max_by(info, order).alias("_last"))
    kept = F.coalesce(F.col("_first_ok"), F.col("_last"))
    return g.select(
        "file_id", "run_id", "batch_no", kept["attempt"].alias("attempt"), kept["reply_id"].alias("reply_id"),
        kept["n_sent"].alias("n_sent"), kept["n_items"].alias("n_rows"),
        F.coalesce(kept["n_items"] >= kept["n_sent"], F.lit(False)).alias("sufficient"))


def conform_fields(fields: Column) -> list[Column]:
    """The nine ledger columns from a row keyed by the printed labels."""
    return [F.try_element_at(fields, F.lit(label)).alias(name) for name, label in LEDGER_LABELS]


def kept_item_rows(unwrapped: DataFrame, kept: DataFrame) -> DataFrame:
    """Object items of the kept replies: file_id, run_id, batch_no, reply_id, item_idx, fields."""
    chosen = unwrapped.join(kept.select("reply_id"), "reply_id", "left_semi")
    return item_rows(chosen, ["file_id", "run_id", "batch_no", "reply_id"])


def replay_ledger(rows: DataFrame) -> DataFrame:
    """Kept normalization rows to ledger rows, numbered per (file_id, run_id)
    by batch then position."""
    w = Window.partitionBy("file_id", "run_id").orderBy("batch_no", "item_idx")
    cols = conform_fields(F.col("fields"))
    out = rows.select("file_id", "run_id", "batch_no", "item_idx", *cols)
    amount = signed_amount(F.col("amount_settled"))
    return out.select(
        "file_id", "run_id", (F.row_number().over(w) - 1).cast("int").alias("row_idx"),
        "advice_number", "sender_mail", "original_sender_mail", "vendor_name", "customer_name",
        "entry_type", amount.alias("amount_settled"), "other_document_number", "invoice_number",
        F.coalesce((F.col("entry_type") == "BDPO") & (amount > 0), F.lit(False)).alias("is_payment_row"))


def audit_batches(kept: DataFrame, rows: DataFrame) -> DataFrame:
    """Per batch: rows returned against entries sent, and whether a bank
    receipt row came back."""
    receipt = rows.groupBy("reply_id").agg(F.bool_or(
        F.lower(unicode_trim(F.try_element_at("fields", F.lit("Entry type"))))
        == "bank receipt").alias("_receipt"))
    j = kept.join(receipt, "reply_id", "left")
    n, s = F.col("n_rows"), F.col("n_sent")
    return j.select("file_id", "run_id", "batch_no", "n_sent", "n_rows",
                    F.coalesce(n < s, F.lit(False)).alias("short"),
                    F.coalesce(n < s - 1, F.lit(False)).alias("very_short"),
                    F.coalesce(n > s + 1, F.lit(False)).alias("split"),
                    F.coalesce("_receipt", F.lit(False)).alias("has_bank_receipt"))


def _by_entry_idx(a: Column, b: Column) -> Column:
    return (F.when(a["entry_idx"] < b["entry_idx"], F.lit(-1))
            .when(a["entry_idx"] > b["entry_idx"], F.lit(1)).otherwise(F.lit(0)))


def batch_entries(entries: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive batches of ``size`` entries per (file_id, run_id)."""
    w = Window.partitionBy("file_id", "run_id").orderBy("entry_idx")
    ranked = entries.withColumn("batch_no", (F.floor((F.row_number().over(w) - 1) / size) + 1).cast("int"))
    return ranked.groupBy("file_id", "run_id", "batch_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("entry_idx", "fields")), _by_entry_idx),
                    lambda e: e["fields"]).alias("entries"),
        F.count(F.lit(1)).cast("int").alias("n"))


def payment_info(chosen: DataFrame) -> DataFrame:
    """Per (file_id, run_id): raw stated total, its compatibility amount, the
    payment reference and whether the advice carries payment information."""
    h = F.col("header")

    def val(key: str) -> Column:
        v = F.try_element_at(h, F.lit(key))
        return F.when(v != "", v)

    raw = F.try_element_at(h, F.lit("payment_amount"))
    amount = clean_payment_amount(raw)
    utr = F.coalesce(val("payment_utr"), val("payment_number"), val("payment_advice_number"))
    return chosen.select(
        "file_id", "run_id", raw.alias("raw"), amount.alias("amount"), utr.alias("utr"),
        (utr.isNotNull() | F.coalesce(amount != 0, F.lit(False))).alias("has_payment_info"))


def flag_bdpo(entries: DataFrame) -> DataFrame:
    return entries.select("file_id", "run_id", "entry_idx",
                          is_bdpo(F.try_element_at("fields", F.lit("Invoice description"))).alias("is_bdpo"))
