"""Intake of received files: selection by name, re-sent copies, saved structures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitledger.functions.jsonview import json_view


def _glob_to_regex(pattern: str) -> str:
    """A file-name glob (``*`` and ``?``) as an anchored, case-sensitive regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"


def name_matches(path: Column, pattern: str) -> Column:
    """The last path segment matches ``pattern`` case-sensitively and does
    not start with a dot (names starting with ``_`` are kept)."""
    name = F.element_at(F.split(path, "/"), -1)
    return name.rlike(_glob_to_regex(pattern)) & ~name.startswith(".")


def scan_files(files: DataFrame, root: str = "", pattern: str = "*.pdf") -> DataFrame:
    """Received files under ``root`` (a path prefix, '' for all) whose name
    matches ``pattern``, at any depth. Empty files are listed too."""
    cond = name_matches(F.col("path"), pattern)
    if root:
        cond = cond & F.col("path").startswith(root)
    return files.where(cond)


def resent_advice_dedup(files: DataFrame) -> DataFrame:
    """Files whose bytes were received before under another file_id.

    The original of each content hash is the earliest received (ties to the
    lowest file_id); every other file of the group is listed with the delay
    in whole seconds. The original is found with an aggregate, whose partial
    step runs before the shuffle, so a hash re-sent many times costs one
    partial row per task.
    """
    f = files.where(F.col("content_sha1").isNotNull())
    first = f.groupBy("content_sha1").agg(
        F.min_by(F.struct("file_id", "received_at"), F.struct("received_at", "file_id")).alias("_orig"))
    j = f.join(first, "content_sha1")
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros(F.col("_orig.received_at"))) / F.lit(1000000))
    return (j.where(F.col("file_id") != F.col("_orig.file_id"))
            .select("file_id", F.col("_orig.file_id").alias("original_file_id"),
                    delay.cast("long").alias("delay_seconds")))


def structure_reload(structures: DataFrame) -> DataFrame:
    """Which saved extraction structures hold a usable header and entry list."""
    v = json_view(F.col("body"))
    s = structures.select("structure_id", "file_id", v.alias("_v"))
    members = F.col("_v.members")

    def member(key: str) -> Column:
        return F.get(F.filter(members, lambda m: m["key"] == F.lit(key)), 0)

    td = member("table_data")
    md = member("metadata")
    fe = F.get(F.filter(td["fields"], lambda p: p["key"] == F.lit("financial_entries")), 0)
    adv = F.get(F.filter(md["fields"], lambda p: p["key"] == F.lit("payment_advice_no")), 0)
    et = member("extraction_time")
    valid = F.col("_v.kind").isNotNull()
    is_obj = F.col("_v.kind") == "object"
    has_table = is_obj & F.coalesce(td["kind"] == "object", F.lit(False))
    n_entries = F.when(~valid, F.lit(None)).when(
        has_table & F.coalesce(fe["kind"] == "array", F.lit(False)), fe["size"]).otherwise(F.lit(0))
    return s.select(
        "structure_id", "file_id", valid.alias("valid_json"),
        F.coalesce(has_table, F.lit(False)).alias("has_table"),
        n_entries.cast("int").alias("n_entries"),
        F.when(is_obj & (md["kind"] == "object"), adv["text"]).alias("advice_no"),
        F.when(is_obj & (et["kind"] == "number"), et["text"].try_cast("double")).alias("extraction_time"))
