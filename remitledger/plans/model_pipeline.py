"""The model-backed ledger job.

    documents -> windows -> model (up to 3 attempts per window; a window whose
                 reply was cut off is halved)
              -> structures -> entries -> batches of 5 -> normalization
                 requests -> model (retry short batches, up to 3 attempts)
              -> kept replies -> rows -> ledger

Each model round is a bounded step (never one per document): the requests still open are sent together as one distributed
job, and the replies are checkpointed before the next round is chosen.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitledger.functions.amounts import signed_amount
from remitledger.functions.jsonview import json_view
from remitledger.operators import model as MD
from remitledger.operators import pages as P
from remitledger.operators import replies as RP
from remitledger.sources import sinks

REPLY_KEY = ["file_id", "stage", "batch_no", "attempt"]


@dataclass
class ModelFrames:
    documents: DataFrame     # file_id, text
    windows: DataFrame       # the windows first sent for extraction
    unanswered: DataFrame    # windows that never gave a usable reply
    replies: DataFrame       # every reply received, both stages
    structures: DataFrame    # parsed extraction replies
    batches: DataFrame       # normalization batches
    kept: DataFrame          # kept attempt per batch
    ledger: DataFrame        # conformed ledger


def saved_reply_cache(saved: DataFrame) -> DataFrame:
    """Replies of each file's latest saved run, keyed like new requests."""
    latest = saved.groupBy("file_id").agg(F.max("run_id").alias("run_id"))
    return (saved.join(latest, ["file_id", "run_id"], "left_semi")
            .select("file_id", "stage", F.coalesce("batch_no", F.lit(0)).alias("batch_no"), "attempt",
                    "reply", "error", "elapsed_ms")
            .dropDuplicates(REPLY_KEY))


def _round(requests: DataFrame, stage: str, attempt: int, backend_factory, cache, partitions, *keep: Column) -> DataFrame:
    """Replies to one round of requests, with the columns in ``keep``."""
    keyed = requests.select(F.col("file_id"), F.lit(stage).alias("stage"),
                            (F.col("batch_no") if "batch_no" in requests.columns else F.lit(0)).cast("int").alias("batch_no"),
                            F.lit(attempt).alias("attempt"), *keep, "request")
    return MD.answer(keyed, REPLY_KEY, backend_factory, cache, partitions)


def run(pages: DataFrame, backend_factory: Callable[[], MD.Backend], cache: DataFrame | None = None,
        run_id: int = 0, max_attempts: int = 3, partitions: int | None = None) -> ModelFrames:
    """Model-backed extraction of every document in ``pages``."""
    docs = P.assemble_pages(pages).where(F.length("text") > 0).select("file_id", "text")
    windows = MD.text_windows(docs).checkpoint()
    if cache is not None:  # a saved reply need not cover a text that takes several requests
        cache = cache.join(windows.where("start > 0").select("file_id").distinct(), "file_id", "left_anti").checkpoint()

    # Extraction: what a cut reply lacks is asked for again in smaller windows. Each reply is parsed once.
    def ask(pending: DataFrame, attempt: int) -> DataFrame:
        got = _round(pending.withColumn("request", MD.window_request(F.col("window"))), "extract", attempt, backend_factory, cache, partitions)
        return RP.parse_structure(got.withColumns({"run_id": F.lit(run_id).cast("long"), "reply_id": F.lit(None).cast("long")})).checkpoint()

    def usable(parsed: DataFrame) -> DataFrame:
        return parsed.where(F.col("shape") != "none").select("file_id", "batch_no")

    structures, unanswered = MD.ask_until_whole(windows, ask, usable, max_attempts)
    chosen = RP.joined_windows(structures).checkpoint()
    batches = RP.batch_entries(RP.explode_entries(chosen)).checkpoint()
    headers = chosen.select("file_id", "run_id", "header").checkpoint()  # every round reads them, without the entries
    payments = RP.payment_info(headers)

    # Normalization: batches that came back short are asked again, with emphasis.
    norm_rounds = []
    open_batches = batches
    for attempt in range(1, max_attempts + 1):
        pending = MD.normalization_requests(open_batches, payments, headers, retry=attempt > 1).checkpoint()
        got = _round(pending, "normalize", attempt, backend_factory, cache, partitions, F.col("n_entries").alias("n_sent"))
        numbered = got.withColumns({"run_id": F.lit(run_id).cast("long"), "reply_id": F.xxhash64("file_id", "batch_no", "attempt")})
        norm_rounds.append(RP.unwrap_items(numbered).checkpoint())
        short = norm_rounds[-1].where(F.col("n_items") < F.col("n_sent")).select("file_id", "batch_no").checkpoint()
        if short.isEmpty():
            break
        open_batches = batches.join(short, ["file_id", "batch_no"], "left_semi")
    unwrapped = _union(norm_rounds)
    kept = RP.retry_short_batches(unwrapped).checkpoint()
    rows = RP.kept_item_rows(unwrapped, kept)
    ledger = RP.replay_ledger(rows)
    replies = _union([stage.select(*REPLY_KEY, "reply", "error", "elapsed_ms") for stage in (structures, unwrapped)])
    return ModelFrames(docs, windows, unanswered, replies, structures, batches, kept, ledger)


def complete_entries(docs: DataFrame, ask: Callable[[DataFrame, int], DataFrame], max_chars: int = 16000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All entries of whole documents from a model that answers with a JSON list of entries.

    ``ask(windows, round)`` answers each window (see ``operators.model.ask_until_whole``).
    Replies that break off are asked for again in halves, so every entry arrives once,
    however short the model's replies are. Returns the entries (file_id, entry_idx,
    doc_number, description, amount_paid), every reply, and the windows that never gave
    a usable one.
    """
    def usable(replies: DataFrame) -> DataFrame:
        return replies.where(json_view(F.col("reply"))["kind"] == "array").select("file_id", "batch_no")

    replies, unanswered = MD.ask_until_whole(MD.text_windows(docs, max_chars).checkpoint(), ask, usable)
    replies = replies.checkpoint()
    listed = (replies.join(usable(replies), ["file_id", "batch_no"], "left_semi").where(F.col("reply").endswith("]"))
              .select("file_id", "batch_no", F.posexplode(F.from_json("reply", "array<struct<doc_number:string,description:string,amount_paid:string>>")).alias("at", "e")))
    order = Window.partitionBy("file_id").orderBy("batch_no", "at")
    entries = listed.select("file_id", (F.row_number().over(order) - 1).alias("entry_idx"), "e.doc_number", "e.description",
                            signed_amount("e.amount_paid").alias("amount_paid"))
    return entries, replies, unanswered


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_audit_tables(frames: ModelFrames, out_dir: str) -> dict[str, str]:
    """Every stage as a table keyed by file_id, for audit and replay."""
    tables = {
        "text": frames.documents,
        "structures": frames.structures.select("file_id", "batch_no", "attempt", "shape", "header", "n_entries"),
        "batches": frames.batches,
        "replies": frames.replies,
        "unanswered": frames.unanswered,
        "kept_batches": frames.kept,
        "ledger": frames.ledger,
    }
    return {name: sinks.write_stage(df, out_dir, name) for name, df in tables.items()}
