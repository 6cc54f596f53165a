"""Model-backed extraction: requests, distributed inference and retries.

The model is a caller-supplied backend. ``infer`` runs it inside Spark tasks
with ``mapInPandas``: one client per task, prompts sent in Arrow batches, one
result row per request (reply, error, elapsed time). The number of partitions
of the request table caps the number of concurrent calls.

Model calls cost money and are not repeatable, so every round of calls is
checkpointed (written to the shared checkpoint folder) before anything
branches on it; recomputing a later stage never calls the model again.
Saved replies of earlier runs can be passed as a cache: requests they answer
are not sent at all.
"""

from __future__ import annotations

import json
import os
import re
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from remitledger.functions import pieces
from remitledger.functions.text import focus_window
from remitledger.operators import rows as R

# Instructions of the extraction request; the document window follows them.
EXTRACTION_INSTRUCTIONS = (
    "You read one payment advice. Return a single JSON object with two keys. "
    "\"global_metadata\": an object with payment_advice_number, sendor_mail, original_sendor_mail, "
    "vendor_name, customer_name, payment_date, payment_utr, payment_number, payment_amount and "
    "total_row_count. \"financial_entries\": a list with one object per printed table row, in order, "
    "keyed by the advice's own column headings; rejoin cells wrapped over several lines, skip page "
    "headers and footers, never skip a row, keep amounts as printed.\n\nADVICE TEXT BEGINS\n"
)
EXTRACTION_END = "\nADVICE TEXT ENDS"

NORMALIZATION_INSTRUCTIONS = (
    "Normalize the entries below into ledger rows. Return a JSON list with one object per entry, "
    "in order, using exactly these keys: Payment Advice number, Sendor mail, Original sendor mail, "
    "Vendor name (Payee name), Customer Name as per Payment advice, Entry type, Amount settled, "
    "Other document number, Invoice number. Entry type is one of BDPO, TDS, Debit note, Bank receipt, "
    "Invoice. Deductions are negative. Invoice rows fill Invoice number, all others Other document number."
)
PAYMENT_TEXT = {
    "create": "Also add one payment row for the advice's stated total.",
    "skip": "Do not add a payment row; it belongs to the first batch.",
    "none": "The advice states no payment; add no payment row.",
}
RETRY_EMPHASIS = "IMPORTANT: the previous answer lost rows. Return exactly one row for every entry."

CUT_REPLY = "reply cut at the token limit"

RESULT_FIELDS = [StructField("reply", StringType()), StructField("error", StringType()),
                 StructField("elapsed_ms", LongType())]

Backend = Callable[[list[str]], list[tuple[str | None, str | None]]]


def extraction_requests(docs: DataFrame, max_chars: int = 16000, lead: int = 300) -> DataFrame:
    """One request per document with text: fixed instructions around the
    document's focus window. ``truncated`` tells whether text was cut."""
    window = focus_window(F.col("text"), max_chars, lead)
    return (docs.where(F.length("text") > 0)
            .select("file_id", window.alias("_w"), F.length("text").alias("_n"))
            .select("file_id",
                    F.concat(F.lit(EXTRACTION_INSTRUCTIONS), F.col("_w"), F.lit(EXTRACTION_END)).alias("request"),
                    (F.length("_w") < F.col("_n")).alias("truncated"),
                    F.length("_w").cast("int").alias("n_chars")))


def text_units(text: str, spans: list[tuple[int, int]], max_chars: int) -> list[tuple[int, int]]:
    """Where a text may be cut: the offset and the line number at which each unit starts.

    ``spans`` are the first and last lines of its entries. An entry is one unit,
    any other line is one, and is cut itself only where it is longer than ``max_chars``.
    """
    joined = {n for first, last in spans for n in range(first + 1, last + 1)}
    entry = joined | {first for first, _ in spans}
    units, offset = [], 0
    for n, line in enumerate(re.findall(r"[^\n]*\n|[^\n]+", text)):
        if n not in joined:
            units += [(offset + at, n) for at in range(0, len(line) if n not in entry else 1, max_chars)]
        offset += len(line)
    return units


def cut_text(text: str, spans: list[tuple[int, int]], max_chars: int) -> list[dict]:
    """Consecutive windows of at most ``max_chars`` characters that together are the text.

    No entry is cut, so a window is longer if one entry is. Each has its start,
    its first line, the line after its last, and the places where it may be halved.
    """
    units, windows = text_units(text, spans, max_chars), []
    ends = [*(at for at, _ in units[1:]), len(text)]
    for (at, line), end in zip(units, ends, strict=True):
        if not windows or end - windows[-1]["start"] > max_chars:
            windows.append({"start": at, "line": line, "cuts": []})
        else:
            windows[-1]["cuts"].append({"at": at, "line": line})
    for window, after in zip(windows, [*windows[1:], {"start": len(text), "line": 2**31 - 1}], strict=True):
        window |= {"window": text[window["start"]:after["start"]], "next_line": after["line"]}
    return windows


WINDOW = "array<struct<start:int,line:int,next_line:int,window:string,cuts:array<struct<at:int,line:int>>>>"
WINDOW_ARROW = pa.list_(pa.struct({"start": pa.int32(), "line": pa.int32(), "next_line": pa.int32(), "window": pa.string(),
                                   "cuts": pa.list_(pa.struct({"at": pa.int32(), "line": pa.int32()}))}))


CUTS = "array<struct<at:int,line:int>>"
CUTS_ARROW = WINDOW_ARROW.value_type.field("cuts").type


def _entry_spans() -> Column:
    return F.transform("entries", lambda e: F.array(e["first_line"], e["last_line"]))


def text_windows(docs: DataFrame, max_chars: int = 16000) -> DataFrame:
    """Each document's whole text in windows that cut no entry (see ``cut_text``); empty texts have none.

    A text of at most ``max_chars`` characters is one window. Its ``cuts`` are NULL until it has to be
    halved (see ``with_cuts``), as finding its entries costs far more than all the rest.
    """
    long = F.when(F.length("text") > max_chars, F.col("text"))
    docs = R.with_entries(docs.where(F.length("text") > 0).select("file_id", F.col("text").alias("whole"), long.alias("text")))

    @F.arrow_udf(WINDOW)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, entries in batches:
            for start, n in pieces.spans(texts):
                rows = zip(texts.slice(start, n).to_pylist(), entries.slice(start, n).to_pylist(), strict=True)
                yield pa.array([None if text is None else cut_text(text, lines, max_chars) for text, lines in rows], WINDOW_ARROW)

    uncut = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("line"), F.lit(2**31 - 1).alias("next_line"), F.col("whole").alias("window"),
                             F.lit(None).cast(CUTS).alias("cuts")))
    return docs.select("file_id", F.explode(F.coalesce(cut("text", _entry_spans()), uncut)).alias("w")).select("file_id", "w.*")


def with_cuts(windows: DataFrame, where: Column) -> DataFrame:
    """Finds the places where whole texts may be halved, for the windows that meet ``where`` and have none yet."""
    columns = windows.columns
    text = F.when(where & F.col("cuts").isNull(), F.col("window"))
    found = R.with_entries(windows.withColumn("text", text))

    @F.arrow_udf(CUTS)
    def places(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, entries in batches:
            for start, n in pieces.spans(texts):
                rows = zip(texts.slice(start, n).to_pylist(), entries.slice(start, n).to_pylist(), strict=True)
                yield pa.array([None if text is None else [{"at": at, "line": line} for at, line in text_units(text, lines, len(text))[1:]]
                                for text, lines in rows], CUTS_ARROW)

    return found.withColumn("cuts", F.coalesce("cuts", places("text", _entry_spans()))).select(*columns)


def halved(windows: DataFrame) -> DataFrame:
    """Both halves of each window, cut at the place nearest its middle; ``cuts`` must not be empty."""
    middle = F.col("start") + F.length("window") / 2
    nearest = F.array_min(F.transform("cuts", lambda c: F.struct(F.abs(c["at"] - middle).alias("off"), c["at"].alias("at"), c["line"].alias("line"))))
    windows, at = windows.withColumn("_cut", nearest), F.col("_cut.at")
    left = F.struct(F.col("start"), F.col("line"), F.col("_cut.line").alias("next_line"), F.substring("window", F.lit(1), at - F.col("start")).alias("window"),
                    F.filter("cuts", lambda c: c["at"] < at).alias("cuts"))
    right = F.struct(at.alias("start"), F.col("_cut.line").alias("line"), F.col("next_line"),
                     F.substring("window", at - F.col("start") + 1, F.length("window")).alias("window"), F.filter("cuts", lambda c: c["at"] > at).alias("cuts"))
    return windows.select("file_id", F.explode(F.array(left, right)).alias("w")).select("file_id", "w.*")


def is_cut(reply: Column, error: Column) -> Column:
    """Whether an unusable reply broke off: the backend says so, or it starts as JSON."""
    return F.coalesce(error == CUT_REPLY, F.lit(False)) | F.coalesce(reply.rlike(r"^\s*(?:```json)?\s*[\[{]"), F.lit(False))


def ask_until_whole(windows: DataFrame, ask: Callable[[DataFrame, int], DataFrame], usable: Callable[[DataFrame], DataFrame],
                    max_attempts: int = 3, max_halvings: int = 16) -> tuple[DataFrame, DataFrame]:
    """Asks for every window, and again for what a reply lacks.

    A window whose reply was cut off is halved between entries and both halves are
    asked for; one that failed otherwise, or can't be halved, is asked for again, up to
    ``max_attempts`` times. ``ask(windows, round)`` returns a reply for each window
    (file_id, batch_no, reply, error, ...), ``usable(replies)`` the file_id and batch_no of those that hold an answer.
    A round sends all open windows together. Returns all replies, and the windows
    that never had a usable one. ``windows`` is read several times, so it should be stored.

    ``batch_no`` orders the windows of a file: 0 for a text sent whole, else one more
    than the offset where the window starts.
    """
    key = ["file_id", "batch_no"]
    whole = (F.col("start") == 0) & (F.col("next_line") == 2**31 - 1)
    pending = windows.withColumns({"batch_no": F.when(whole, 0).otherwise(F.col("start") + 1), "tries": F.lit(1)})
    replies, lost = None, None
    n_partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for attempt in range(1, max_attempts + max_halvings + 1):
        got = ask(pending, attempt)
        replies = got if replies is None else replies.unionByName(got)
        failed = pending.join(usable(got), key, "left_anti").join(got.select(*key, is_cut(F.col("reply"), F.col("error")).alias("_is_cut")), key)
        failed = with_cuts(failed, F.col("_is_cut")).checkpoint()
        split = F.col("_is_cut") & (F.size("cuts") > 0)
        given_up = failed.where(~split & (F.col("tries") >= max_attempts)).select("file_id", "start", "window")
        lost = given_up if lost is None else lost.unionByName(given_up)
        halves = halved(failed.where(split)).withColumns({"batch_no": F.col("start") + 1, "tries": F.lit(1)})
        again = failed.where(~split & (F.col("tries") < max_attempts)).withColumn("tries", F.col("tries") + 1)
        # A union has the partitions of both its sides; unmerged, their number would double in every round.
        pending = again.select(*pending.columns).unionByName(halves.select(*pending.columns)).coalesce(n_partitions).checkpoint()
        if pending.isEmpty():
            break
    return replies, lost.unionByName(pending.select("file_id", "start", "window"))


def window_request(window: Column) -> Column:
    return F.concat(F.lit(EXTRACTION_INSTRUCTIONS), window, F.lit(EXTRACTION_END))


def normalization_requests(batches: DataFrame, payments: DataFrame, headers: DataFrame,
                           retry: bool = False) -> DataFrame:
    """One request per batch: entries and header as JSON, plus the payment
    instruction ('create' on batch 1, 'skip' later, 'none' without payment
    information)."""
    j = (batches.join(payments.select("file_id", "run_id", "has_payment_info"), ["file_id", "run_id"], "left")
         .join(headers.select("file_id", "run_id", "header"), ["file_id", "run_id"], "left"))
    instr = (F.when(~F.coalesce("has_payment_info", F.lit(False)), F.lit("none"))
             .when(F.col("batch_no") == 1, F.lit("create")).otherwise(F.lit("skip")))
    pay_text = F.coalesce(*[F.when(instr == k, F.lit(v)) for k, v in PAYMENT_TEXT.items()])
    emphasis = F.lit(RETRY_EMPHASIS + "\n") if retry else F.lit("")
    request = F.concat(emphasis, F.lit(NORMALIZATION_INSTRUCTIONS + "\n"), pay_text,
                       F.lit("\nHEADER: "), F.to_json(F.coalesce("header", F.create_map().cast("map<string,string>"))),
                       F.lit("\nENTRIES: "), F.to_json("entries"))
    return j.select("file_id", "run_id", "batch_no", instr.alias("payment_instruction"),
                    F.col("n").alias("n_entries"), request.alias("request"))


def infer(requests: DataFrame, backend_factory: Callable[[], Backend], prompt_col: str = "request",
          partitions: int | None = None) -> DataFrame:
    """Runs the backend over a request table; one result row per request.

    Returns every request column except the prompt, plus reply, error and
    elapsed_ms. A failed call gives a NULL reply and the error text.
    """
    keep = [f for f in requests.schema.fields if f.name != prompt_col]
    out_schema = StructType(keep + RESULT_FIELDS)
    keep_names = [f.name for f in keep]
    if partitions:
        requests = requests.repartition(partitions)

    def answered(call: Backend, prompt: str) -> tuple[str | None, str | None]:
        try:
            return call([prompt])[0]
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = backend_factory()
        for pdf in batches:
            prompts = pdf[prompt_col].tolist()
            t0 = time.monotonic()
            try:
                results = call(prompts)
            except Exception:  # one bad request must not fail the others
                results = [answered(call, prompt) for prompt in prompts]
            elapsed = int((time.monotonic() - t0) * 1000 / max(len(prompts), 1))
            out = pdf[keep_names].copy()
            out["reply"] = [r for r, _ in results]
            out["error"] = [e for _, e in results]
            out["elapsed_ms"] = elapsed
            yield out

    return requests.mapInPandas(run, out_schema)


class ChatBackend:
    """An OpenAI-compatible chat-completions client, created once per task.

    The API key is read on the executor from the environment variable named
    by ``key_env``; it never travels in a column or in the plan. Up to ``parallel``
    requests of a task are under way at once. A reply that the token limit cut off
    comes with the error ``CUT_REPLY``.
    """

    def __init__(self, base_url: str, model: str, key_env: str = "MODEL_API_KEY",
                 temperature: float = 0.0, max_tokens: int = 4000, timeout_s: float = 60.0,
                 json_mode: bool = True, system: str | None = None, parallel: int = 4):
        self.base_url = base_url.rstrip("/")
        self.model = model
        self.key_env = key_env
        self.temperature = temperature
        self.max_tokens = max_tokens
        self.timeout_s = timeout_s
        self.json_mode = json_mode
        self.system = system
        self.parallel = parallel

    def __call__(self, prompts: list[str]) -> list[tuple[str | None, str | None]]:
        key = os.environ.get(self.key_env, "")
        with ThreadPoolExecutor(self.parallel) as pool:
            return list(pool.map(lambda prompt: self._one(prompt, key), prompts))

    def _one(self, prompt: str, key: str) -> tuple[str | None, str | None]:
        messages = ([{"role": "system", "content": self.system}] if self.system else []) + [
            {"role": "user", "content": prompt}]
        body = {"model": self.model, "messages": messages, "temperature": self.temperature,
                "max_tokens": self.max_tokens}
        if self.json_mode:
            body["response_format"] = {"type": "json_object"}
        req = urllib.request.Request(
            self.base_url + "/chat/completions", data=json.dumps(body).encode("utf-8"),
            headers={"Content-Type": "application/json", "Authorization": f"Bearer {key}"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                payload = json.loads(resp.read().decode("utf-8"))
            choice = payload["choices"][0]
            return choice["message"]["content"], CUT_REPLY if choice.get("finish_reason") == "length" else None
        except Exception as exc:  # one failed request becomes an error row
            return None, f"{type(exc).__name__}: {exc}"


def answer(requests: DataFrame, key_cols: list[str], backend_factory: Callable[[], Backend],
           cache: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Replies for a request table: from ``cache`` (earlier replies keyed by
    ``key_cols``) where present, otherwise from the backend.

    The result is checkpointed so the model is called once per request even
    when later stages are recomputed.
    """
    if cache is not None:
        # The joins need this exchange anyway. Its partition count is stated, as adaptive execution would
        # merge partitions by their bytes, while calling the model and parsing its replies take the time.
        n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        requests = requests.repartition(n, *key_cols)
        cached = requests.join(cache.select(*key_cols, "reply", "error", "elapsed_ms"), key_cols, "inner")
        missing = requests.join(cache.select(*key_cols), key_cols, "left_anti")
        fresh = infer(missing, backend_factory, partitions=partitions)
        out = cached.drop("request").unionByName(fresh)
    else:
        out = infer(requests, backend_factory, partitions=partitions)
    return out.checkpoint(eager=True)


# Ship this module's code with the tasks that call a backend, so Python
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
