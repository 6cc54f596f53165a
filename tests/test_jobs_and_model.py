"""Jobs that write, the distributed decoder and the model-backed pipeline
with test doubles (a tiny decoder and a scripted backend)."""

from __future__ import annotations

import datetime as dt
import glob
import io
import json
import os
import re
import sys
import tempfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from remitledger.functions.pieces import spans
from remitledger.operators import model as MD
from remitledger.plans import advice, jobs
from remitledger.plans import model_pipeline as MP
from remitledger.schemas import ADVICE_PAGES, LEDGER_LABELS
from remitledger.sources import files as FS
from remitledger.sources.tables import read_table

T0 = dt.datetime(2025, 1, 1)
# The test doubles below run inside Python workers, which cannot import
# this test module; ship its code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_advice_ledger_job_writes_and_reads_back(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ledger-job-")
    pages = read_table(spark, small_dir, "advice_pages")
    ledger = jobs.advice_ledger_job(pages, out)
    n = ledger.count()
    csv = spark.read.option("header", True).csv(os.path.join(out, "ledger_csv"))
    assert csv.columns == [label for _, label in LEDGER_LABELS]
    assert csv.count() == n
    lines = [json.loads(line) for p in glob.glob(os.path.join(out, "ledger_json", "*.json")) for line in open(p)]
    assert len(lines) == n and all(list(d) == [label for _, label in LEDGER_LABELS] for d in lines)
    assert any(d["Invoice number"] is None for d in lines)          # nulls are written out
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert set(r.reason for r in q.collect()) <= {"decode_error", "empty_pages", "no_entries"}
    fr = advice.build(pages)
    assert q.count() + fr.ledger.select("file_id").distinct().count() == fr.table.count()


def test_mailbox_batch(spark, small_dir):
    files = read_table(spark, small_dir, "advice_files")
    pages = read_table(spark, small_dir, "advice_pages")
    status, ledger = jobs.mailbox_batch(files, pages)
    rows = status.collect()
    assert sum(r.n_rows for r in rows) == ledger.count()
    assert all(r.path.split("/")[-1].endswith(".pdf") and not r.path.split("/")[-1].startswith(".") for r in rows)
    assert {r.status for r in rows} <= {"ok", "empty", "decode_error", "no_pages", "no_entries"}
    none, empty_ledger = jobs.mailbox_batch(files, pages, prefix="no/such/folder/")
    assert none.count() == 0 and empty_ledger.count() == 0 and empty_ledger.columns == ledger.columns


def pages_decoder():
    def decode(content: bytes) -> list[str]:
        if not content.startswith(b"DOC:"):
            raise ValueError("unreadable")
        return content[4:].decode("utf-8").split("|")
    return decode


def test_decode_pages_turns_bad_files_into_error_rows(spark):
    files = spark.createDataFrame(
        [(1, bytearray(b"DOC:first|second")), (2, bytearray(b"%garbage")), (3, bytearray(b"DOC:"))],
        "file_id long, content binary")
    got = sorted((r.file_id, r.page_no, r.n_pages, r.text, r.error is not None)
                 for r in FS.decode_pages(files, pages_decoder, partitions=2).collect())
    assert got == [(1, 1, 2, "first", False), (1, 2, 2, "second", False), (2, None, None, None, True),
                   (3, 1, 1, "", False)]


def scripted_backend():
    """Made-up model for the test: fixed entries for extraction, and on
    normalization it drops the last row unless asked again with emphasis."""
    def answer(prompt: str):
        if prompt.startswith(MD.EXTRACTION_INSTRUCTIONS[:40]):
            if "NEVER-PARSES" in prompt:
                return "sorry, no JSON today", None
            entries = [{"Invoice Number": f"INV-{i}", "Amount Paid": f"{i}.00"} for i in range(7)]
            return json.dumps({"global_metadata": {"payment_utr": "UTR9"}, "financial_entries": entries}), None
        sent = json.loads(prompt[prompt.rfind("\nENTRIES: ") + len("\nENTRIES: "):])
        rows = [{"Invoice number": e["Invoice Number"], "Amount settled": e["Amount Paid"], "Entry type": "Invoice"}
                for e in sent]
        if MD.RETRY_EMPHASIS not in prompt:
            rows = rows[:-1]
        return json.dumps({"result": rows}), None

    def call(prompts):
        return [answer(p) for p in prompts]
    return call


def test_model_pipeline_retries_short_batches(spark):
    pages = spark.createDataFrame([
        (1, 10, 1, 1, "Advice FILE-10 text", None, T0),
        (2, 11, 1, 1, "Advice NEVER-PARSES text", None, T0),
    ], ADVICE_PAGES)
    fr = MP.run(pages, scripted_backend)
    kept = {(r.file_id, r.batch_no): (r.attempt, r.n_rows, r.sufficient) for r in fr.kept.collect()}
    assert kept == {(10, 1): (2, 5, True), (10, 2): (2, 2, True)}
    ledger = fr.ledger.orderBy("row_idx").collect()
    assert [r.invoice_number for r in ledger] == [f"INV-{i}" for i in range(7)]
    tries = fr.replies.where((F.col("file_id") == 11) & (F.col("stage") == "extract")).count()
    assert tries == 3 and fr.ledger.where("file_id = 11").count() == 0
    # Every reply was parsed once and stored: neither the ledger nor a stage table runs Python again.
    for stage in (fr.ledger, fr.structures, fr.batches, fr.kept, fr.replies):
        plan = stage._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_open_windows_keep_their_partitions(spark):
    """However often a window is asked for again, a round has no more partitions than a shuffle."""
    asked = []
    windows = MD.text_windows(spark.createDataFrame([(1, "one\ntwo\nthree\nfour\nfive\nsix\n")], "file_id long, text string"))

    def ask(pending, attempt):
        asked.append(pending.rdd.getNumPartitions())
        return pending.select("file_id", "batch_no", F.lit("[").alias("reply"), F.lit(None).cast("string").alias("error"))

    MD.ask_until_whole(windows, ask, lambda replies: replies.where("false").select("file_id", "batch_no"))
    assert len(asked) > 4 and max(asked[1:]) <= 8


def test_requests_are_spread_over_tasks(spark):
    """Requests that lie in one partition are answered in as many tasks as a shuffle has."""
    requests = spark.range(100).select(F.col("id").alias("file_id"), F.lit("x").alias("request")).coalesce(1)
    saved = spark.createDataFrame([(5, "saved", None, 1)], "file_id long, reply string, error string, elapsed_ms long")
    got = MD.answer(requests, ["file_id"], lambda: lambda prompts: [("new", None) for _ in prompts], saved)
    assert got.rdd.getNumPartitions() >= 8
    assert sorted((r.file_id, r.reply) for r in got.collect()) == [(i, "saved" if i == 5 else "new") for i in range(100)]


def test_short_texts_are_read_only_to_be_halved(spark):
    """The places where a text may be halved are found when they are needed, and are those between its entries."""
    text = "--- PAGE 1 ---\nHeader" + "".join(f"\n05-FEB-\nSI{i} goods {i}.00 0.00\n2024" for i in range(3))
    windows = MD.text_windows(spark.createDataFrame([(1, text), (2, text)], "file_id long, text string"))
    assert [(r.start, r.window, r.cuts) for r in windows.collect()] == [(0, text, None)] * 2
    cuts = {r.file_id: r.cuts for r in MD.with_cuts(windows, F.col("file_id") == 1).collect()}
    assert cuts[2] is None and [tuple(c) for c in cuts[1]] == [(15, 1)] + [(text.index(f"05-FEB-\nSI{i}"), 2 + 3 * i) for i in range(3)]


def test_text_windows_leave_python_in_pieces():
    """A column of long texts is cut into runs of bounded size that together are the column."""
    texts = pa.array(["a" * 700, None, "b" * 700, "", "c" * 5000, "d"])
    found = list(spans(texts, 1000))
    assert [n for _, n in found] == [2, 2, 2] and [start for start, _ in found] == [0, 2, 4]
    assert list(spans(pa.array([], pa.string()), 1000)) == []


def row_reading_backend():
    """Made-up model for the test: reads whole rows, each wrapped over three lines."""
    def answer(prompt: str):
        if prompt.startswith(MD.EXTRACTION_INSTRUCTIONS[:40]):
            rows = re.findall(r"05-FEB-\n(SI\d+) goods ([\d.]+) 0.00\n2024\n", prompt)
            return json.dumps({"global_metadata": {"payment_utr": "UTR9" if "UTR9" in prompt else ""},
                               "financial_entries": [{"Invoice Number": n, "Amount Paid": a} for n, a in rows]}), None
        sent = json.loads(prompt[prompt.rfind("\nENTRIES: ") + len("\nENTRIES: "):])
        return json.dumps([{"Invoice number": e["Invoice Number"], "Amount settled": e["Amount Paid"]} for e in sent]), None
    return lambda prompts: [answer(p) for p in prompts]


def test_long_advices_reach_the_model_whole(spark):
    text = "Header UTR9\n" + "".join(f"05-FEB-\nSI{i} goods {i}.00 0.00\n2024\n" for i in range(1200))
    pages = spark.createDataFrame([(1, 10, 1, 1, text, None, T0), (2, 11, 1, 1, text[:500], None, T0)], ADVICE_PAGES)
    fr = MP.run(pages, row_reading_backend)
    whole = fr.documents.where("file_id = 10").first().text
    sent = [r.window for r in fr.windows.where("file_id = 10").orderBy("start").collect()]
    assert "".join(sent) == whole and len(sent) > 1 and max(map(len, sent)) <= 16000
    assert [r.invoice_number for r in fr.ledger.where("file_id = 10").orderBy("row_idx").collect()] == [f"SI{i}" for i in range(1200)]


def short_winded_backend():
    """Made-up model for the test: reads whole rows, but its replies end after 4,000 characters."""
    read = row_reading_backend()

    def call(prompts):
        return [(reply[:4000], error) for reply, error in read(prompts)]
    return call


def test_no_row_is_lost_to_a_cut_reply(spark):
    text = "Header UTR9\n" + "".join(f"05-FEB-\nSI{i} goods {i}.00 0.00\n2024\n" for i in range(700))
    endless = "05-FEB-\nSI9 goods 9.00 0.00\n2024\n[" + "x" * 50
    pages = spark.createDataFrame([(1, 10, 1, 1, text, None, T0), (2, 11, 1, 1, text[:500], None, T0)], ADVICE_PAGES)
    fr = MP.run(pages, short_winded_backend)
    assert [r.invoice_number for r in fr.ledger.where("file_id = 10").orderBy("row_idx").collect()] == [f"SI{i}" for i in range(700)]
    assert fr.unanswered.isEmpty()
    windows = MD.text_windows(spark.createDataFrame([(1, endless)], "file_id int, text string"))
    _, lost = MD.ask_until_whole(windows, lambda w, n: w.select("file_id", "batch_no", F.lit("[").alias("reply"), F.lit(None).cast("string").alias("error")),
                                 lambda replies: replies.where("false").select("file_id", "batch_no"))
    assert "".join(r.window for r in lost.orderBy("start").collect()) == endless


def test_chat_backend(monkeypatch):
    """The replaced ``urlopen`` answers with the prompt; no request leaves the machine."""
    def urlopen(request, timeout):
        body = json.loads(request.data)
        prompt = body["messages"][-1]["content"]
        if prompt == "fail":
            raise TimeoutError("too slow")
        choice = {"message": {"content": f"{prompt} {body['max_tokens']} {request.get_header('Authorization')}"},
                  "finish_reason": "length" if prompt == "long" else "stop"}
        return io.BytesIO(json.dumps({"choices": [choice]}).encode())

    monkeypatch.setattr(MD.urllib.request, "urlopen", urlopen)
    monkeypatch.setenv("MODEL_API_KEY", "made-up")
    call = MD.ChatBackend("http://model.example/v1", "m", max_tokens=7)
    assert call(["a", "long", "fail"]) == [("a 7 Bearer made-up", None), ("long 7 Bearer made-up", MD.CUT_REPLY), (None, "TimeoutError: too slow")]


def test_saved_replies_answer_before_the_backend(spark, small_dir):
    def failing():
        def call(prompts):
            raise RuntimeError("the backend must not be called for cached requests")
        return call
    saved = read_table(spark, small_dir, "model_replies")
    cache = MP.saved_reply_cache(saved)
    with_model = saved.select("file_id").distinct()
    pages = read_table(spark, small_dir, "advice_pages").join(with_model, "file_id", "left_semi")
    fr = MP.run(pages, failing, cache=cache)
    errors = fr.replies.where(F.col("error").isNotNull() & F.col("error").startswith("RuntimeError")).count()
    cached_keys = cache.count()
    assert fr.replies.count() - errors <= cached_keys
    assert fr.ledger.count() > 0
