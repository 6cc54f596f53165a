"""Model reply parsing against hand-made replies and the row-at-a-time
versions on the odd and small tables."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from remitledger.functions.jsonview import _view_texts, view_text
from remitledger.operators import replies as RP
from remitledger.plans import reply_queries as RQ
from remitledger.schemas import MODEL_REPLIES
from remitledger.sources.tables import read_table

import bruteforce as B

T0 = dt.datetime(2025, 1, 1)
# Made-up model replies covering each accepted and rejected shape.
ROW = {"Invoice Number": "SI1", "Amount Paid": 14395310.30, "Note": None, "Qty": 3}
OBJ = json.dumps({"global_metadata": {"payment_utr": "UTR1", "n": 2}, "financial_entries": [ROW, 5]})
REPLIES = {
    1: OBJ,
    2: "Here you go:\n```json\n" + OBJ + "\n```\nthanks",
    3: json.dumps([ROW]),
    4: json.dumps({"items": [ROW], "result": []}),
    5: json.dumps({"invoices": [ROW]}),
    6: "42",
    7: '{"result": [',
    8: None,
    9: "{'single': 'quotes'}",
    10: OBJ + " trailing",
}


def reply_frame(spark, stage="extract"):
    rows = [(rid, 100 + rid, 1, stage, None if stage == "extract" else 1, 1, "b", "m", T0, 5, 1, text, None)
            for rid, text in REPLIES.items()]
    return spark.createDataFrame(rows, MODEL_REPLIES)


def test_parse_structure_shapes(spark):
    s = {r.reply_id: r for r in RP.parse_structure(reply_frame(spark)).collect()}
    assert {k: s[k].shape for k in s} == {1: "object", 2: "fenced", 3: "list", 4: "none", 5: "none",
                                          6: "none", 7: "none", 8: "none", 9: "none", 10: "none"}
    assert s[1].header == {"payment_utr": "UTR1", "n": "2"}
    assert s[1].n_entries == 2 and s[3].n_entries == 1 and s[4].n_entries == 0


def test_entries_keep_number_text(spark):
    chosen = RP.chosen_extractions(RP.parse_structure(reply_frame(spark)))
    e = {(r.file_id, r.entry_idx): r.fields for r in RP.explode_entries(chosen).collect()}
    assert e[(101, 0)] == {"Invoice Number": "SI1", "Amount Paid": "14395310.3", "Note": None, "Qty": "3"}
    assert (101, 1) not in e          # the scalar element is not an entry
    assert (103, 0) in e and (102, 0) in e


def test_unwrap_items(spark):
    u = {r.reply_id: r.n_items for r in RP.unwrap_items(reply_frame(spark, "normalize")).collect()}
    assert u[1] == 1 and u[2] == 0 and u[3] == 1 and u[4] == 0 and u[5] == 1 and u[6] == 0 and u[7] == 0


def test_invoice_list(spark):
    rows = RP.parse_invoice_list(reply_frame(spark)).collect()
    got = {r.reply_id: r.fields for r in rows}
    assert set(got) == {1, 4, 5}
    assert got[4]["Invoice Number"] == "SI1" and got[5]["Invoice Number"] == "SI1"
    # the first non-empty list is financial_entries; its scalar element is no item
    assert got[1]["Invoice Number"] == "SI1" and [r.item_idx for r in rows if r.reply_id == 1] == [0]


def test_retry_keeps_first_sufficient_else_last(spark):
    def reply(n):
        return json.dumps([{"a": i} for i in range(n)])
    rows = []
    rid = 0
    for batch, counts in {1: [4, 3, 2], 2: [4, 5], 3: [5]}.items():
        for attempt, n in enumerate(counts, start=1):
            rid += 1
            rows.append((rid, 1, 1, "normalize", batch, attempt, "b", "m", T0, 1, 5, reply(n), None))
    kept = {r.batch_no: (r.attempt, r.n_rows) for r in
            RP.retry_short_batches(RP.unwrap_items(spark.createDataFrame(rows, MODEL_REPLIES))).collect()}
    assert kept == {1: (3, 2), 2: (2, 5), 3: (1, 5)}


@pytest.mark.parametrize("n,batches", [(0, 0), (1, 1), (5, 1), (6, 2), (38, 8)])
def test_batch_counts(spark, n, batches):
    rows = [(1, 1, i, {"k": str(i)}) for i in range(n)]
    df = spark.createDataFrame(rows, "file_id long, run_id long, entry_idx int, fields map<string,string>")
    b = RP.batch_entries(df).collect()
    assert len(b) == batches
    assert sum(r.n for r in b) == n


@pytest.mark.parametrize("which", ["odd", "sf0.001", "sf0.01"])
def test_replay_matches_bruteforce(spark, data_dir, which):
    replies = read_table(spark, f"{data_dir}/{which}", "model_replies")
    raw = [r.asDict() for r in replies.collect()]
    kept = B.replay(raw)
    got = {(r.file_id, r.run_id, r.batch_no): r.reply_id for r in RQ.build(replies).kept.collect()}
    assert got == {k: v["reply_id"] for k, v in kept.items()}


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_structures_match_bruteforce(spark, data_dir, which):
    replies = read_table(spark, f"{data_dir}/{which}", "model_replies").where(F.col("stage") == "extract")
    raw = {r.reply_id: r.reply for r in replies.collect()}
    got = {r.reply_id: (r.shape, r.n_entries, dict(r.header)) for r in RP.parse_structure(RP.once(replies)).collect()}
    for rid, text in raw.items():
        shape, header, entries = B.structure(text)
        assert got[rid] == (shape, len(entries), {k: B.render(v) for k, v in header.items()}), rid


def test_views_leave_python_in_pieces():
    """A view is many times as long as its text, so a large batch gives its views bit by bit."""
    texts = [json.dumps({"invoices": [{"n": i, "note": "x" * 1000}] * 100}) for i in range(40)]
    views = list(_view_texts.func(iter([pa.array(texts)])))
    assert len(views) > 3 and [v for part in views for v in part.to_pylist()] == [view_text(t) for t in texts]
