"""Boundary cases of the smaller operators, on rows built in the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from remitledger.functions import text as T
from remitledger.operators import fallback as FB
from remitledger.operators import quality as Q
from remitledger.operators import replies as RP


def docs(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "file_id long, text string")


def test_invoice_fallback(spark):
    d = docs(spark, "INV-77 Amount: 1,200.00", "Invoice No: 7 Total: $5.00", "Invoice description only")
    got = sorted((r.file_id, r.invoice_number, r.amount_paid) for r in FB.regex_invoices(d).collect())
    assert got == [(0, "77", Decimal("1200.00")), (1, "7", Decimal("5.00"))]


def test_focus_window_boundaries(spark):
    body = "x" * 400 + "Amount" + "y" * 20000
    d = docs(spark, "a" * 16000, "a" * 16001, "Item" + "z" * 16000, body)
    rows = d.select("file_id", T.focus_window(F.col("text")).alias("w")).orderBy("file_id").collect()
    assert len(rows[0].w) == 16000 and rows[1].w == "a" * 16000
    assert rows[2].w.startswith("Item") and len(rows[2].w) == 16000
    assert rows[3].w.startswith("x" * 300 + "Amount") and len(rows[3].w) == 16000


def test_sections(spark):
    d = docs(spark, "intro Invoice Number: A1 body CONFIDENTIAL tail", "no markers here", "  Amount Paid x")
    got = {r.file_id: (r.b, r.t) for r in d.select(
        "file_id", T.bounded_section(F.col("text")).alias("b"), T.table_section(F.col("text"), 3).alias("t")).collect()}
    assert got[0][0] == "Invoice Number: A1 body"
    assert got[1] == ("no markers here", "no markers here")
    assert got[2][1] == "  Amount Paid x"


def test_strict_validation_raises(spark):
    rows = spark.createDataFrame([(1, "Invoice", None, "A", "1.00"), (2, "TDS", None, "A", "-5.00")],
                                 "file_id long, entry_type string, invoice_number string, advice_number string, "
                                 "amount_settled string")
    got = {r.file_id: r.first_error for r in Q.validate_ledger(rows).collect()}
    assert got == {1: "missing_invoice_number", 2: "negative_total"}
    with pytest.raises(PySparkException):
        Q.validate_ledger(rows, strict=True).collect()


def test_chat_content(spark):
    # A made-up chat-completion response body.
    body = json.dumps({"choices": [{"message": {"content": '{"invoices": []}'}}]})
    df = spark.createDataFrame([(body,), ("not json",)], "b string")
    assert [r.c for r in df.select(RP.chat_content(F.col("b")).alias("c")).collect()] == ['{"invoices": []}', None]


def test_serial_gaps(spark):
    rows = spark.createDataFrame([(1, s) for s in ["2", "3", "3", "7", " 9 ", "x", None]],
                                 "file_id long, serial string")
    assert sorted(tuple(r) for r in Q.serial_gaps(rows).collect()) == [(1, 4, 6), (1, 8, 8)]


def test_resent_copies(spark):
    from remitledger.operators.intake import resent_advice_dedup
    t = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame(
        [(1, "h", t), (2, "h", t + dt.timedelta(seconds=90.7)), (3, "h", t), (4, None, t), (5, "u", t)],
        "file_id long, content_sha1 string, received_at timestamp")
    assert sorted(tuple(r) for r in resent_advice_dedup(files).collect()) == [(2, 1, 90), (3, 1, 0)]


def test_numbers_keep_their_text(spark):
    from remitledger.functions.jsonview import json_view
    reply = '{"a": 14395310.30, "b": [1234567890123456.78, {"c": 1e2}], "d": {"e": 10.50}}'
    members = spark.createDataFrame([(reply,)], "r string").select(json_view(F.col("r")).alias("v")).first().v.members
    assert [(m.kind, m.text) for m in members] == [
        ("number", "14395310.30"), ("array", '[1234567890123456.78, {"c": 1e2}]'), ("object", '{"e": 10.50}')]


def test_small_invoice_counts_are_exact_to_one(spark):
    from remitledger.operators.merge import approx_invoice_cardinality
    rows = spark.range(200_000).selectExpr("cast(id % 2000 as string) as customer_name", "concat('I', id) as invoice_number")
    assert approx_invoice_cardinality(rows).where("abs(n_invoices_est - 100) > 1").isEmpty()


def test_one_bad_request_fails_alone(spark):
    from remitledger.operators.model import infer

    def backend():
        def call(prompts):
            if "bad" in prompts:
                raise ValueError("no reply")
            return [(p.upper(), None) for p in prompts]
        return call

    asked = spark.createDataFrame([(1, "a"), (2, "bad"), (3, "c")], "file_id long, request string").coalesce(1)
    got = {r.file_id: (r.reply, r.error) for r in infer(asked, backend).collect()}
    assert got == {1: ("A", None), 2: (None, "ValueError: no reply"), 3: ("C", None)}
