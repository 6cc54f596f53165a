"""The rules pipeline on a hand-written advice and, against the row-at-a-time
versions, on the small and odd tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from remitledger.operators import pages as P
from remitledger.operators import rows as R
from remitledger.plans import advice
from remitledger.schemas import ADVICE_PAGES
from remitledger.sources.tables import read_table

import bruteforce as B

# An invented advice: names, addresses and numbers are made up for the test.
PAGE1 = """3/4/24, 9:00 AM Mail - Remittance Advice - Acme Soap Ltd Payment# 700000042
'Orbit Payables' via Accounts <accounts@acme.example> Fri, Mar 1, 2024 at 8:00 AM
Reply-To: noreply@orbit.example
Orbit Retail Ltd issued the following payment by bank transfer.
Payment made to: Acme Soap Ltd
Payment number: 700000042
Payment date: 02-MAR-2024
Payment currency: INR
Payment amount: 10,737.50
Invoice Discount Amount
Invoice Number: Invoice description Amount Paid
Date: Taken Remaining
05-FEB-
MK42/1 Co-op-17 *(1,500.00) 0.00
2024
07-FEB-
SI42/2 PO9001/GOODS 12,500.00 0.00
2024
https://mail.example/print 1/3"""
PAGE3 = """3/4/24, 9:00 AM Mail - Remittance Advice - Acme Soap Ltd Payment# 700000042\r
SI42/2- 07-FEB-\r
TDS on Invoice (12.50) 0.00\r
TDS-CM-17 2024\r
DN-
20-FEB- RTV REF-42/3-
42/3- (250.00) 0.00
2024 W17
W17
https://mail.example/print 3/3"""

T0 = dt.datetime(2025, 1, 1)


def _pages(spark, rows):
    return spark.createDataFrame(rows, ADVICE_PAGES)


def hand_pages(spark):
    return _pages(spark, [
        (1, 42, 1, 3, PAGE1, None, T0),
        (2, 42, 2, 3, "", None, T0),
        (3, 42, 3, 3, PAGE3, None, T0),
        (3, 42, 3, 3, PAGE3, None, T0),                 # exact repeat
        (9, 42, 3, 3, "stale first decode", None, T0 - dt.timedelta(days=1)),
        (4, 77, None, None, None, "DecodeError: broken", T0),
    ])


def test_assemble_pages_marks_and_skips(spark):
    docs = {r.file_id: r for r in P.assemble_pages(hand_pages(spark)).collect()}
    assert docs[42].text == f"--- PAGE 1 ---\n{PAGE1}\n\n--- PAGE 3 ---\n{PAGE3}\n\n"
    assert docs[42].n_pages == 3 and docs[42].has_error is False
    assert docs[77].text == "" and docs[77].n_pages == 0 and docs[77].has_error is True


def test_hand_written_advice_ledger(spark):
    ledger = advice.build(hand_pages(spark)).ledger.orderBy("row_idx").collect()
    got = [(r.row_idx, r.entry_type, r.amount_settled, r.other_document_number, r.invoice_number, r.is_payment_row)
           for r in ledger]
    assert got == [
        (0, "BDPO", Decimal("-1500.00"), "MK42/1", None, False),
        (1, "Invoice", Decimal("12500.00"), None, "SI42/2", False),
        (2, "TDS", Decimal("-12.50"), "SI42/2-TDS-CM-17", None, False),
        (3, "Debit note", Decimal("-250.00"), "DN-42/3-W17", None, False),
        (4, "BDPO", Decimal("10737.50"), "700000042", None, True),
    ]
    for r in ledger:
        assert (r.advice_number, r.sender_mail, r.original_sender_mail, r.vendor_name, r.customer_name) == (
            "700000042", "accounts@acme.example", "noreply@orbit.example", "Acme Soap Ltd", "Orbit Retail Ltd")


def test_hand_written_header(spark):
    fr = advice.build(hand_pages(spark))
    h = fr.header.where("file_id = 42").first()
    assert (h.payment_advice_no, h.payment_date, h.customer_name, h.currency) == (
        "700000042", "02-MAR-2024", "Acme Soap Ltd", "INR")


def test_rows_shapes_and_descriptions(spark):
    rows = R.extract_rows(P.assemble_pages(hand_pages(spark))).orderBy("entry_idx").collect()
    assert [(r.doc_number, r.doc_date, r.description) for r in rows] == [
        ("MK42/1", "05-FEB-2024", "Co-op-17"),
        ("SI42/2", "07-FEB-2024", "PO9001/GOODS"),
        ("SI42/2-TDS-CM-17", "07-FEB-2024", "TDS on Invoice"),
        ("DN-42/3-W17", "20-FEB-2024", "RTV REF-42/3-W17"),
    ]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_rows_match_bruteforce(spark, data_dir, which):
    pages = read_table(spark, f"{data_dir}/{which}", "advice_pages")
    raw = _rows(pages)
    docs = B.assemble(raw)
    want = {}
    for f, d in docs.items():
        for i, r in enumerate(B.table_rows(d["text"])):
            want[(f, i)] = (r["doc_number"], r["doc_date"], r["description"], r["amount_paid"], r["parsed"], r["serial"])
    got = {(r.file_id, r.entry_idx): (r.doc_number, r.doc_date, r.description, r.amount_paid, r.parsed, r.serial)
           for r in R.extract_rows(P.assemble_pages(pages)).collect()}
    assert got == want


def _headers(built):
    return {r.file_id: r.asDict() for r in built.header.collect()}


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_ledger_matches_bruteforce(spark, data_dir, which):
    pages = read_table(spark, f"{data_dir}/{which}", "advice_pages")
    built = advice.build(pages)
    want = sorted(B.ledger(_rows(pages), _headers(built)), key=lambda t: (t[0], t[1]))
    got = sorted((tuple(r) for r in built.ledger.collect()), key=lambda t: (t[0], t[1]))
    assert got == want


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_headers_match_bruteforce(spark, data_dir, which):
    pages = read_table(spark, f"{data_dir}/{which}", "advice_pages")
    docs = B.assemble(_rows(pages))
    fr = advice.build(pages)
    got, hdr = {r.file_id: r.asDict() for r in fr.metadata.collect()}, _headers(fr)
    for f, d in docs.items():
        if not d["text"]:
            continue
        want = B.global_metadata(d["text"], hdr[f])
        have = {k: v for k, v in got[f].items() if k != "file_id"}
        assert have == want, f


def test_header_fields(spark):
    texts = ["Remittance Advice - Acme Soap Ltd Payment# 700\nPayment date: 02-MAR-2024\nPayment currency: INR",
             "PA Number: 12\nDate: 03/04/2024\nClient Name: Foo & Sons\nAmount (EUR)\nCurrency: USD",
             "Payee: Bar\nPayment Advice No: 9\npayment DATE: 1 May", "nothing of use"]
    pages = _pages(spark, [(i, i, 1, 1, text, None, T0) for i, text in enumerate(texts)])
    got = _headers(advice.build(pages))
    fields = "payment_advice_no", "payment_date", "customer_name", "currency"
    assert [tuple(got[i][f] for f in fields) for i in range(4)] == [
        ("700", "02-MAR-2024", "Acme Soap Ltd", "INR"), ("12", "03/04/2024", "Foo & Sons", "USD"),
        ("9", None, "Bar", None), (None, None, None, None)]


def test_labelled_records(spark):
    text = ("Remittance Advice - Foo Ltd Payment# 1\nPayment amount: 3.00\nInvoice Number: A-1\nDate: 01/02/25\n"
            "Description: Goods\nAmount Paid: 1.00\nAmount Paid: 9.00\n\n\nInvoice Number: A-1-TDS\n"
            "Description: TDS on Invoice\nnot a pair\nAmount Paid: (0.10)\n\nClosing words: none\n")
    pages = _pages(spark, [(1, 5, 1, 1, text, None, T0)])
    recs = R.extract_labelled_rows(P.assemble_pages(pages)).orderBy("entry_idx").collect()
    assert [r.entry_idx for r in recs] == [0, 1]
    assert recs[0].fields["Amount Paid"] == "1.00"
    assert recs[0].fields["Payment amount"] == "3.00"
    assert recs[1].fields == {"Invoice Number": "A-1-TDS", "Description": "TDS on Invoice", "Amount Paid": "(0.10)"}


def test_rules_plan_stays_in_jvm(spark, small_dir):
    plan = advice.build(read_table(spark, small_dir, "advice_pages")).ledger._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ledger_same_under_any_partitioning(spark, small_dir):
    pages = read_table(spark, small_dir, "advice_pages")
    a = sorted(tuple(r) for r in advice.build(pages).ledger.collect())
    b = sorted(tuple(r) for r in advice.build(pages.repartition(3, F.rand(7))).ledger.collect())
    assert a == b


def test_tds_by_invoice_matches_bruteforce(spark, small_dir):
    from collections import defaultdict

    from remitledger.plans.advice_queries import tds_by_invoice

    pages = read_table(spark, small_dir, "advice_pages")
    ledger = B.ledger(_rows(pages), _headers(advice.build(pages)))
    tds = defaultdict(lambda: Decimal("0"))
    for r in ledger:
        if r[7] == "TDS" and not r[11] and r[9] and "-TDS" in r[9]:
            tds[(r[0], r[9].split("-TDS")[0])] += r[8]
    want = {(r[0], r[1]): -tds.get((r[0], r[10]), Decimal("0"))
            for r in ledger if r[7] == "Invoice" and not r[11]}
    got = {(r.file_id, r.row_idx): r.tds_withheld for r in tds_by_invoice(spark, small_dir).collect()}
    assert got == want


def test_ledger_plan_reads_and_shuffles_once(spark, small_dir):
    """No join means no broadcast either; the one exchange assembles the pages of each file."""
    tables = spark.catalog.listTables()
    ledger = advice.build(read_table(spark, small_dir, "advice_pages")).ledger
    plan = ledger._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1 and "Join" not in plan and "Window" not in plan
    assert spark.catalog.listTables() == tables
