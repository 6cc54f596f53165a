"""Reports over the rules ledger and the stored ledgers against plain Python, on the small and odd tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import pytest

from remitledger.operators import merge as M
from remitledger.plans import advice_queries as AQ
from remitledger.plans import corpus_queries as CQ
from remitledger.plans import ledger_queries as LQ
from remitledger.plans import reply_queries as RQ
from remitledger.sources.tables import read_table

import bruteforce as B
from plain_tables import Tables, by_file, day, found, summed


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_dir):
    return Tables(spark, f"{data_dir}/{request.param}")


def entries(t: Tables) -> list[dict]:
    return [r for r in t.rules if not r["is_payment_row"]]


def header(t: Tables, r: dict) -> dict:
    return t.headers[r["file_id"]]


def amounts(rows, *kinds):
    return summed(r["amount_settled"] for r in rows if not kinds or r["entry_type"] in kinds)


def test_advice_balance(spark, tables):
    want = Counter()
    for f, rows in by_file(tables.rules, "file_id").items():
        total = amounts([r for r in rows if not r["is_payment_row"]])
        stated = next((r["amount_settled"] for r in rows if r["is_payment_row"]), None)
        want[f, total, stated, None if stated is None else stated - total, stated == total] += 1
    assert found(AQ.advice_balance(spark, tables.root), "file_id", "entries_total", "stated_total", "difference", "balanced") == want


def test_counts_totals_and_preview(spark, tables):
    by_type = by_file(entries(tables), "entry_type")
    assert found(AQ.settled_by_entry_type(spark, tables.root), "entry_type", "n", "total") == Counter((k, len(v), amounts(v)) for k, v in by_type.items())
    kinds = Counter(r["entry_type"] for r in tables.rules)
    assert [tuple(r) for r in AQ.entry_type_counts(spark, tables.root).collect()] == sorted(kinds.items(), key=lambda k: (-k[1], k[0]))
    first = sorted(tables.rules, key=lambda r: (r["file_id"], r["row_idx"]))[:5]
    assert [r.asDict() for r in AQ.preview(spark, tables.root).collect()] == first


def test_ledger_summary(spark, tables):
    groups = by_file([r | {"currency": header(tables, r)["currency"]} for r in entries(tables)], "currency")
    want = Counter((c, len(v), len({r["invoice_number"] for r in v} - {None}), amounts(v)) for c, v in groups.items())
    assert found(AQ.ledger_summary(spark, tables.root), "currency", "n_rows", "n_invoices", "total_amount") == want


def test_payer_monthly_settlement(spark, tables):
    groups, want = {}, Counter()
    for r in entries(tables):
        at = day(header(tables, r)["payment_date"])
        groups.setdefault((r["customer_name"], at and at.replace(day=1), header(tables, r)["currency"]), []).append(r)
    for key, rows in groups.items():
        gross = summed(r["amount_settled"] for r in rows if r["entry_type"] == "Invoice" and (r["amount_settled"] or 0) > 0)
        less = summed(r["amount_settled"] for r in rows if r["entry_type"] != "Invoice")
        want[(*key, len({r["file_id"] for r in rows}), gross, less, gross + less)] += 1
    assert found(AQ.payer_monthly_settlement(spark, tables.root), "customer_name", "month", "currency", "n_advices", "gross", "deductions", "net") == want


def test_vendor_deduction_share(spark, tables):
    got = {r.vendor_name: r for r in AQ.vendor_deduction_share(spark, tables.root).collect()}
    groups = by_file(entries(tables), "vendor_name")
    assert got.keys() == groups.keys()
    for vendor, rows in groups.items():
        sums = [amounts(rows, kind) for kind in ("Invoice", "TDS", "BDPO", "Debit note")]
        assert list(got[vendor])[1:5] == sums
        assert got[vendor].deduction_share == (pytest.approx(-float(sum(sums[1:])) / float(sums[0])) if sums[0] else None)


def test_wide_ledger_and_propagated_headers(spark, tables):
    def wide(r):
        tds = r["amount_settled"] if r["entry_type"] == "TDS" else None
        return (r["file_id"], r["row_idx"], header(tables, r)["payment_date"], r["advice_number"], r["invoice_number"], r["entry_type"],
                r["invoice_number"] if r["invoice_number"] is not None else r["other_document_number"], tds, header(tables, r)["currency"])

    ledger = AQ.wide_ledger(spark, tables.root)
    assert found(ledger, "file_id", "row_idx", "payment_date", "payment_advice_number", "invoice_number", "doc_type", "doc_number", "tds_deducted",
                 "currency") == Counter(map(wide, entries(tables)))
    rows = AQ.extract_rows(spark, tables.root)
    columns = "file_id", "entry_idx", "amount_settled"
    assert found(AQ.propagate_header(spark, tables.root), *columns) == found(rows.withColumnRenamed("amount_paid", "amount_settled"), *columns)


def test_union_ledgers(spark, tables):
    columns = "file_id", "row_idx", "entry_type", "amount_settled", "is_payment_row"
    want = Counter(("rules", None, *(r[c] for c in columns)) for r in tables.rules) + Counter(("model", r["run_id"], *(r[c] for c in columns)) for r in tables.model)
    assert found(CQ.union_ledgers(spark, tables.root), "source", "run_id", *columns) == want


def test_stored_lines_against_headers_and_text(spark, tables):
    once = {r["ledger_row_id"]: r for r in tables.booked}.values()
    want = Counter()
    for r in once:
        h = tables.headers.get(r["file_id"]) or dict.fromkeys(("payment_advice_no", "customer_name", "payment_date", "currency"))
        want[r["ledger_row_id"], r["advice_number"] if r["advice_number"] is not None else h["payment_advice_no"],
             r["customer_name"] if r["customer_name"] is not None else h["customer_name"], h["payment_date"], h["currency"]] += 1
    assert found(LQ.fill_from_header(spark, tables.root), "ledger_row_id", "advice_number", "customer_name", "payment_date", "currency") == want

    def filled(*values):
        return any(v is not None and v.strip() != "" for v in values)

    assert found(LQ.audit_fields(spark, tables.root), "ledger_row_id", "has_number", "has_amount", "has_type") == Counter(
        (r["ledger_row_id"], filled(r["invoice_number"], r["other_document_number"]), B.signed_amount(r["amount_settled"]) is not None, filled(r["entry_type"]))
        for r in once)
    printed = Counter(r["file_id"] for r in entries(tables))
    merged = Counter(r.file_id for r in M.ledger_run_merge(read_table(spark, tables.root, "ledger_rows")).collect())
    assert found(LQ.reconcile_counts(spark, tables.root), "file_id", "n_in", "n_out", "status") == Counter(
        (f, printed[f], n, "short" if n < printed[f] else "extra" if n > printed[f] + 1 else "ok") for f, n in merged.items())


def test_stage_latency_quantiles(spark, tables):
    once = {(r["file_id"], r["run_id"], r["stage"]): r for r in tables.log if r["elapsed_ms"] is not None}.values()
    groups = by_file(list(once), "backend", "stage")
    got = {(r.backend, r.stage): r for r in LQ.stage_latency_quantiles(spark, tables.root).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        times, n = sorted(r["elapsed_ms"] for r in rows), len(rows)
        assert got[key].n == n
        for share, value in ((0.5, got[key].p50_ms), (0.95, got[key].p95_ms)):
            rank, slack = math.ceil(share * n), max(1, math.ceil(n / 100))
            assert times[max(0, rank - 1 - slack)] <= value <= times[min(n - 1, rank - 1 + slack)]


def test_marketing_charges_and_fallback(spark, tables):
    raw = {(r.file_id, r.run_id, r.entry_idx): r.fields.get("Invoice description") for r in RQ.explode_entries(spark, tables.root).collect()}
    words = "bdpo", "co-op", "coop", "marketing"
    assert found(RQ.flag_bdpo(spark, tables.root), "file_id", "run_id", "entry_idx", "is_bdpo") == Counter(
        (*key, any(w in (text or "").lower() for w in words)) for key, text in raw.items())
    tries = by_file([r for r in tables.replies if r["stage"] == "extract"], "file_id")
    failed = {f for f, rows in tries.items() if not any(B.structure(r["reply"])[2] for r in rows)}
    columns = "file_id", "match_idx", "invoice_number", "amount_paid"
    everywhere = found(AQ.regex_invoices(spark, tables.root), *columns)
    assert found(CQ.fallback_ledger(spark, tables.root), *columns) == Counter({row: n for row, n in everywhere.items() if row[0] in failed})
    assert isinstance(amounts([]), Decimal)
